"""Approximate quantiles and percentile ranks, using mergeable quantile sketches to avoid sorting."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
)

from barlake.functions.scoring import score_final
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables

_ALERT_FEATURES = ["return_1d", "return_30d", "volatility_7d"]


def estimate_feature_quantiles(
    snapshots: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of the return and volatility features per ingestion date.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the count.
    """
    values = snapshots.unpivot("ingestion_date", _ALERT_FEATURES, "feature", "value")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        values.filter(isnotnull("value"))
        .groupBy("ingestion_date", "feature")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, math.ceil(1 / rank_error)).alias(
                "estimates"
            ),
        )
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("percent", get(lit(list(percentiles)), col("index")))
        .select("ingestion_date", "feature", "percent", "value_count", "estimate")
    )


def with_percentile(
    df: DataFrame, value_col: str, num_quantiles: int = 250
) -> DataFrame:
    """Add ``percentile``, the cumulative distribution of ``value_col`` to about 1 / num_quantiles.

    One pass estimates the quantiles and a second buckets each row by them, so the rows are
    never shuffled. The percentile is a non-decreasing function of the value.
    """
    probabilities = [i / num_quantiles for i in range(1, num_quantiles + 1)]
    cdf = dict(
        zip(
            df.approxQuantile(value_col, probabilities, 0.1 / num_quantiles),
            probabilities,
            strict=False,
        )
    )
    if not cdf:
        return df.withColumn("percentile", lit(None).cast("double"))
    splits = [-math.inf, *cdf, math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="percentile"
    ).transform(df)
    bucket_percentiles = lit([0.0, *cdf.values()])
    return bucketed.withColumn(
        "percentile", get(bucket_percentiles, col("percentile").cast("int"))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the alert features in the archived snapshots.

    The result shows what fraction of the market breaches the fixed alert thresholds each day.
    """
    return estimate_feature_quantiles(Tables(spark, data_dir).snapshots)


def approx_score_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each archived snapshot row's percentile among all scores, without a global sort.

    Accurate enough for labels such as top decile, at a fraction of the cost of an exact ranking.
    """
    snapshots = Tables(spark, data_dir).snapshots
    scores = snapshots.select(
        *BAR_KEY, "ingestion_date", score_final().alias("score_final")
    )
    return with_percentile(scores, "score_final")
