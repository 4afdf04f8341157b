"""Cluster assets into peer groups by their typical volatility, return and volume."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit, log, log1p, median

from barlake.functions.arithmetic import clamp
from barlake.operators.features import feature_history
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin

# Extreme prices can overflow a return, and one infinite median would break scaling for all assets.
_MAX_MEDIAN = 1e100


def segment_assets(
    features: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each asset's median volatility, return and volume, and 0-based k-means ``segment``.

    Medians are robust to bad ticks. Volatility and volume span orders of magnitude, so they are
    log-transformed. All three features are standardised so that they are weighted equally.
    """
    valid_features = features.filter(
        isnotnull("volatility_7d") & isnotnull("return_30d") & (col("volume") >= 0)
    )
    assets = pin(
        valid_features.groupBy("symbol").agg(
            median("volatility_7d").alias("median_volatility"),
            median("return_30d").alias("median_return"),
            median("volume").alias("median_volume"),
        )
    )
    if not assets.take(1):
        return assets.withColumn("segment", lit(0))

    unscaled_features = array(
        log(0.001 + clamp(col("median_volatility"), 0.0, _MAX_MEDIAN)),
        clamp(col("median_return"), -_MAX_MEDIAN, _MAX_MEDIAN),
        log1p("median_volume"),
    )
    points = assets.withColumn("traits", array_to_vector(unscaled_features))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments,
        predictionCol="segment",
        seed=seed,
        maxIter=200,
        tol=2e-3,
        solver="row",
    )
    model = Pipeline(stages=[scaler, k_means]).fit(points)
    return model.transform(points).select(*assets.columns, "segment")


def asset_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the assets in the bronze table into four risk segments.

    Volatility that is anomalous in one segment can be normal in another.
    """
    return segment_assets(feature_history(Tables(spark, data_dir).bronze))
