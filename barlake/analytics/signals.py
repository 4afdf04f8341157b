"""Per-asset signals: trend crossovers and price and volume anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from barlake.functions.arithmetic import median_of_sorted, relative_change
from barlake.functions.scoring import trend_signal
from barlake.operators.bars import symbol_date_window
from barlake.operators.features import LONG_WINDOW, feature_history
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables

# A standard deviation of returns below this is floating-point noise from a constant price.
_MIN_DEVIATION = 1e-9


def find_crossovers(features: DataFrame) -> DataFrame:
    """Find bars where the trend signal changes, with the return until the next crossover.

    Crossovers before the long moving average has a full window are ignored.
    """
    bar_number = col("bar_number")
    crossovers = features.withColumns(
        {
            "bar_number": row_number().over(symbol_date_window()),
            "flip": trend_signal() - lag(trend_signal()).over(symbol_date_window()),
        }
    ).filter((bar_number > LONG_WINDOW) & (col("flip") != 0))
    return crossovers.select(
        *BAR_KEY,
        when(col("flip") > 0, "UP").otherwise("DOWN").alias("direction"),
        "close",
        lead("trade_date").over(symbol_date_window()).alias("next_flip_date"),
        (lead(bar_number).over(symbol_date_window()) - bar_number)
        .cast("bigint")
        .alias("bars_held"),
        relative_change(lead("close").over(symbol_date_window()), "close").alias(
            "held_return"
        ),
    )


def find_abnormal_moves(
    features: DataFrame,
    lookback_bars: int = 30,
    min_periods: int = 20,
    min_strength: float = 4.0,
) -> DataFrame:
    """Find price and volume outliers relative to each asset's preceding bars.

    ``strength`` is the daily return's z-score for PRICE and the ratio to median volume for VOLUME.
    Nothing is flagged when the lookback window has fewer than ``min_periods`` observations.
    """
    lookback_window = symbol_date_window().rowsBetween(-lookback_bars, -1)
    rolling_stats = features.withColumns(
        {
            "returns": count("return_1d").over(lookback_window),
            "mean": avg("return_1d").over(lookback_window),
            "deviation": stddev_samp("return_1d").over(lookback_window),
            "volumes": sort_array(collect_list("volume").over(lookback_window)),
        }
    ).withColumn("median", median_of_sorted(col("volumes")))
    strength_by_kind = {
        "PRICE": when(
            (col("returns") >= min_periods) & (col("deviation") > _MIN_DEVIATION),
            (col("return_1d") - col("mean")) / col("deviation"),
        ),
        "VOLUME": when(
            (size("volumes") >= min_periods)
            & (col("median") > 0)
            & (col("volume") > 0),
            col("volume") / col("median"),
        ),
    }
    strength_structs = (
        struct(lit(kind).alias("kind"), strength.alias("strength"))
        for kind, strength in strength_by_kind.items()
    )
    anomaly_scores = rolling_stats.select(*BAR_KEY, inline(array(*strength_structs)))
    return anomaly_scores.filter(F.abs("strength") > min_strength)


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trend crossovers over the full history of the bronze table.

    The trend signal dominates the score, so its crossovers drive changes in the ranking.
    """
    return find_crossovers(feature_history(Tables(spark, data_dir).bronze))


def abnormal_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price and volume anomalies over the full history of the bronze table.

    Thresholds adapt to each asset, since fixed ones over-flag volatile assets and miss stable ones.
    """
    return find_abnormal_moves(feature_history(Tables(spark, data_dir).bronze))
