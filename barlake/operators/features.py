"""Returns, moving averages and volatility. Window lengths count bars, not calendar days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc_nulls_last,
    last,
    lead,
    row_number,
    stddev_samp,
    when,
)

from barlake.functions.arithmetic import relative_change, snap_to_price
from barlake.operators.bars import (
    symbol_date_window,
    close_return,
    drop_null_keys,
    select_best_bars,
)
from barlake.operators.ordered_groups import BlockedGroups, cumulative_window
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables, write_table
from barlake.sources.workspace import scratch_folder

SHORT_WINDOW = 7
LONG_WINDOW = 30

# Number of bars needed to compute a bar's features, including the current bar.
FEATURE_SPAN = LONG_WINDOW + 1


def trailing_window(length: int, window: WindowSpec | None = None) -> WindowSpec:
    """Return a window frame covering the current bar and the previous ``length - 1`` bars."""
    return (window or symbol_date_window()).rowsBetween(1 - length, Window.currentRow)


def last_known_close(window: WindowSpec) -> Column:
    """Forward-fill ``close`` over the window."""
    return last("close", ignorenulls=True).over(cumulative_window(window))


def add_features(
    bars: DataFrame,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
    keep: Sequence[str] = (),
    block_rows: int | None = None,
) -> DataFrame:
    """Add five features to each bar in one shuffle and one sort, retaining the ``keep`` columns.

    Feature names include their window length. Bars with a null close are not skipped: returns to
    and from them are null, and moving averages ignore the null. Setting ``block_rows`` splits each
    symbol's history into parallel blocks, which only helps with fewer symbols than cores.
    """
    sma_lengths = {f"sma_{length}": length for length in (short, long)}

    def build_features(window: WindowSpec) -> dict[str, Column]:
        daily_return = close_return(1, window)
        return {
            "return_1d": daily_return,
            f"return_{long}d": close_return(long, window),
            **{
                name: avg("close").over(trailing_window(n, window))
                for name, n in sma_lengths.items()
            },
            f"volatility_{short}d": stddev_samp(daily_return).over(
                trailing_window(short, window)
            ),
            "_price": last_known_close(window),
        }

    bars = bars.select(*BAR_KEY, "close", "volume", *keep)
    if block_rows is None:
        features = bars.withColumns(build_features(symbol_date_window()))
    else:
        symbol_groups = BlockedGroups(
            ["symbol"], [asc_nulls_last("trade_date")], block_rows
        )
        features = symbol_groups.with_neighbours(
            bars, build_features, before=max(short, long)
        )
    snapped_smas = {
        name: snap_to_price(col(name), col("_price")) for name in sma_lengths
    }
    return features.withColumns(snapped_smas).drop("_price")


def feature_history(bronze: DataFrame) -> DataFrame:
    """Compute features for every deduplicated bronze bar with a non-null symbol and trade date."""
    return add_features(drop_null_keys(select_best_bars(bronze)))


def recent_bars(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return the bars needed for each group's latest features; ``recency`` is 1 for the latest.

    A bar with a null trade date is kept only if its group has no dated bars.
    """
    recency = col("recency")
    return (
        bars.withColumn("recency", row_number().over(_latest_first_window(keys)))
        .filter(recency <= FEATURE_SPAN)
        .filter((recency == 1) | col("trade_date").isNotNull())
    )


def get_latest_features(
    bars: DataFrame, keys: Sequence[str] = ("symbol",), **aggregates: Column
) -> DataFrame:
    """Return each group's latest bar with its features, without computing them for older bars.

    ``aggregates`` are additional columns computed over the group's ``recent_bars``.
    """

    def value_at(recency: int, name: str) -> Column:
        return F.max(when(col("recency") == recency, col(name)))

    def last_n_values(n: int, name: str) -> Column:
        return when(col("recency") <= n, col(name))

    def mean_close(length: int) -> Column:
        closes = last_n_values(length, "close")
        return snap_to_price(avg(closes), F.max(closes))

    daily_return = relative_change(
        "close", lead("close").over(_latest_first_window(keys))
    )
    recent = recent_bars(bars, keys).withColumn("daily", daily_return)
    return recent.groupBy(*keys).agg(
        *(value_at(1, name).alias(name) for name in ("trade_date", "close", "volume")),
        value_at(1, "daily").alias("return_1d"),
        relative_change(value_at(1, "close"), value_at(FEATURE_SPAN, "close")).alias(
            "return_30d"
        ),
        mean_close(SHORT_WINDOW).alias("sma_7"),
        mean_close(LONG_WINDOW).alias("sma_30"),
        stddev_samp(last_n_values(SHORT_WINDOW, "daily")).alias("volatility_7d"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def write_feature_history(bronze: DataFrame, output_path: str) -> DataFrame:
    """Write the features of every bar to a table sorted by symbol and trade date.

    The input is range-partitioned by symbol, so the window sort already gives the output order.
    """
    history = add_features(select_best_bars(bronze).repartitionByRange("symbol"))
    return write_table(
        history.sortWithinPartitions("symbol", asc_nulls_last("trade_date")),
        output_path,
    )


def market_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the full feature history of the bronze table.

    Silver keeps only the latest row per symbol, but charts and research need the full history.
    """
    target = target or scratch_folder(spark, "market_features")
    return write_feature_history(Tables(spark, data_dir).bronze, target)


def _latest_first_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(desc_nulls_last("trade_date"))
