"""Detect and adjust for stock splits in a lake that only re-fetches recent history.

After a split the source restates all past prices, but a run re-ingests only some of them. The
deduplicated bars then jump at the boundary between restated and older records, which produces a
spurious return.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    lag,
    lit,
    max_by,
    median,
    product,
    size,
    struct,
    try_divide,
    when,
)

from barlake.functions.arithmetic import relative_change
from barlake.operators.bars import (
    best_rows,
    symbol_date_window,
    drop_null_keys,
    filter_positive_close,
    with_trade_date,
)
from barlake.operators.joins import broadcast_if_small
from barlake.operators.ordered_groups import (
    BLOCK_ROWS,
    OrderedGroups,
    apply_to_ordered_groups,
)
from barlake.schemas import BAR_KEY
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin


def find_restatements(
    bronze: DataFrame,
    min_bars: int = 3,
    factor_bounds: tuple[float, float] = (0.7, 1.4),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find runs that restated a symbol's closes by a median factor outside ``factor_bounds``.

    The factor is the old close divided by the new one. ``stale_bars`` counts the bars last
    ingested before that run, which remain on the old price basis.
    """
    lower_bound, upper_bound = factor_bounds
    deliveries = filter_positive_close(with_trade_date(bronze))
    candidates = pin(
        _find_candidate_symbols(deliveries, lower_bound, upper_bound, min_bars / 2)
    )
    candidate_rows = deliveries.join(
        broadcast_if_small(candidates.select("symbol")), "symbol", "left_semi"
    )

    order = ["ingestion_timestamp"]
    ratios = apply_to_ordered_groups(
        candidate_rows, BAR_KEY, order, _ratios_to_last_delivery, block_rows
    )
    factor = col("factor")
    restated = (
        ratios.groupBy("symbol", "ingestion_timestamp")
        .agg(count("*").alias("compared_bars"), median("ratio").alias("factor"))
        .filter(
            (col("compared_bars") >= min_bars)
            & ((factor <= lower_bound) | (factor >= upper_bound))
        )
    )
    stale = F.filter("last_deliveries", lambda ts: ts < col("ingestion_timestamp"))
    return restated.join(candidates, "symbol").select(
        *restated.columns, size(stale).cast("bigint").alias("stale_bars")
    )


def adjust_for_splits(bronze: DataFrame) -> DataFrame:
    """Back-adjust each symbol's positive closes to the price basis of its latest close.

    All prices from one ingestion run share a basis, so the return between two bars is taken from
    the latest run that contains both. Compounding those returns backward from the latest close
    removes the jumps without needing split dates or ratios.
    """
    deliveries = drop_null_keys(with_trade_date(bronze))
    bars = pin(_with_previous_bar(deliveries))
    boundaries = bars.filter("is_seam").select(*BAR_KEY, "previous_date")
    linked = bars.join(
        _returns_across_run_boundaries(boundaries, filter_positive_close(deliveries)),
        BAR_KEY,
        "left",
    ).select(
        *BAR_KEY,
        "close",
        coalesce("seam_return", "plain_return").alias("linked_return"),
    )
    newest_first = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    later_bars = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_growth = coalesce(
        product(1 + col("linked_return")).over(later_bars), lit(1.0)
    )
    last_close = first("close").over(newest_first)
    return linked.withColumn(
        "adjusted_close", try_divide(last_close, cumulative_growth)
    )


def split_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price restatements in the bronze table.

    Each row indicates a likely split and reports how many bars are still on the old price basis.
    """
    return find_restatements(Tables(spark, data_dir).bronze)


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted closes for the bronze table.

    Without adjustment, a split looks like a crash and triggers alerts for the next 30 sessions.
    """
    return adjust_for_splits(Tables(spark, data_dir).bronze)


def _find_candidate_symbols(
    deliveries: DataFrame, lower_bound: float, upper_bound: float, min_bars: float
) -> DataFrame:
    """Find symbols where at least ``min_bars`` closes changed by a factor outside the bounds.

    Also collects each bar's latest ingestion timestamp. This is a safe pre-filter: a median can
    only be out of bounds if at least half of the ratios are.
    """
    min_close = F.min("close")
    max_close = F.max("close")
    bars = deliveries.groupBy(*BAR_KEY).agg(
        (
            (min_close / max_close <= lower_bound)
            | (max_close / min_close >= upper_bound)
        ).alias("changed"),
        F.max("ingestion_timestamp").alias("last_delivery"),
    )
    symbols = bars.groupBy("symbol").agg(
        count_if("changed").alias("changed_bars"),
        collect_list("last_delivery").alias("last_deliveries"),
    )
    return symbols.filter(col("changed_bars") >= min_bars)


def _ratios_to_last_delivery(deliveries: DataFrame, bars: OrderedGroups) -> DataFrame:
    per_run = bars.cluster(deliveries).groupBy(*BAR_KEY, "ingestion_timestamp")
    ratios = bars.with_neighbours(
        per_run.agg(F.max("close").alias("close")),
        lambda window: {"ratio": lag("close").over(window) / col("close")},
        before=1,
    )
    return ratios.filter(isnotnull("ratio"))


def _with_previous_bar(deliveries: DataFrame) -> DataFrame:
    """Deduplicate bars, keep positive closes, and add the previous date and one-bar return.

    Most adjacent bars were last ingested by the same run, so their return uses that run's closes.
    The rest span a run boundary (``is_seam``), where ``plain_return`` uses the deduplicated closes.
    """
    ingested_close = when(col("close") > 0, struct("ingestion_timestamp", "close"))
    bars = filter_positive_close(
        best_rows(deliveries, last=F.max(ingested_close))
    ).withColumn(
        "previous",
        lag(struct("trade_date", "close", "last")).over(symbol_date_window()),
    )
    is_boundary = col("last.ingestion_timestamp") != col(
        "previous.last.ingestion_timestamp"
    )
    unadjusted_return = relative_change("close", "previous.close")
    last_run_return = relative_change("last.close", "previous.last.close")
    return bars.select(
        *BAR_KEY,
        "close",
        col("previous.trade_date").alias("previous_date"),
        is_boundary.alias("is_seam"),
        when(is_boundary, unadjusted_return)
        .otherwise(last_run_return)
        .alias("plain_return"),
    )


def _returns_across_run_boundaries(
    boundaries: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute the return across each boundary from the latest run with both bars, if any."""
    sides = boundaries.select(
        *BAR_KEY, explode(array("previous_date", "trade_date")).alias("side")
    )
    is_later = col("side") == col("trade_date")
    later_close, earlier_close = (
        F.max(when(is_side, col("close"))) for is_side in (is_later, ~is_later)
    )
    return (
        deliveries.withColumnRenamed("trade_date", "side")
        .join(broadcast_if_small(sides), ["symbol", "side"])
        .groupBy(*BAR_KEY, "ingestion_timestamp")
        .agg(relative_change(later_close, earlier_close).alias("change"))
        .filter(isnotnull("change"))
        .groupBy(*BAR_KEY)
        .agg(max_by("change", "ingestion_timestamp").alias("seam_return"))
    )
