"""Asset comovement: benchmark beta, peer correlations and correlation clusters."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull, sqrt, when

from barlake.operators.bars import daily_returns
from barlake.operators.components import connected_components
from barlake.operators.correlation import (
    MIN_COMMON_DAYS,
    MIN_VARIANCE,
    correlation_matrix,
)
from barlake.operators.rolling import rolling_moments
from barlake.operators.series import SeriesBatch, pack_series, iter_series_batches
from barlake.operators.tiling import (
    BLOCK_MEMBERS,
    group_by_tile,
    tile_pair_mask,
    sort_tile_members,
)
from barlake.schemas import BAR_KEY
from barlake.shipping import register_module_by_value
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin

register_module_by_value(__name__)

BENCHMARK = "QBENCHX"

_MARKET_MOMENTS_SCHEMA = """
    symbol string, trade_date date, pairs double, covariance double, variance double,
    market_variance double"""

_PEER_CORRELATION_SCHEMA = "feed_id bigint, symbol_a string, symbol_b string, common_days bigint, correlation double"


def compute_rolling_beta(
    returns: DataFrame, benchmark: str = BENCHMARK, days: int = 60
) -> DataFrame:
    """Compute each asset's rolling beta and correlation to the benchmark over ``days`` common days.

    Both are null if the benchmark has near-zero variance. Otherwise, an asset with near-zero
    variance has beta 0 and a null correlation.
    """
    market_returns = returns.where(col("symbol") == benchmark).select(
        "trade_date", col("daily_return").alias("market_return")
    )
    # Safe to broadcast: a single symbol has at most one return per calendar day.
    paired_returns = returns.join(broadcast(market_returns), "trade_date")
    moments = pack_series(paired_returns, "daily_return", "market_return").mapInArrow(
        partial(_compute_market_moments, days=days), _MARKET_MOMENTS_SCHEMA
    )
    covariance = col("covariance")
    variance = col("variance")
    market_variance = when(
        col("market_variance") >= MIN_VARIANCE, col("market_variance")
    )
    has_variance = variance >= MIN_VARIANCE
    return moments.where(col("pairs") >= days).select(
        *BAR_KEY,
        (when(has_variance, covariance).otherwise(0.0) / market_variance).alias("beta"),
        when(has_variance, covariance / sqrt(variance * market_variance)).alias(
            "correlation"
        ),
    )


def correlate_peers(
    returns: DataFrame,
    watchlist: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Correlate each pair of symbols in the same feed with at least ``min_days`` common days."""
    tiles = _tile_by_feed(returns, watchlist, block_members)
    return tiles.applyInArrow(
        lambda tile: _correlate_tile(tile, min_days), _PEER_CORRELATION_SCHEMA
    )


def group_by_comovement(
    returns: DataFrame,
    watchlist: DataFrame,
    min_correlation: float = 0.6,
    min_days: int = MIN_COMMON_DAYS,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster watchlist symbols into connected components of strongly correlated peers.

    Each tile computes its components locally and emits one row per symbol instead of one per
    pair. The distributed step only has to merge components for feeds that span several tiles.
    """
    tiles = _tile_by_feed(returns, watchlist, block_members)
    tile_roots = pin(
        tiles.applyInArrow(
            lambda tile: _link_tile(tile, min_correlation, min_days),
            "symbol string, leader string, links bigint",
        )
    )
    roots = connected_components(tile_roots.select("symbol", "leader")).toDF(
        "symbol", "group_symbol"
    )
    group_sizes = pin(
        roots.groupBy("group_symbol").agg((count("*") + 1).alias("group_size"))
    )
    degrees = tile_roots.groupBy("symbol").agg(F.sum("links").alias("links"))
    return (
        watchlist.join(degrees, "symbol", "left")
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .fillna({"group_size": 1, "links": 0})
        .select("symbol", "group_symbol", "group_size", "links")
    )


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 60-day beta of every asset in the bronze table.

    Beta helps separate asset-specific performance from market exposure.
    """
    return compute_rolling_beta(daily_returns(Tables(spark, data_dir).bronze))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations within each feed of the watchlist.

    Highly correlated assets near the top of the ranking offer little diversification.
    """
    tables = Tables(spark, data_dir)
    return correlate_peers(daily_returns(tables.bronze), tables.watchlist)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each watchlist symbol to a comovement group, labelled by the group's first symbol.

    Selecting one asset per group diversifies risk better than selecting the top-ranked assets.
    """
    tables = Tables(spark, data_dir)
    return group_by_comovement(daily_returns(tables.bronze), tables.watchlist)


def _compute_market_moments(
    batches: Iterator[pa.RecordBatch], days: int
) -> Iterator[pa.RecordBatch]:
    for series in iter_series_batches(batches):
        returns = series.values("daily_return")
        market_returns = series.values("market_return")
        joint_moments = rolling_moments(series, days, returns, market_returns)
        yield series.unpack(
            pairs=joint_moments.pairs,
            covariance=joint_moments.covariance(),
            variance=rolling_moments(series, days, returns).covariance(),
            market_variance=rolling_moments(series, days, market_returns).covariance(),
        )


def _tile_by_feed(
    returns: DataFrame, watchlist: DataFrame, block_members: int
) -> GroupedData:
    peers = watchlist.where(isnotnull("feed_id")).select("symbol", "feed_id")
    members = pack_series(returns, "daily_return").join(peers, "symbol")
    return group_by_tile(
        members, ["feed_id"], peers.groupBy("feed_id").count(), block_members
    )


def _correlate_tile(tile: pa.Table, min_days: int) -> pa.Table:
    members = sort_tile_members(tile)
    common_days, correlation = correlation_matrix(
        SeriesBatch.of(members).matrix("daily_return")
    )
    a, b = np.nonzero(tile_pair_mask(members) & (common_days >= min_days))
    return pa.table(
        {
            "feed_id": members["feed_id"].take(a),
            "symbol_a": members["symbol"].take(a),
            "symbol_b": members["symbol"].take(b),
            "common_days": common_days[a, b],
            "correlation": pa.array(correlation[a, b], from_pandas=True),
        }
    )


def _link_tile(tile: pa.Table, min_correlation: float, min_days: int) -> pa.Table:
    """Return each non-isolated symbol's degree and the first symbol in its connected component."""
    members = sort_tile_members(tile)
    common_days, correlation = correlation_matrix(
        SeriesBatch.of(members).matrix("daily_return")
    )
    adjacency = (
        tile_pair_mask(members)
        & (common_days >= min_days)
        & (correlation >= min_correlation)
    )
    adjacency |= adjacency.T

    labels = np.arange(len(adjacency))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        labels = labels[
            np.where(adjacency, labels[None, :], labels[:, None]).min(axis=1)
        ]

    symbols = members["symbol"]
    degrees = adjacency.sum(axis=1)
    components = pa.table(
        {"symbol": symbols, "leader": symbols.take(labels), "links": degrees}
    )
    return components.filter(degrees > 0)
