"""Approximate similarity search for highly correlated assets, without an all-pairs comparison.

Two highly correlated assets that trade daily are also correlated within some segment of their date
range. Each series is therefore split into overlapping segments, which are bucketed by
random-hyperplane LSH (Charikar's SimHash), where similar segments agree on most bits. Assets that
share a bucket become candidates only if they also correlate over the half-year context window
around the segment. A common market factor can make eight weeks look similar, but not half a year,
so the candidate count scales with the true pairs rather than quadratically with the assets.
Candidates are then verified exactly.

Small buckets require many hash tables, and shuffling a copy of each segment per table would exceed
the size of the lake, so hashing has two levels. A few coarse hash tables, fixed up to a million
assets, partition the segments into shards. Each task then hashes its shard into small buckets in
memory.

A signature cannot account for the dates on which a thinly traded counterpart has returns, so those
assets are compared exactly with all others, in tiles. False negatives are possible for pairs of
daily traded assets, but there are no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from barlake.functions.arithmetic import total
from barlake.operators.bars import daily_returns
from barlake.operators.correlation import (
    MIN_COMMON_DAYS,
    MIN_VARIANCE,
    cross_correlation_matrix,
    correlate_pairs,
)
from barlake.operators.series import SeriesBatch, pack_series, iter_series_batches
from barlake.operators.tiling import group_by_tile, tile_pair_mask_at, sort_tile_members
from barlake.shipping import register_module_by_value
from barlake.sources.tables import Tables
from barlake.sources.workspace import pin

register_module_by_value(__name__)

# Segments span eight weeks and start every four, so any 60 consecutive sessions contain a full one.
_STEP_DAYS = 28
_SEGMENT_DAYS = 2 * _STEP_DAYS
_CONTEXT_DAYS = 3 * _SEGMENT_DAYS

# An asset trades daily if its share of weekdays with returns never stays below this ratio for long.
_DAILY_FILL_RATIO = 0.8
# How far a pair's context window correlation may fall below the threshold and still be verified.
_CONTEXT_MARGIN = 0.05

_ASSETS_PER_SHARD = 2**17
_ASSETS_PER_BUCKET = 256
_MIN_KEY_BITS = 3
# Probability that two similar segments in the same shard share no bucket.
_SHARD_MISS_RATE = 0.2

# A block is shuffled once per block it is paired with, so blocks are large: about 100 MB of
# segments or series. A task compares them in batches of a few hundred rows.
_BLOCK_MEMBERS = 2**18
_BLOCK_RETURNS = 2**23
_ROWS_PER_BATCH = 512
# Minimum tile count when comparing thinly traded assets with all others, to ensure parallelism.
_MIN_TILES = 24

_PAIR_SCHEMA = "symbol_a string, symbol_b string"
_RESULT_SCHEMA = f"{_PAIR_SCHEMA}, common_days bigint, correlation double"


@dataclass(frozen=True)
class SignatureIndex:
    """An LSH index of segments with ``tables`` independent hash tables of ``key_bits``-bit keys."""

    key_bits: int
    tables: int

    @classmethod
    def sized_for(
        cls,
        num_assets: int,
        correlation: float,
        miss_rate: float = 0.02,
        per_bucket: int = _ASSETS_PER_BUCKET,
        found_in_bucket: float = 1.0,
    ) -> Self:
        """Size the index with enough key bits for small buckets and enough tables to keep recall.

        ``miss_rate`` is the probability that two segments with the given ``correlation`` are never
        matched, where ``found_in_bucket`` is the probability of a match in each shared bucket.
        """
        key_bits = max(
            _MIN_KEY_BITS, math.ceil(math.log2(max(num_assets, 1) / per_bucket))
        )
        bit_match_prob = 1 - math.acos(min(correlation, 0.999)) / math.pi
        table_recall = found_in_bucket * bit_match_prob**key_bits
        return cls(
            key_bits, math.ceil(math.log(miss_rate) / math.log(1 - table_recall))
        )

    def keys(self, vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the hash keys, with one row per table and one column per vector."""
        planes = rng.standard_normal((self.tables, _SEGMENT_DAYS, self.key_bits))
        return np.array(
            [(vectors @ table > 0) @ 2 ** np.arange(self.key_bits) for table in planes]
        )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map packed series to one row per segment, with its buckets and context window."""
        for series in iter_series_batches(batches):
            for segment_id, series_indices, vectors, contexts in _iter_segments(series):
                rng = np.random.default_rng(segment_id % 2**32)
                keys = self.keys(vectors, rng)
                buckets = keys.T + rng.integers(2**62, size=self.tables)
                yield pa.record_batch(
                    {
                        "symbol": series.rows["symbol"].take(series_indices),
                        "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
                        "context": pa.array(
                            map(np.ndarray.tobytes, contexts), pa.binary()
                        ),
                    }
                )


@dataclass(frozen=True)
class _SegmentContexts:
    """Context window returns for a shard's segments, excluding days on which all are missing."""

    present: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray) -> Self:
        returns = contexts.compress(~np.isnan(contexts).all(axis=0), axis=1)
        present = ~np.isnan(returns)
        return cls(present, np.where(present, returns, 0).astype(np.float32))

    def close_pairs(
        self, keys: np.ndarray, min_cosine: float, min_days: int
    ) -> np.ndarray:
        """Return the left and right row indices of pairs with the same key and similar returns."""
        order = np.argsort(keys, kind="stable")
        matches = []
        for rows in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            batches = (
                rows[i : i + _ROWS_PER_BATCH]
                for i in range(0, len(rows), _ROWS_PER_BATCH)
            )
            for left, right in combinations_with_replacement(batches, 2):
                matches.append(self._compare(left, right, min_cosine, min_days))
        return np.concatenate(matches, axis=1)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, min_cosine: float, min_days: int
    ) -> np.ndarray:
        def masked_norms(returns: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.square(returns) @ self.present[other_rows].astype(np.float32).T
            )

        x, y = self.moves[left], self.moves[right]
        norms_x = masked_norms(x, right)
        norms_y = norms_x if left is right else masked_norms(y, left)
        # Contexts are centred, so cosine similarity over common days approximates correlation.
        a, b = np.divmod(
            np.flatnonzero(x @ y.T > min_cosine * norms_x * norms_y.T), len(right)
        )
        pairs = np.array([left[a], right[b]])[:, left[a] < right[b]]
        return pairs[:, self.present[pairs].all(axis=0).sum(axis=1) >= min_days]


@dataclass(frozen=True)
class _ReturnsBatch:
    """A batch of packed series, with their ``returns`` as a matrix over the ``days`` they cover."""

    rows: pa.RecordBatch
    days: np.ndarray
    returns: np.ndarray


def find_similar_assets(
    returns: DataFrame,
    min_correlation: float = 0.9,
    min_days: int = MIN_COMMON_DAYS,
    block_members: int = _BLOCK_MEMBERS,
) -> DataFrame:
    """Find nearly all pairs reaching ``min_correlation`` over at least ``min_days`` common days."""
    series = pack_series(returns, "daily_return").where(size("trade_date") >= min_days)
    series = pin(series.withColumn("is_thin", _is_thinly_traded(min_days)))

    def select_series(side: str) -> DataFrame:
        series_struct = struct("trade_date", "daily_return").alias(side)
        return series.select(col("symbol").alias(f"symbol_{side}"), series_struct)

    return (
        find_candidate_pairs(
            series.where(~col("is_thin")), min_correlation, min_days, block_members
        )
        .join(select_series("a"), "symbol_a")
        .join(select_series("b"), "symbol_b")
        .mapInArrow(_verify_candidates, _RESULT_SCHEMA)
        .where(
            (col("common_days") >= min_days) & (col("correlation") >= min_correlation)
        )
        .unionByName(
            _find_thinly_traded_pairs(series, min_correlation, min_days, block_members)
        )
    )


def find_candidate_pairs(
    series: DataFrame,
    min_correlation: float = 0.9,
    min_days: int = MIN_COMMON_DAYS,
    block_members: int = _BLOCK_MEMBERS,
) -> DataFrame:
    """Find candidate pairs for exact verification in the packed series of daily traded assets."""
    # Days on which only one of the two assets has a return reduce their segments' similarity.
    min_similarity = min_correlation * math.sqrt(_DAILY_FILL_RATIO)
    index = SignatureIndex.sized_for(
        series.count(),
        min_similarity,
        per_bucket=_ASSETS_PER_SHARD,
        found_in_bucket=1 - _SHARD_MISS_RATE,
    )
    signatures = series.mapInArrow(
        index.sign, "symbol string, buckets array<bigint>, context binary"
    )
    entries = pin(signatures).select(
        "symbol", "context", explode("buckets").alias("bucket")
    )

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        members = sort_tile_members(tile)
        contexts = np.frombuffer(b"".join(members["context"].to_pylist()), np.float16)
        contexts = contexts.reshape(len(members), -1)
        shard = _SegmentContexts.of(contexts)
        pair_ids = np.empty(0, np.int64)
        for keys in _compute_bucket_keys(
            contexts, min_similarity, members["bucket"][0].as_py()
        ):
            a, b = shard.close_pairs(
                keys, min_correlation - _CONTEXT_MARGIN, min(min_days, MIN_COMMON_DAYS)
            )
            pair_ids = np.union1d(
                pair_ids, (a * len(members) + b)[tile_pair_mask_at(members, a, b)]
            )
        a, b = np.divmod(pair_ids, len(members))
        symbols = members["symbol"]
        return pa.table({"symbol_a": symbols.take(a), "symbol_b": symbols.take(b)})

    tiles = group_by_tile(
        entries, ["bucket"], entries.groupBy("bucket").count(), block_members
    )
    return tiles.applyInArrow(find_tile_candidates, _PAIR_SCHEMA).distinct()


def approx_similar_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset pairs in the bronze table whose returns have a correlation of at least 0.9.

    These are share classes, trackers and misspelt duplicates, which cluster in the ranking.
    """
    return find_similar_assets(daily_returns(Tables(spark, data_dir).bronze))


def _is_thinly_traded(min_days: int) -> Column:
    """Check whether any ``min_days`` consecutive returns span too many days for daily trading."""
    max_span_days = min_days * 7 / 5 / _DAILY_FILL_RATIO
    end_dates = F.slice("trade_date", min_days, size("trade_date"))
    return (
        array_max(zip_with(end_dates, "trade_date", lambda a, b: datediff(a, b)))
        >= max_span_days
    )


def _iter_segments(
    series: SeriesBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each segment's ID with the indices, centred returns and contexts of non-flat series.

    A series' first segment starts at its first step and its last segment ends at its last step, so
    every return is covered. A context window extends the segment by eight weeks on either side.
    """
    days = series.days()
    returns = series.values("daily_return")
    first_segment = days[series.starts] // _STEP_DAYS
    last_segment = np.maximum(
        days[series.starts + series.lengths - 1] // _STEP_DAYS - 1, first_segment
    )
    for segment_id in np.union1d(days // _STEP_DAYS, days // _STEP_DAYS - 1).tolist():
        offsets = days - segment_id * _STEP_DAYS + _SEGMENT_DAYS
        bar_indices = np.flatnonzero((offsets >= 0) & (offsets < _CONTEXT_DAYS))
        contexts = np.full((len(series), _CONTEXT_DAYS), np.nan)
        contexts[series.owners[bar_indices], offsets[bar_indices]] = returns[
            bar_indices
        ]

        vectors = _centred_segment_returns(contexts)
        has_variance = (vectors**2).sum(axis=1) >= MIN_VARIANCE
        indices = np.flatnonzero(
            has_variance & (first_segment <= segment_id) & (segment_id <= last_segment)
        )
        centred = contexts[indices] - np.nanmean(
            contexts[indices], axis=1, keepdims=True
        )
        scaled = centred / np.nanmax(np.abs(centred), axis=1, keepdims=True)
        yield segment_id, indices, vectors[indices], scaled.astype(np.float16)


def _centred_segment_returns(contexts: np.ndarray) -> np.ndarray:
    """Return the centred returns of each context's middle segment, with missing values as 0."""
    segments = np.ma.masked_invalid(
        contexts[:, _SEGMENT_DAYS:-_SEGMENT_DAYS].astype(float)
    )
    return (segments - segments.mean(axis=1, keepdims=True)).filled(0)


def _compute_bucket_keys(
    contexts: np.ndarray, min_similarity: float, seed: int
) -> np.ndarray:
    """Hash a shard's segments to one row of keys per table. A small shard uses a single bucket."""
    if len(contexts) <= _ROWS_PER_BATCH:
        return np.zeros((1, len(contexts)), np.int64)
    index = SignatureIndex.sized_for(len(contexts), min_similarity, _SHARD_MISS_RATE)
    return index.keys(_centred_segment_returns(contexts), np.random.default_rng(seed))


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        a, b = (
            SeriesBatch.of(pa.RecordBatch.from_struct_array(pairs[side]))
            for side in "ab"
        )
        days = np.union1d(a.days(), b.days())
        returns = (side.matrix("daily_return", days) for side in (a, b))
        common_days, correlation = correlate_pairs(*returns)
        yield pa.record_batch(
            {
                "symbol_a": pairs["symbol_a"],
                "symbol_b": pairs["symbol_b"],
                "common_days": common_days,
                "correlation": pa.array(correlation, from_pandas=True),
            }
        )


def _find_thinly_traded_pairs(
    series: DataFrame, min_correlation: float, min_days: int, block_members: int
) -> DataFrame:
    """Find all qualifying pairs with a thinly traded asset, using a blocked cross join."""

    def block_count(is_member: Column, min_blocks: int) -> Column:
        by_members = count_if(is_member) / block_members
        by_returns = total(when(is_member, size("trade_date"))) / _BLOCK_RETURNS
        return ceil(greatest(by_members, by_returns, lit(min_blocks)))

    counts = series.agg(
        block_count(col("is_thin"), 1).alias("thin"),
        block_count(lit(True), _MIN_TILES).alias("any"),
    )
    num_blocks = counts.first().asDict()

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block = pmod(F.hash("symbol"), lit(num_blocks[side]))
        other_blocks = explode(sequence(lit(0), lit(num_blocks[other_side] - 1)))
        columns = (col(name).alias(name) for name in df.columns)
        return df.select(
            *columns, block.alias(side), other_blocks.alias(other_side)
        ).groupBy(*num_blocks)

    def compare_batches(thin: _ReturnsBatch, others: _ReturnsBatch) -> pa.Table:
        _, left, right = np.intersect1d(thin.days, others.days, return_indices=True)
        days, correlation = cross_correlation_matrix(
            thin.returns[:, left], others.returns[:, right]
        )
        a, b = np.nonzero((days >= min_days) & (correlation >= min_correlation))
        left_symbols = thin.rows["symbol"].take(a)
        right_symbols = others.rows["symbol"].take(b)
        pairs = _pair_table(left_symbols, right_symbols, days[a, b], correlation[a, b])
        # Drop self-pairs and deduplicate pairs of two thinly traded assets, which appear twice.
        is_daily = pc.invert(others.rows["is_thin"].take(b))
        return pairs.filter(pc.or_(pc.less(left_symbols, right_symbols), is_daily))

    def find_tile_pairs(thin: pa.Table, others: pa.Table) -> pa.Table:
        thin_batches = list(_iter_returns_batches(thin))
        matches = (
            compare_batches(a, b)
            for b in _iter_returns_batches(others)
            for a in thin_batches
        )
        empty_symbols = pa.array([], thin.schema.field("symbol").type)
        empty_pairs = _pair_table(
            empty_symbols, empty_symbols, np.empty(0, np.int64), np.empty(0)
        )
        return pa.concat_tables([empty_pairs, *filter(len, matches)]).combine_chunks()

    tiles = replicate_to_tiles(series.where("is_thin"), "thin", "any").cogroup(
        replicate_to_tiles(series, "any", "thin")
    )
    return tiles.applyInArrow(find_tile_pairs, _RESULT_SCHEMA)


def _iter_returns_batches(packed_series: pa.Table) -> Iterator[_ReturnsBatch]:
    for series in iter_series_batches(packed_series.to_batches(_ROWS_PER_BATCH)):
        days = np.unique(series.days())
        yield _ReturnsBatch(series.rows, days, series.matrix("daily_return", days))


def _pair_table(
    left_symbols: pa.Array,
    right_symbols: pa.Array,
    days: np.ndarray,
    correlation: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "symbol_a": pc.min_element_wise(left_symbols, right_symbols),
            "symbol_b": pc.max_element_wise(left_symbols, right_symbols),
            "common_days": days,
            "correlation": correlation,
        }
    )
