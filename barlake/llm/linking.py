"""Link the members of each group by set similarity without emitting every similar pair.

Each set is shuffled to a *tile* of bounded size, which compares its members by matrix
multiplication and emits at most one link per member. A group too large for one tile is hashed into
buckets, and its *leader* (the member with the highest typicality) is replicated to each. Members
linked to the leader are transitively connected, so a group of near-duplicates takes linear time
regardless of size. Only the unmatched members are compared with the whole group, block by block,
so no link that could merge two components is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from barlake.llm.corpus import store
from barlake.llm.ragged import run_offsets, rebatch_by_group
from barlake.operators.joins import broadcast_if_small
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

BLOCK_MEMBERS = 1024

_BLOCK_VALUES = 1 << 19
# Split blocks into smaller buckets for the leader comparison to cut cost and increase parallelism.
_PARTS_PER_BLOCK = 8
_MATRIX_CELLS = 1 << 22
_BATCH_BYTES = 4 << 20


def link_groups(members: DataFrame, threshold: float, block_members: int) -> DataFrame:
    """Return ``(node, root)`` links with the same connectivity as all similar pairs per ``group``.

    Each member has a ``node``, sorted distinct ``values`` and a ``typicality``. If ``is_sketch`` is
    true, the values are a bottom-k sketch and Jaccard similarity is estimated rather than exact.
    """
    members = store(members.withColumn("size", size("values")), "members")
    required_blocks = greatest(
        count("*") / block_members, F.sum("size") / _BLOCK_VALUES
    )
    num_blocks = least(ceil(required_blocks), count("*")).cast("int")
    group_stats = members.groupBy("group").agg(
        num_blocks.alias("blocks"),
        least(num_blocks * _PARTS_PER_BLOCK, count("*")).cast("int").alias("parts"),
        F.max(struct("typicality", "node"))["node"].alias("leader"),
    )
    large_groups = broadcast_if_small(group_stats.filter(col("blocks") > 1))

    enriched = members.join(large_groups, "group", "left").fillna(
        1, ["blocks", "parts"]
    )
    enriched = enriched.withColumn("leads", col("node").eqNullSafe(col("leader")))
    bucket_ids = when(col("leads"), _all_buckets("parts")).otherwise(
        array(_hash_bucket("parts"))
    )
    bucketed = enriched.select(
        "*", lit(0).alias("row"), explode(bucket_ids).alias("column")
    )
    links = store(_link_tiles(bucketed, threshold), "links")
    if large_groups.isEmpty():
        return links.select("node", "root")

    large_group_members = enriched.filter(col("blocks") > 1)
    leader_links = links.withColumnRenamed("root", "leader")
    unmatched = large_group_members.filter(~col("leads")).join(
        leader_links, ["group", "node", "leader"], "anti"
    )
    unmatched = store(unmatched, "loose-members")
    tile_row_counts = broadcast_if_small(
        unmatched.groupBy("group").agg(num_blocks.alias("rows"))
    )
    probes = unmatched.join(tile_row_counts, "group").select(
        "*",
        _hash_bucket("rows").alias("row"),
        explode(_all_buckets("blocks")).alias("column"),
    )
    candidates = large_group_members.join(tile_row_counts, "group").select(
        "*",
        explode(_all_buckets("rows")).alias("row"),
        _hash_bucket("blocks").alias("column"),
    )
    cross_block_links = store(
        _link_tiles(probes.unionByName(candidates), threshold), "links-across"
    )
    return links.unionByName(cross_block_links).select("node", "root")


def find_similar_sets(
    sets: list[np.ndarray], is_sketch: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a square boolean matrix of the pairs that meet the Jaccard similarity threshold.

    Two sketches contain every value of their sets up to the smaller of their maximums. The values
    up to that bound form a sketch of the union, and the fraction present in both estimates the
    similarity. Full sets have no upper bound, so the same ratio is exact.
    """
    upper_bounds = np.where(
        is_sketch, [values[-1] for values in sets], np.iinfo(np.int64).max
    )
    prefix_sizes = np.array(
        [values.searchsorted(upper_bounds, "right") for values in sets]
    )
    overlaps = _intersection_sizes(sets)
    return (
        overlaps * threshold.denominator
        >= (prefix_sizes + prefix_sizes.T - overlaps) * threshold.numerator
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes, valid only off the diagonal."""
    values = np.concatenate(sets)
    order = values.argsort()
    frequencies = np.diff(run_offsets(values[order]))
    set_indices = np.arange(len(sets)).repeat([len(value_set) for value_set in sets])
    rows = set_indices[order[(frequencies > 1).repeat(frequencies)]]
    columns = np.arange(np.count_nonzero(frequencies > 1)).repeat(
        frequencies[frequencies > 1]
    )
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = _MATRIX_CELLS // len(sets)
    for start, end in pairwise(run_offsets(columns // chunk_width)):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each member's connected component."""
    roots = np.full(len(adjacency), -1)
    for start_node in adjacency.any(axis=1).nonzero()[0]:
        frontier = [start_node] if roots[start_node] < 0 else []
        while len(frontier):
            roots[frontier] = start_node
            frontier = (adjacency[frontier].any(axis=0) & (roots < 0)).nonzero()[0]
    return np.where(roots < 0, np.arange(len(adjacency)), roots)


def _link_tiles(members: DataFrame, threshold: float) -> DataFrame:
    """Link each member to its component's root in the tile: the leader, or else the lowest node."""
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    tile_keys = ["group", "row", "column"]

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile", _BATCH_BYTES):
            sets, is_sketch = (
                batch[name].to_numpy(False) for name in ("values", "is_sketch")
            )
            roots = np.empty(len(batch), np.int64)
            for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
                adjacency = find_similar_sets(
                    list(sets[start:end]), is_sketch[start:end], threshold_ratio
                )
                roots[start:end] = start + _find_component_roots(adjacency)
            links = batch.select(["group", "node"]).append_column(
                "root", batch["node"].take(roots)
            )
            yield links.filter(roots != np.arange(len(batch)))

    tiles = members.select(
        xxhash64(*tile_keys).alias("tile"),
        "group",
        "node",
        "leads",
        "values",
        "is_sketch",
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", desc("leads"), "node"
    )
    return sorted_tiles.mapInArrow(
        link_partition, "group bigint, node bigint, root bigint"
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(F.hash("node"), col(num_buckets_col))


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0), col(num_buckets_col) - 1)
