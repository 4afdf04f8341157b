"""Partition the pairwise comparisons within a group into tiles of bounded size.

Group members are hashed into blocks, and each pair of blocks forms a tile, so every pair of members
is compared in exactly one tile. A typical group fits in one tile; a very large one is distributed
across the cluster. Each task compares a tile's members with matrix products and emits rows only
for the matches it finds.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barlake.operators.joins import broadcast_if_small
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

BLOCK_MEMBERS = 500


def group_by_tile(
    members: DataFrame,
    group_cols: Sequence[str],
    sizes: DataFrame,
    block_size: int = BLOCK_MEMBERS,
) -> GroupedData:
    """Replicate each member to every tile that includes its block, then group by tile.

    ``members`` must have a ``symbol`` column. The ``count`` column of ``sizes`` gives each group's
    member count, or an upper bound on it.
    """
    large_groups = sizes.filter(col("count") > block_size).select(
        *group_cols, ceil(col("count") / block_size).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    return (
        members.join(broadcast_if_small(large_groups), list(group_cols), "left")
        .withColumn("block", pmod(xxhash64("symbol"), num_blocks))
        .withColumn("partner_block", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("low_block", least("block", "partner_block"))
        .withColumn("high_block", greatest("block", "partner_block"))
        .groupBy(*group_cols, "low_block", "high_block")
    )


def sort_tile_members(tile: pa.Table) -> pa.RecordBatch:
    """Return a tile's rows as one record batch sorted by symbol."""
    return tile.sort_by("symbol").combine_chunks().to_batches()[0]


def tile_pair_mask(members: pa.RecordBatch) -> np.ndarray:
    """Return a mask that is true at (i, j) if i < j and the pair is assigned to this tile."""
    block = members["block"].to_numpy()
    partner = members["partner_block"].to_numpy()
    return np.triu(partner[:, None] == block[None, :], k=1)


def tile_pair_mask_at(
    members: pa.RecordBatch, row_idx: np.ndarray, col_idx: np.ndarray
) -> np.ndarray:
    """Evaluate ``tile_pair_mask`` at the given indices, for tiles too large for the full matrix."""
    block = members["block"].to_numpy()
    partner = members["partner_block"].to_numpy()
    return (row_idx < col_idx) & (partner[row_idx] == block[col_idx])
