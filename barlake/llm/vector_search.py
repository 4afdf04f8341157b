"""Exact top-k inner product search with branch-and-bound pruning over dimensions.

Rows and queries are hash-partitioned into blocks, and each pair of blocks forms a tile of bounded
size. A tile stores its vectors in columnar layout, one array per dimension, and accumulates a
query's scores one block of dimensions at a time. By the Cauchy-Schwarz inequality, the remaining
dimensions add at most the product of the two vectors' residual norms. Candidates whose upper bound
is below the k-th best known score are pruned, so later blocks read only the remaining ones. The
method follows de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
)

from barlake.llm.corpus import read_table, store
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

_DIMENSIONS_PER_BLOCK = 16
# The squares of larger components could overflow a double.
_MAX_COMPONENT = 1e100
# Relative tolerance on the pruning bounds, well above any floating-point rounding error.
_ROUNDING_MARGIN = 1e-9
_SCORE_RANGE = (-(2**63), 2**63 - 1)


class VerticalBlock:
    """Integer vectors in columnar layout, with residual norms for each block of dimensions.

    Doubles represent sums below 2**53 exactly. For larger sums, ``wide`` uses Python integers.
    """

    def __init__(self, vectors: np.ndarray, wide: bool) -> None:
        self._exact = np.frompyfunc(int, 1, 1) if wide else np.asarray
        # Sort dimensions by descending sum of squares so the residual norms shrink early.
        self._order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self._cuts = range(
            _DIMENSIONS_PER_BLOCK, vectors.shape[1], _DIMENSIONS_PER_BLOCK
        )
        self._columns, self._norms = self._decompose(vectors.T)

    def search(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that may be in the top ``k``, including ties, with scores."""
        query_parts, query_norms = self._decompose(query)
        margin = _ROUNDING_MARGIN * query_norms[0] * self._norms[0].max(initial=0)
        scores = (query_parts[0] @ self._columns[0])[candidates]
        threshold = -math.inf
        for block in range(1, len(query_parts)):
            if len(candidates) > k:
                top_k = np.argpartition(scores, -k)[-k:]
                remaining = zip(query_parts[block:], self._columns[block:], strict=True)
                full_scores = scores[top_k] + sum(
                    p @ c[:, candidates[top_k]] for p, c in remaining
                )
                if full_scores.min() > _SCORE_RANGE[0]:
                    threshold = max(
                        threshold, float(min(full_scores.min(), _SCORE_RANGE[1]))
                    )
                upper_bounds = (
                    scores + query_norms[block] * self._norms[block][candidates]
                )
                retained = np.flatnonzero(upper_bounds >= threshold - margin)
                candidates, scores = candidates[retained], scores[retained]
            scores = scores + self._products(query_parts[block], block, candidates)
        return candidates, np.clip(scores, *_SCORE_RANGE).astype(np.int64)

    def _products(
        self, query_part: np.ndarray, block: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compute one block's inner products. Gathering first is faster only for few candidates."""
        columns = self._columns[block]
        if 8 * len(candidates) < columns.shape[1]:
            return query_part @ columns.take(candidates, axis=1)
        return (query_part @ columns)[candidates]

    def _decompose(self, values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        blocks = np.split(np.ascontiguousarray(values[self._order]), self._cuts)
        sq_norms = np.array([np.square(block).sum(axis=0) for block in blocks])
        return list(map(self._exact, blocks)), np.sqrt(
            np.cumsum(sq_norms[::-1], axis=0)[::-1]
        )


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    block_rows: int = 16_384,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return the ``k`` other rows with the highest inner product for each ``is_query`` row.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantized to ``floor(scale * x)``, so scores are exact integers, clamped to the bigint range.
    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, and ties go to the
    smaller id. If there are fewer than ``k`` other rows, all are returned.

    A row is excluded if its id or vector is null, or if a component is null, not finite or above
    1e100 in magnitude. Shorter vectors are zero-padded. Rows sharing an id are not deduplicated.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) <= _MAX_COMPONENT)
    valid_vectors = vectors.filter(is_valid & col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint"), vector.alias("vector"), is_query.alias("is_query")
    )
    rows = store(
        valid_vectors.withColumn("row", monotonically_increasing_id()), "vectors"
    )
    n_rows, n_queries = rows.agg(count("*"), count_if("is_query")).first()
    n_blocks = {
        "row_block": max(1, math.ceil(n_rows / block_rows)),
        "query_block": max(1, math.ceil(n_queries / block_queries)),
    }

    def assign_tiles(df: DataFrame, hash_key: str, replication_key: str) -> DataFrame:
        return df.select(
            *(col(name).alias(name) for name in ("row", "vec_id", "vector")),
            pmod(F.hash("row"), lit(n_blocks[hash_key])).alias(hash_key),
            explode(sequence(lit(0), lit(n_blocks[replication_key] - 1))).alias(
                replication_key
            ),
        )

    queries = assign_tiles(rows.filter("is_query"), "query_block", "row_block").groupBy(
        *n_blocks
    )
    candidates = assign_tiles(rows, "row_block", "query_block").groupBy(*n_blocks)
    hits = queries.cogroup(candidates).applyInArrow(
        lambda query_table, row_table: _search_tile(query_table, row_table, k, scale),
        "query_row bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(queries: pa.Table, rows: pa.Table, k: int, scale: int) -> pa.Table:
    query_matrix, row_matrix = _quantize([queries["vector"], rows["vector"]], scale)
    max_norms = [
        np.linalg.norm(m, axis=1).max(initial=0) for m in (query_matrix, row_matrix)
    ]
    block = VerticalBlock(row_matrix, wide=math.prod(max_norms) >= 2**52)
    row_numbers = rows["row"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    hits = []
    for query, query_row, query_id in zip(
        query_matrix,
        queries["row"].to_pylist(),
        queries["vec_id"].to_pylist(),
        strict=True,
    ):
        candidates, scores = block.search(
            query, np.flatnonzero(row_numbers != query_row), k
        )
        top_k = np.lexsort((ids[candidates], ~scores))[:k]
        hits += [(query_row, query_id, ids[candidates[i]], scores[i]) for i in top_k]
    columns = np.array(hits, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["query_row", "query_id", "vec_id", "score"])


def _quantize(columns: list[pa.ChunkedArray], scale: int) -> list[np.ndarray]:
    """Matrices of whole numbers, all as wide as the longest vector."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(length.max(initial=0) for length in lengths)
    matrices = [np.zeros((len(array), width)) for array in arrays]
    for matrix, array, length in zip(matrices, arrays, lengths, strict=True):
        matrix[np.arange(width) < length[:, None]] = np.floor(
            scale * array.flatten().to_numpy()
        )
    return matrices


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Return the top five neighbours of each embedding with an id divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings, col("vec_id") % query_every == 0)
