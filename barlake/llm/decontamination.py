"""Benchmark contamination detection using only built-in Spark expressions.

A short item in a long document has near-zero Jaccard similarity with it, so matching uses
*containment*: the fraction of the item's shingles present in the document. As in Zhu et al., "LSH
Ensemble" (2016), the indexed sets are partitioned by size, and each partition gets a signature
tuned to that size.

A document's signature is the MinHash of each block of consecutive shingles. A block's MinHash is
in an item's set with a probability equal to the fraction of the block that the item contains. A
partition's block size is the square root of its minimum item size, so its items span several
blocks while longer items need fewer probes. A verbatim copy covers a whole block and is always
found. An edited copy is missed only if every block's MinHash comes from an edited shingle.
Candidates are then verified against the full shingle sets.

Many items and documents start with the same instruction. This boilerplate is excluded from the
index when an item has enough rare shingles, to avoid a cross product of candidate pairs.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    lower,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from barlake.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    read_table,
    store,
    sanitize_text,
    exclude_documents,
)
from barlake.llm.expressions import (
    bind,
    find_matches,
    map_ngrams,
    prefix_scan,
    shingle_hashes,
)
from barlake.operators.joins import broadcast_if_small, null_safe_join

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ITEM_KEY = ("item_id", "item_hash")
# Shingles that occur in more than this many items are treated as boilerplate.
_FEW_ITEMS = 8
# Up to this block size, indexing individual elements is faster than slicing the array.
_LONGEST_PICKED = 8


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_shingles``, ``shared_shingles``
    and their ratio ``containment``, which is at least ``min_containment``. Words are
    case-insensitive runs of letters and digits. A text with fewer than ``width`` words is a single
    shingle, so such an item matches only a document with exactly those words. Null and empty texts
    never match. Null ids are preserved, duplicates are reported once and other columns are ignored.
    """
    words = find_matches(lower(sanitize_text()), _WORD_PATTERN)
    hashes = shingle_hashes(words, width)
    shingles = map_ngrams(words, width, partial(concat_ws, " "))

    items_df = benchmark.select("item_id", "text").distinct()
    items_df = items_df.select(
        "item_id",
        xxhash64("text").alias("item_hash"),
        hashes.alias("hashes"),
        array_distinct(shingles).alias("wanted"),
    )
    items_df = store(items_df, "items")
    index_df = broadcast_if_small(_index(items_df, min_containment))
    # Size classes are powers of two, so at most 31 rows are collected.
    size_classes = sorted(
        row.size_class for row in index_df.select("size_class").distinct().collect()
    )

    signatures = bind(
        hashes, lambda bound_hashes: _signatures(bound_hashes, size_classes or [0])
    )
    probes_df = documents.select(*document_key_columns(), "text").select(
        *DOCUMENT_KEY, inline(signatures)
    )
    probes_df = probes_df.select(
        *DOCUMENT_KEY, "size_class", explode("signature").alias("minhash")
    )
    hits_df = probes_df.join(index_df, ["size_class", "minhash"])
    candidates_df = hits_df.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct(*_ITEM_KEY)).alias("items")
    )

    candidate_docs_df = null_safe_join(
        documents.select(*document_key_columns(), "text"), candidates_df, DOCUMENT_KEY
    )
    pairs_df = candidate_docs_df.select(*DOCUMENT_KEY, shingles.alias("held"), "items")
    pairs_df = pairs_df.select(*DOCUMENT_KEY, "held", inline("items"))
    pairs_df = null_safe_join(
        pairs_df, broadcast_if_small(items_df.select(*_ITEM_KEY, "wanted")), _ITEM_KEY
    )
    overlap_df = pairs_df.groupBy(*DOCUMENT_KEY, *_ITEM_KEY).agg(
        F.max(F.size("wanted")).cast("bigint").alias("item_shingles"),
        F.max(F.size(array_intersect("held", "wanted")))
        .cast("bigint")
        .alias("shared_shingles"),
    )
    containment = try_divide("shared_shingles", "item_shingles")
    verified_df = overlap_df.withColumn("containment", containment).filter(
        containment >= min_containment
    )
    return verified_df.drop("item_hash")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contamination_df = find_contamination(documents, benchmark, min_containment, width)
    return exclude_documents(documents, store(contamination_df, "contamination"))


def _index(items_df: DataFrame, min_containment: float) -> DataFrame:
    """Build an inverted index of benchmark items, keyed by ``size_class`` and ``minhash``.

    Only an item's rare shingles are indexed if any match must contain most of them. Its size class
    is then based on their longest run, so that a verbatim copy still covers a whole block of them.
    """
    postings_df = items_df.select(
        *_ITEM_KEY, posexplode("hashes").alias("at", "minhash")
    )
    by_hash = items_df.select(
        explode(array_distinct("hashes")).alias("minhash")
    ).groupBy("minhash")
    common_hashes_df = broadcast_if_small(
        by_hash.count().filter(col("count") > _FEW_ITEMS)
    )
    shingle = struct("at", "minhash", isnull("count").alias("is_own"))
    by_item = postings_df.join(common_hashes_df, "minhash", "left").groupBy(*_ITEM_KEY)
    sorted_shingles_df = by_item.agg(sort_array(collect_list(shingle)).alias("all"))

    rare_shingles = F.filter("all", lambda shingle: shingle.is_own)
    rare_ratio = F.size(array_distinct(rare_shingles.minhash)) / F.size(
        array_distinct("all.minhash")
    )
    indexed_shingles = when(
        rare_ratio > 2 * (1 - min_containment), rare_shingles
    ).otherwise(col("all"))
    hashes = array_distinct("indexed.minhash")
    size = least(F.size(hashes), bind(col("indexed.at"), _longest_consecutive_run))
    classified_df = sorted_shingles_df.withColumn(
        "indexed", indexed_shingles
    ).withColumn("size_class", floor(log2(size)))
    return classified_df.select(
        *_ITEM_KEY, "size_class", explode(hashes).alias("minhash")
    )


def _longest_consecutive_run(places: Column) -> Column:
    """Return the length of the longest run of consecutive integers in an ascending array."""
    run_starts = transform(
        places,
        lambda position, i: when(
            ~get(places, i - 1).eqNullSafe(position - 1), position
        ),
    )
    return array_max(
        zip_with(
            places,
            prefix_scan(run_starts, greatest),
            lambda end, start: end - start + 1,
        )
    )


def _signatures(hashes: Column, size_classes: Sequence[int]) -> Column:
    """Compute the minimum hash of every block of a document's shingles, for each size class."""

    def get_block_minhash(start: Column, block_size: int) -> Column:
        if 1 < block_size <= _LONGEST_PICKED:
            return least(*(get(hashes, start + offset) for offset in range(block_size)))
        return array_min(F.slice(hashes, start + 1, block_size))

    def build_signature(size_class: int) -> Column:
        block_size = math.isqrt(2**size_class)
        block_starts = sequence(
            lit(0), greatest(F.size(hashes) - 1, lit(0)), lit(block_size)
        )
        minhashes = transform(
            block_starts, lambda start: get_block_minhash(start, block_size)
        )
        return struct(lit(size_class).alias("size_class"), minhashes.alias("signature"))

    return array(*map(build_signature, size_classes))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents contain which benchmark items and must be excluded from training."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).drop("text_hash")
