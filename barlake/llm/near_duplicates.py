"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Sketch each distinct shingle set as its k smallest values under a single hash function.
2. Build an inverted index to find overlapping sketches. Prefix filtering indexes each sketch only
   under its rarest values, using enough that any pair passing the next step still shares a posting
   list. This avoids posting lists for values that are common across the corpus.
3. Filter the pairs in each posting list by similarity estimated from the sketch of their union.
   The connected components of the remaining pairs form candidate clusters.
4. Verify each candidate cluster using the exact Jaccard similarity of the full sets.

The filter cutoff is five standard errors below the threshold. A pair exactly at the threshold has a
false negative rate of about one in a million, and pairs below it are never directly linked.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    nvl2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barlake.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    select_distinct_documents,
    read_table,
    store,
    sanitize_text,
)
from barlake.llm.expressions import lower_ascii, find_matches, shingle_hashes
from barlake.llm.linking import BLOCK_MEMBERS, link_groups
from barlake.operators.components import connected_components
from barlake.operators.joins import null_safe_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STANDARD_ERRORS = 5
# Use 128 hash bits to identify equal sets, since 64 would collide across billions of documents.
_SET_KEY = ["digest", "second_digest", "n_shingles"]


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    sketch_size: int = 64,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Assign each input row to a connected component of near-duplicates.

    Text is split on ASCII whitespace, with A to Z lowercased, and converted to a set of 64-bit
    hashes of ``width``-word shingles. Shorter texts form a single shingle. Sets with a Jaccard
    similarity of at least ``threshold`` are linked. Null, empty and blank texts are never linked.
    Other input columns are ignored.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``represents``.
    ``component_id`` is the smallest id in the component, and is null only if all its ids are null.
    ``represents`` flags the component's representative document and exact duplicates of that row.
    """
    cutoff = threshold - _STANDARD_ERRORS * math.sqrt(
        threshold * (1 - threshold) / sketch_size
    )
    if cutoff <= 0:
        raise ValueError(
            f"sketches of {sketch_size} are too small for a threshold of {threshold}"
        )
    words = find_matches(lower_ascii(sanitize_text()), _WORD_PATTERN)
    shingles = sort_array(array_distinct(shingle_hashes(words, width)))
    doc_sketches = store(
        _compute_sketches(documents, shingles, sketch_size), "sketches"
    )
    sets = store(_deduplicate_sets(doc_sketches), "sets")

    sketches = sets.select(
        "node",
        col("sketch").alias("values"),
        (col("n_shingles") > sketch_size).alias("is_sketch"),
    )
    prefixes = store(_select_rarest_values(sketches, cutoff), "rarest-values")
    postings = _build_inverted_index(prefixes).join(sketches, "node")
    candidate_clusters = _add_root_self_links(
        connected_components(link_groups(postings, cutoff, block_members))
    )

    candidates = candidate_clusters.join(prefixes, "node").join(sets, "node")
    candidates = candidates.select(
        col("root").alias("group"), "node", "typicality", "first.*"
    )
    full_sets = _with_full_sets(candidates, documents, shingles)
    components = _add_root_self_links(
        connected_components(link_groups(full_sets, threshold, block_members))
    )
    return _assign_component_ids(doc_sketches, sets, components)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one document per ``group_near_duplicates`` component, preserving all columns."""
    groups = group_near_duplicates(documents, threshold, width)
    return select_distinct_documents(documents, groups.filter("represents"))


def _compute_sketches(
    documents: DataFrame, shingles: Column, sketch_size: int
) -> DataFrame:
    """Return each row's keys and the first ``sketch_size`` values of its sorted ``shingles``."""
    return documents.select(*document_key_columns(), shingles.alias("shingles")).select(
        *DOCUMENT_KEY,
        size("shingles").cast("bigint").alias("n_shingles"),
        xxhash64("shingles").alias("digest"),
        xxhash64(lit(1), "shingles").alias("second_digest"),
        F.slice("shingles", 1, sketch_size).alias("sketch"),
    )


def _deduplicate_sets(doc_sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its ``first`` document.

    Node ids are stable only after the result is materialized.
    """
    first_doc = F.min(struct(isnull("doc_id").alias("is_unnamed"), *DOCUMENT_KEY))
    docs_by_set = doc_sketches.filter(col("n_shingles") > 0).groupBy(*_SET_KEY)
    sets = docs_by_set.agg(first_doc.alias("first"), first("sketch").alias("sketch"))
    return sets.withColumn("node", monotonically_increasing_id())


def _select_rarest_values(sketches: DataFrame, cutoff: float) -> DataFrame:
    """Return each node's values to index (``listed``) and the fraction it shares with other nodes.

    A match shares at least a ``cutoff`` fraction of the sketch, so it must overlap any prefix one
    value longer than the remainder. Values unique to a node count toward that prefix but are not
    indexed.
    """
    postings = sketches.select(
        "node", size("values").alias("size"), explode("values").alias("value")
    )
    shared_values = store(
        postings.groupBy("value").count().filter(col("count") > 1), "shared-values"
    )
    values_by_rarity = sort_array(collect_list(struct("count", "value")))["value"]
    prefix_length = count("*") - floor(col("size") * cutoff) + 1
    postings_by_node = postings.join(shared_values, "value").groupBy("node", "size")
    return postings_by_node.agg(
        F.slice(values_by_rarity, 1, greatest(prefix_length, lit(0)).cast("int")).alias(
            "listed"
        ),
        (count("*") / col("size")).alias("typicality"),
    ).filter(size("listed") > 0)


def _build_inverted_index(prefixes: DataFrame) -> DataFrame:
    """Index nodes by value (``group``), dropping singleton and duplicate posting lists."""
    postings = prefixes.select("node", "typicality", explode("listed").alias("group"))
    list_stats = postings.groupBy("group").agg(
        count("*").alias("size"),
        F.min("node").alias("least"),
        bit_xor(xxhash64("node")).alias("digest"),
    )
    lists_by_signature = list_stats.filter(col("size") > 1).groupBy(
        "size", "least", "digest"
    )
    return postings.join(
        lists_by_signature.agg(F.min("group").alias("group")), "group", "semi"
    )


def _with_full_sets(
    nodes: DataFrame, documents: DataFrame, shingles: Column
) -> DataFrame:
    """Recompute the nodes' shingle sets, which is cheaper than storing one for every document."""
    texts = null_safe_join(
        documents.select(*document_key_columns(), "text"), nodes, DOCUMENT_KEY
    )
    return texts.dropDuplicates(["node"]).select(
        "group",
        "node",
        "typicality",
        shingles.alias("values"),
        lit(False).alias("is_sketch"),
    )


def _add_root_self_links(components: DataFrame) -> DataFrame:
    """Add a self-link for each root so that it is a member of its own component."""
    members = components.select(explode(array("node", "root")).alias("node"), "root")
    return members.groupBy("node").agg(F.min("root").alias("root"))


def _assign_component_ids(
    doc_sketches: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each row with its component's first document, falling back to its shingle set's."""
    representatives = (
        sets.join(components, "node").groupBy("root").agg(F.min("first").alias("head"))
    )
    labeled_sets = sets.join(
        null_safe_join(components, representatives, ["root"]), "node", "left"
    )
    labeled_sets = labeled_sets.select(
        *_SET_KEY, coalesce("head", "first").alias("head")
    )
    is_representative = col("doc_id").eqNullSafe(col("head.doc_id"))
    is_representative &= col("text_hash") == col("head.text_hash")
    return doc_sketches.join(labeled_sets, _SET_KEY, "left").select(
        *DOCUMENT_KEY,
        "n_shingles",
        nvl2("head", "head.doc_id", "doc_id").alias("component_id"),
        (isnull("head") | is_representative).alias("represents"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 2
) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, using bigrams by default."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=width
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))
