"""Detect license text in documents using n-gram matching and diagonal voting.

Each word trigram in a document is hashed and joined to an index of template trigrams. A hit votes
for its *diagonal*: its document position minus its template position. All hits from a verbatim copy
share one diagonal, and each inserted or deleted word shifts later hits to an adjacent one. Nearby
diagonals are therefore merged into a band, whose span is then verified word by word. Only the votes
are shuffled, never the full document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barlake.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    read_table,
    sanitize_text,
)
from barlake.llm.expressions import bind, lower_ascii, find_matches
from barlake.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from barlake.operators.joins import broadcast_if_small, null_safe_join

NGRAM_WORDS = 3

# Matches ASCII letters and digits, and all non-ASCII characters. Java is several times slower
# if the same character class is written as a negated list of ranges.
_WORD_PATTERN = r"[\p{Alnum}\x{80}-\x{10FFFF}]+"
_MAX_DRIFT = 6


def find_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per document span that matches a license template.

    The columns are ``doc_id``, ``text_hash``, ``template`` (its index), ``label``, ``start_word``
    (zero-based), ``end_word`` (exclusive) and ``score``: the number of words matched in order,
    divided by the length of the template or span, whichever is longer. ASCII case and punctuation
    are ignored. Templates must have at least three words. Spans may overlap.

    Null and empty texts produce no matches. Null ids are preserved, duplicate rows are reported
    once, and other columns are ignored.
    """
    template_index = _build_template_index(documents.sparkSession, templates)
    tokenized = documents.select(
        *document_key_columns(), _tokenize_words().alias("words")
    )
    ngrams = tokenized.select(*DOCUMENT_KEY, _explode_ngrams("at", "gram"))
    votes = ngrams.withColumn("hash", xxhash64("gram")).join(template_index, "hash")

    group_keys = [*DOCUMENT_KEY, "template", "label", "length", "min_score"]
    is_exact_match = col("gram") == col("template_gram")
    vote = struct("at", "template_at", is_exact_match.alias("agrees"))
    diagonals = votes.groupBy(
        *group_keys, (col("at") - col("template_at")).alias("diagonal")
    ).agg(collect_set(vote).alias("votes"))
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    max_drift = least(col("length") * (1 - col("min_score")), lit(_MAX_DRIFT))
    is_new_band = col("diagonal") - lag("diagonal").over(window) > max_drift
    bands = diagonals.withColumn("is_apart", is_new_band)
    bands = bands.withColumn("band", count_if("is_apart").over(window)).groupBy(
        *group_keys, "band"
    )
    alignments = bands.agg(
        _count_aligned_words(sort_array(flatten(collect_list("votes")))).alias("chain")
    )

    start = col("chain.start")
    end = col("chain.at") + NGRAM_WORDS
    score = col("chain.matched") / greatest("length", end - start)
    return alignments.filter(score >= col("min_score")).select(
        *DOCUMENT_KEY,
        "template",
        "label",
        start.cast("bigint").alias("start_word"),
        end.cast("bigint").alias("end_word"),
        score.alias("score"),
    )


def _tokenize_words() -> Column:
    return find_matches(lower_ascii(sanitize_text()), _WORD_PATTERN)


def _explode_ngrams(*aliases: str) -> Column:
    """Explode to one row per word: its position and an n-gram struct, null-padded at the end.

    Reads the existing ``words`` column so that each text is tokenized only once.
    """

    def build_ngrams(words: Column) -> Column:
        return arrays_zip(
            *(F.slice(words, 1 + n, size(words)) for n in range(NGRAM_WORDS))
        )

    return posexplode(bind("words", build_ngrams)).alias(*aliases)


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a lookup table of template n-grams with their hashes and positions."""
    templates_df = spark.createDataFrame(
        [(i, t.label, t.text, float(t.min_score)) for i, t in enumerate(templates)],
        "template int, label string, text string, min_score double",
    ).coalesce(1)
    tokenized = templates_df.withColumn("words", _tokenize_words()).withColumn(
        "length", size("words")
    )
    ngrams = tokenized.select(
        "*", _explode_ngrams("template_at", "template_gram")
    ).drop("text", "words")
    index = broadcast_if_small(ngrams.withColumn("hash", xxhash64("template_gram")))
    if short_template := index.filter(col("length") < NGRAM_WORDS).first():
        raise ValueError(
            f"a template for {short_template.label} has fewer than {NGRAM_WORDS} words"
        )
    return index.filter(col("template_at") + NGRAM_WORDS <= col("length"))


def _count_aligned_words(votes: Column) -> Column:
    """Count the words covered by exact n-gram matches that occur in order in both texts."""

    def build_chain(start: Column, last_vote: Column, num_matched: Column) -> Column:
        positions = (last_vote[name].alias(name) for name in ("at", "template_at"))
        return struct(start.alias("start"), *positions, num_matched.alias("matched"))

    def extend_chain(acc: Column, vote: Column) -> Column:
        num_new_words = least(
            vote.at - acc.at, vote.template_at - acc.template_at, lit(NGRAM_WORDS)
        )
        extended = build_chain(
            coalesce(acc.start, vote.at), vote, acc.matched + num_new_words
        )
        return when(vote.agrees & (num_new_words > 0), extended).otherwise(acc)

    null_position = lit(None).cast("struct<at:int,template_at:int>")
    return aggregate(
        votes, build_chain(null_position.at, null_position, lit(0)), extend_chain
    )


def _listed(labels: Column) -> Column:
    return array_join(sort_array(collect_set(labels)), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, highest match score and base phrase positions."""
    documents = read_table(spark, data_dir, "documents")
    is_base = col("template") < len(BASE_PHRASES)
    base_start = when(is_base, col("start_word"))
    matches_by_doc = find_licenses(documents).groupBy(*DOCUMENT_KEY)
    matches_by_doc = matches_by_doc.agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        _listed(when(is_base, col("label"))).alias("base_labels"),
        _listed(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    n_words = regexp_count(sanitize_text(), lit(_WORD_PATTERN)).cast("bigint")
    word_counts = documents.select(*document_key_columns(), n_words.alias("n_words"))
    summary = null_safe_join(word_counts, matches_by_doc, DOCUMENT_KEY, "left").drop(
        "text_hash"
    )
    return summary.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
