"""Tests that vectorized BPE merging produces the same token IDs as the reference libraries."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm.token_counts import count_tokens, document_token_counts
from barlake.llm.vocabularies import load_vocabulary
from tests.llm.corpora import edge_case_documents, read_rows
from tests.llm.tokens import library_encoder, cached_vocabulary

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 ▁aZl1é!'中😀́",
    *[
        "  ",
        "the",
        "ing",
        "'s",
        "'re",
        "'ll",
        "23",
        "...",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ],
]


def assert_token_ids_match(file, texts):
    expected = list(map(library_encoder(file), texts))
    ids, offsets = cached_vocabulary(file).encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert cached_vocabulary(file).count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_token_ids_match_reference_for_arbitrary_text(file, texts):
    assert_token_ids_match(file, texts)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_long_pre_tokens_match_reference_merge_order(file):
    assert_token_ids_match(
        file, [" " * 20_001, "a" * 30_000, "the" * 999 + " end", "=" * 257, "=" * 256]
    )


def test_special_tokens_do_not_span_document_boundaries():
    assert_token_ids_match(
        "byte_bpe_50k.json", ["a<|endof", "text|>b", "<|endoftext|>"]
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.tiktoken"])
def test_rejects_unsupported_vocabulary_formats(file):
    with pytest.raises(ValueError, match=file):
        load_vocabulary(file)


def test_document_token_counts_match_reference_for_every_row(spark, corpus, sample_dir):
    rows = read_rows(sample_dir, "documents") + edge_case_documents()
    sizes = [
        (n, len((t or "").encode()), len(library_encoder(TOKENIZER_FILES[0])(t or "")))
        for n, t in rows
    ]

    result = document_token_counts(spark, corpus(documents=rows)).collect()

    assert Counter(map(tuple, result)) == Counter(
        (*size, size[2] > 4096) for size in sizes
    )


def test_malformed_utf8_counts_as_a_replacement_character(spark):
    # The text is deliberately corrupted for the test.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    result = (
        count_tokens(malformed_df, cached_vocabulary(TOKENIZER_FILES[0]))
        .select("n_tokens")
        .first()
    )
    assert result.n_tokens == len(library_encoder(TOKENIZER_FILES[0])("a�b"))


def test_empty_input_returns_no_rows(spark, corpus):
    assert document_token_counts(spark, corpus()).collect() == []
