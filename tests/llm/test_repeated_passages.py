"""Tests for suffix arrays and repeated passage removal against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm.ragged import flatten_bytes
from barlake.llm.repeated_passages import (
    remove_repeated_passages,
    repeated_passage_removal,
)
from barlake.llm.segments import cut_segments, unique_windows
from barlake.llm.suffix_arrays import suffix_arrays
from tests.llm.corpora import edge_case_documents, generate_text, read_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"])
).map(b"".join)


def sliding_windows(text, window):
    return [text[start : start + window] for start in range(len(text) - window + 1)]


def brute_force_remove_repeats(rows, window):
    """Yield the document ID, original bytes, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        ngram for _, text in texts for ngram in sliding_windows(text, window)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start, ngram in enumerate(sliding_windows(text, window)):
            if counts[ngram] > 1:
                removal_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, text, spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_removal_is_exact(frame, rows, window, **options):
    result = remove_repeated_passages(frame(rows), window, **options).collect()
    actual = Counter(
        (r.doc_id, tuple(r.removed_spans), bytes(r.kept_bytes)) for r in result
    )
    assert actual == Counter(
        (n, spans, kept_bytes)
        for n, _, spans, kept_bytes in brute_force_remove_repeats(rows, window)
    )
    assert {row["a.b"] for row in result} == {row["unique"] for row in result} == {"x"}


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.lists(REPETITIVE_BYTES | st.binary()))
def test_suffix_arrays_match_sorted_suffixes(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    suffix_order = suffix_arrays(data, offsets)
    for text, start in zip(texts, offsets):
        expected = sorted(range(len(text)), key=lambda pos: text[pos:])
        assert (suffix_order[start : start + len(text)] - start).tolist() == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=30), st.integers(2, 12))
def test_unique_windows_match_brute_force(texts, window):
    rows = [
        {
            "doc_id": doc_id,
            "text_hash": 0,
            "start": 0,
            "repeated": False,
            "content": text,
        }
        for doc_id, text in enumerate(texts)
    ]
    segments = cut_segments(pa.RecordBatch.from_pylist(rows), window, window // 2)
    batches = unique_windows([segments.sort_by("anchor")], window, window // 2)
    ranges = [row for batch in batches for row in batch.to_pylist()]

    counts = Counter(ngram for text in texts for ngram in sliding_windows(text, window))
    assert sorted(
        (r["doc_id"], pos) for r in ranges for pos in range(r["start"], r["end"])
    ) == [
        (doc_id, pos)
        for doc_id, text in enumerate(texts)
        for pos, ngram in enumerate(sliding_windows(text, window))
        if counts[ngram] == 1
    ]


def test_repeated_passage_removal_matches_brute_force(spark, corpus, sample_dir):
    rows = read_rows(sample_dir, "documents") + edge_case_documents()
    expected = Counter(
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in brute_force_remove_repeats(rows, 200)
    )
    result = repeated_passage_removal(spark, corpus(documents=rows)).collect()
    assert Counter(map(tuple, result)) == expected


def test_removal_handles_boundary_cases(frame):
    exact, short, split, duplicated = (
        random.Random(n).randbytes(100).hex() for n in range(4)
    )
    rows = [
        (1, f"<{exact}>"),
        (2, f"[{exact}]"),
        (3, f"<{short[1:]}>"),
        (4, f"[{short[1:]}]"),
        (5, split),
        (6, split[:100]),
        (7, split[100:]),
        (8, f"{duplicated}|{duplicated}{exact}"),
        (9, "y" * 200),
        (10, "z" * 201),
        (11, "abcdefg" * 400 + generate_text(1, 40)),
        (12, f"é{exact}é"),
        (13, f"©{exact}è"),
    ]
    assert_removal_is_exact(frame, rows, 200)


@pytest.mark.parametrize("limit", [5, 40], ids=["by Spark alone", "also within tasks"])
def test_splitting_skewed_buckets_preserves_results(frame, limit):
    passage = generate_text(0, 60)
    line = generate_text(1, 22)
    rows = [
        (n, f"{generate_text(n, 30)} {passage} {generate_text(-n - 999, 30)}")
        for n in range(10, 70)
    ]
    rows += [
        (n, f"{generate_text(n % 90, 30)} {line} {generate_text(n, 30)}")
        for n in range(100, 220)
    ]
    rows += [(n, passage) for n in range(300, 400)]
    rows += [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(2, 40)} {generate_text(n + 99, 30)}",
        )
        for n in range(500, 520)
    ]
    assert_removal_is_exact(frame, rows, 200, task_bucket_segments=limit)


def test_multi_megabyte_duplicate_keeps_only_the_differing_byte(frame):
    text = random.Random(0).randbytes(1_200_000).hex()
    rows = [(1, f"{text[:2_200_000]}x{text[2_200_000:]}"), (2, text)]
    result_df = (
        remove_repeated_passages(frame(rows)).orderBy("doc_id").select("kept_bytes")
    )
    assert [bytes(row.kept_bytes) for row in result_df.collect()] == [b"x", b""]


def test_rejects_one_byte_window(frame):
    with pytest.raises(ValueError, match="at least 2"):
        remove_repeated_passages(frame([]), 1)


def test_empty_input_returns_no_rows(spark, corpus):
    assert repeated_passage_removal(spark, corpus()).collect() == []
