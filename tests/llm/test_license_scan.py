"""Tests for license detection by diagonal voting against a naive phrase search."""

import random
import re
from collections import Counter

import pytest

from barlake.llm.license_scan import document_licenses, find_licenses
from barlake.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from tests.llm.corpora import edge_case_documents, generate_text, read_rows
from tests.test_physical_plans import get_executed_plan

LICENSE_PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}


def naive_license_scan(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_finds_all_base_phrase_occurrences(spark, corpus, market_dir):
    fragments = [
        "CC BY",
        "nc",
        "cc-by-NC",
        "under the",
        "the MIT",
        "MIT License",
        "é",
        "ncé",
    ]
    fragments += ["Apache License,", "version", "Version 2.0", "license", "LİCENSE"]
    rows = read_rows(market_dir, "documents") + edge_case_documents()
    rows += [
        (-n, " ".join(random.Random(n).choices(fragments, k=30))) for n in range(1, 200)
    ]
    rows += [
        (None, "cc by nc"),
        (7, "cc_by_nc " * 2000),
        (8, "cc by nc"),
        (8, "cc by nc"),
    ]

    result = document_licenses(spark, corpus(documents=rows)).collect()

    assert Counter(row[:6] for row in result) == Counter(
        (n, *naive_license_scan(t)) for n, t in rows
    )
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0
    assert any("gpl-3" in row.labels for row in result)


def test_splits_words_only_on_non_alphanumeric_ascii(spark, corpus):
    # Synthetic texts covering every Unicode code point except surrogates.
    non_ascii = "".join(
        chr(n) for n in range(0x80, 0x110000) if not 0xD800 <= n <= 0xDFFF
    )
    rows = [(n, f"CC{chr(n)}by{chr(n)}nc") for n in range(0x100)]
    rows += [(-1, f"{non_ascii} cc by nc"), (-1, ""), (None, None), (None, None)]

    result = document_licenses(spark, corpus(documents=rows)).collect()

    assert Counter(row[:6] for row in result) == Counter(
        (n, *naive_license_scan(t)) for n, t in rows
    )


def test_word_regex_avoids_negated_character_class(spark, market_dir):
    plan = get_executed_plan(document_licenses(spark, market_dir))
    assert "regexp_extract_all" in plan
    assert "[^" not in plan


def test_trigram_generation_uses_codegen_and_tokenizes_once(frame):
    matches_df = find_licenses(frame([(1, "cc by nc"), (None, None)]).repartition(2))
    matches_df.collect()
    plan = get_executed_plan(matches_df).split("== Initial Plan ==")[0]
    assert re.search(r"\*\(\d+\) Generate posexplode", plan)
    assert plan.count("regexp_extract_all") == 1


def test_merges_neighbouring_diagonals_to_match_edited_notice(frame):
    words = generate_text(1, 40).split()
    edited = [
        *words[:10],
        "new",
        "words",
        *words[10:20],
        *words[21:30],
        "other",
        *words[31:],
    ]
    rows = [
        (1, f"{generate_text(2, 7)} {' '.join(edited)} {generate_text(3, 9)}"),
        (2, " ".join(words * 2)),
        (3, " ".join(words[:20])),
        (4, " ".join(words[20:] + words[:20])),
        (5, f"{' '.join(words[:20])} {generate_text(4, 50)} {' '.join(words[20:])}"),
    ]
    matches_df = find_licenses(
        frame(rows), [LicenseTemplate("own", " ".join(words), 0.7)]
    )
    assert sorted(
        matches_df.select("doc_id", "start_word", "end_word", "score").collect()
    ) == [
        (1, 7, 48, 38 / 41),
        (2, 0, 40, 1.0),
        (2, 40, 80, 1.0),
    ]


def test_each_notice_matches_only_its_own_label(frame):
    rows = [(n, t.text.replace(" ", "\n * ", 3)) for n, t in enumerate(LICENSE_NOTICES)]
    matches = find_licenses(frame(rows)).select("doc_id", "label").distinct().collect()
    assert sorted(matches) == [(n, t.label) for n, t in enumerate(LICENSE_NOTICES)]


def test_rejects_two_word_template(frame):
    with pytest.raises(ValueError, match="fewer than 3"):
        find_licenses(frame([]), [LicenseTemplate("short", "MIT License")])


def test_empty_input_returns_no_rows(spark, corpus):
    assert document_licenses(spark, corpus()).collect() == []
