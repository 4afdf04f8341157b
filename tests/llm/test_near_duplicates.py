"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from barlake.llm.linking import link_groups, find_similar_sets
from barlake.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    replace_words,
    edge_case_documents,
    generate_text,
    read_rows,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(rows, width):
    """Return each row's id, shingle count and connected component id."""
    sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 5 * overlap >= 4 * (len(sets[a]) + len(sets[b]) - overlap):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in components
    ]
    return [
        (row[0], len(s), root) for row, s, root in zip(rows, sets, min_ids, strict=True)
    ]


def test_query_matches_brute_force(spark, corpus, sample_dir):
    rows = read_rows(sample_dir, "documents") + edge_case_documents()
    rows += [
        (7001, "a b c d e f"),
        (7002, "A  b\tC d\ne"),
        (7003, "a b c d"),
        (7004, "É x"),
        (7005, "é x"),
        (7006, "ONE"),
        (7007, generate_text(9009, 50)),
    ]
    result = near_duplicate_groups(spark, corpus(documents=rows)).collect()
    expected = [(*row, row[0] == row[2]) for row in brute_force_components(rows, 2)]
    assert Counter(map(tuple, result)) == Counter(expected)
    assert (7002, 4, 7001, False) in expected


def test_splitting_group_into_blocks_preserves_components(frame):
    base = generate_text(1, 200)
    rows = [
        (n, replace_words(base, n, random.Random(n).randint(1, 9))) for n in range(120)
    ]
    # Add a chain of cumulative edits that diverges from the rest, and isolated similar pairs.
    for n in range(200, 215):
        rows.append((n, base := replace_words(base, n, 4)))
    for n in range(300, 320, 2):
        rows += [
            (n, variant := replace_words(generate_text(1, 200), n, 8)),
            (n + 1, replace_words(variant, n + 1, 2)),
        ]

    result_df = group_near_duplicates(frame(rows), block_members=16)

    actual = result_df.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, actual)) == brute_force_components(rows, 5)
    assert 10 < len({row.component_id for row in actual}) < 100


def test_emits_one_edge_per_near_duplicate(spark):
    members_df = spark.createDataFrame(
        [(0, n, 1.0, [*range(50), 100 + n], False) for n in range(300)],
        "group bigint, node bigint, typicality double, values array<bigint>, is_sketch boolean",
    )
    assert link_groups(members_df, 0.8, block_members=20).count() == 299


def test_union_sketch_ignores_values_above_smaller_maximum():
    sets = [np.array([1, 2, 3, 4, 5]), np.array([1, 2, 3, 4, 9])]
    assert find_similar_sets(sets, np.array([True, True]), Fraction(4, 5))[0, 1]
    assert not find_similar_sets(sets, np.array([False, False]), Fraction(4, 5))[0, 1]


def test_keeps_one_document_per_group_and_preserves_columns(frame):
    text = generate_text(1, 300)
    other = generate_text(2, 300)
    rows = [
        (5, text),
        (3, replace_words(text, 1, 2)),
        (None, text),
        (4, other),
        (4, other),
        (6, None),
    ]
    rows += [(4, replace_words(other, 1, 1)), (7, "")]

    deduplicated_df = drop_near_duplicates(frame(rows))

    assert deduplicated_df.columns == frame(rows).columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 4, 6, 7]


def test_rejects_sketch_size_too_small_for_threshold(frame):
    with pytest.raises(ValueError, match="too small"):
        group_near_duplicates(frame([]), threshold=0.5, sketch_size=8)


def test_empty_input_returns_no_groups(spark, corpus):
    assert near_duplicate_groups(spark, corpus()).collect() == []
