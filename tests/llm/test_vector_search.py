"""Tests for branch-and-bound vector search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from barlake.llm.vector_search import (
    VerticalBlock,
    embedding_neighbours,
    top_inner_products,
)
from tests.llm.corpora import read_rows


def brute_force_search(rows, query_modulus):
    quantized_rows = [
        (vec_id, [math.floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbours = []
    for query_index, (query_id, query) in enumerate(quantized_rows):
        if query_id % query_modulus == 0:
            candidates = (
                quantized_rows[:query_index] + quantized_rows[query_index + 1 :]
            )
            scores = [
                (sum(a * b for a, b in zip(query, vector)), n)
                for n, vector in candidates
            ]
            top_k = sorted(
                (-max(-(2**63), min(score, 2**63 - 1)), n) for score, n in scores
            )[:5]
            neighbours += [
                (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
            ]
    return sorted(neighbours)


def test_embedding_neighbours_match_brute_force(spark, corpus, market_dir):
    rows = read_rows(market_dir, "embeddings")
    ones = [1.0] * 63
    rows += [
        (1000, None),
        (1050, [*ones, None]),
        (1100, [*ones, math.nan]),
        (None, ones),
    ]
    rows += [
        (1150, [*ones, -math.inf]),
        (1200, []),
        (1250, [0.0] * 64),
        (-50, [0.5] * 900),
    ]
    rows += [row for row in rows if row[0] in (50, 51)]

    result = embedding_neighbours(spark, corpus(embeddings=rows)).collect()

    assert sorted(map(tuple, result)) == brute_force_search(rows, 50)


@pytest.mark.parametrize(
    "values", [[-1 / 256, 0, 1 / 256], [-3e38, -7e5, 0.3, 1e6 + 1, 2e30]]
)
def test_tiled_search_is_exact_for_ties_and_large_scores(frame, values):
    rows = [(n, random.Random(n % 70).choices(values, k=40)) for n in range(150)]
    rows += [(n, random.Random(n).choices(values[1:4], k=40)) for n in range(150, 200)]
    result_df = top_inner_products(
        frame(rows, "embeddings"),
        col("vec_id") % 10 == 0,
        block_rows=40,
        block_queries=8,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(rows, 10)


def test_bounds_prune_vectors_from_other_clusters():
    rng = np.random.default_rng(0)
    vectors = np.floor(
        rng.normal(0, 30, (20, 64)).repeat(50, 0) + rng.normal(0, 2, (1000, 64))
    )
    candidates, scores = VerticalBlock(vectors, wide=False).search(
        vectors[0], np.arange(1000), 5
    )
    assert len(candidates) <= 50
    assert sorted(scores)[-5:] == sorted(vectors @ vectors[0])[-5:]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, corpus, count):
    rows = [(n, [0.5, -n]) for n in range(count)]
    result = embedding_neighbours(spark, corpus(embeddings=rows)).collect()
    assert sorted(map(tuple, result)) == brute_force_search(rows, 50)
