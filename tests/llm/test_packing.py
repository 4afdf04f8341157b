"""Tests that packing preserves all tokens, respects sequence capacity and needs little padding."""

import random
from collections import Counter

import numpy as np
import pytest

from barlake.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    document_packing,
    first_fit,
    pack_documents,
)
from barlake.session import temporary_settings
from tests.llm.corpora import edge_case_documents, read_rows
from tests.llm.tokens import assert_packed, library_encoder, cached_vocabulary


@pytest.mark.parametrize("count", [0, 1, 2, 3, 64, 333])
def test_first_fit_tournament_tree_matches_linear_scan(count):
    lengths = sorted(random.Random(count).choices(range(1, 21), k=count), reverse=True)
    bin_loads, expected = [0] * count, []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


def test_first_fit_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="capacity"):
        first_fit([21], 20)


def test_document_packing_preserves_tokens_with_high_utilization(
    spark, corpus, market_dir
):
    rows = read_rows(market_dir, "documents") + edge_case_documents()
    assert (
        assert_packed(document_packing(spark, corpus(documents=rows)).collect(), rows)
        > 0.99
    )


def test_packing_is_independent_of_input_partitioning(frame, sample_dir):
    rows = read_rows(sample_dir, "documents")
    first, second = (
        pack_documents(
            documents, cached_vocabulary(TOKENIZER), 512, group_pieces=60
        ).collect()
        for documents in (frame(rows), frame(rows[::-1]).repartition(5))
    )
    assert sorted(first) == sorted(second)
    assert assert_packed(first, rows, 512) > 0.95


@pytest.mark.parametrize("repeated", [(7, "the same short row"), (None, None)])
def test_duplicate_rows_are_balanced_across_groups_regardless_of_order(frame, repeated):
    rows = [repeated] * 1000 + [(n, f"row {n}") for n in range(100, 1100)]
    first_df, second_df = (
        pack_documents(
            frame(input_rows).coalesce(1),
            cached_vocabulary(TOKENIZER),
            20,
            group_pieces=100,
        )
        for input_rows in (rows, random.Random(0).sample(rows, len(rows)))
    )
    pieces = first_df.collect()

    assert_packed(pieces, rows, 20)
    assert Counter(pieces) == Counter(second_df.collect())
    assert max(Counter(piece.sequence_id % 20 for piece in pieces).values()) < 150


def test_packs_group_spanning_multiple_arrow_batches(spark, frame):
    rows = [(7, "the same short row")] * 500
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        assert_packed(
            pack_documents(frame(rows), cached_vocabulary(TOKENIZER), 20).collect(),
            rows,
            20,
        )


def test_assembled_sequences_are_padded_unless_length_is_power_of_two(frame):
    rows = [(1, "a b c d e f g h i j k"), (2, "l m n o p")]
    packed_df = pack_documents(frame(rows), cached_vocabulary(TOKENIZER), 8)
    first_ids, second_ids = ([*library_encoder(TOKENIZER)(text), 1] for _, text in rows)

    sequences = assemble_sequences(packed_df, 8, pad_id=300).collect()

    actual = [
        np.frombuffer(sequence.token_ids, "<u4").tolist() for sequence in sequences
    ]
    assert sorted(actual) == sorted(
        [first_ids[:8], first_ids[8:], [*second_ids, 300, 300]]
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert document_packing(spark, corpus()).collect() == []
