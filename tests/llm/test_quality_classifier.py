"""Tests for the quality classifier, evaluated by held-out accuracy."""

import zlib

import numpy as np
import pytest

from barlake.llm.quality_classifier import (
    document_quality,
    drop_low_quality,
    train_quality_model,
)
from barlake.llm.subword_model import predict_probabilities
from tests.llm.corpora import edge_case_documents, generate_text, read_rows


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_repetitive_text(seed):
    return " ".join(word for word in generate_text(seed, 4).split() for _ in range(20))


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, market_dir):
    rows = read_rows(market_dir, "documents") + edge_case_documents()
    true_labels = dict(read_rows(market_dir, "labels"))
    corrupted_labels = [
        (n, 1 - label if held_out(n) else label) for n, label in true_labels.items()
    ]
    corrupted_labels += [
        (None, 1),
        (9001, 1),
        (9002, None),
        (9006, 0),
        (9006, 1),
        (123_456, 0),
    ]

    result = document_quality(
        spark, corpus(documents=rows, labels=corrupted_labels)
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (held_out(row.doc_id), row.score >= 0.3)
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in result
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_detects_repetition_of_unseen_words_and_trains_deterministically(frame):
    rows = [
        (n, generate_text(n, 80) if n % 2 else make_repetitive_text(n))
        for n in range(2400)
    ]
    labels_df = frame([(n, n % 2) for n, _ in rows], "labels")
    model = train_quality_model(frame(rows), labels_df, passes=1)
    retrained_model = train_quality_model(
        frame(rows[::-1]).repartition(4), labels_df, passes=1
    )
    unseen_df = frame([(1, generate_text(9001, 80)), (2, "qqq " * 40 + "zyx " * 40)])

    assert all(map(np.array_equal, model, retrained_model))
    assert (
        drop_low_quality(unseen_df, model).collect()
        == unseen_df.filter("doc_id = 1").collect()
    )
    # Long texts are not truncated: the end has the same weight as the start.
    assert (
        predict_probabilities(model, [generate_text(1, 40_000) + " qqq" * 900_000])[0]
        < 0.3
    )


def test_scores_default_to_one_half_without_labels(spark, corpus):
    scores = document_quality(spark, corpus(documents=edge_case_documents())).collect()
    assert [row.score for row in scores] == pytest.approx(
        [0.5] * len(edge_case_documents())
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert document_quality(spark, corpus(labels=[(1, 1)])).collect() == []
