"""Tests that each pipeline stage processes the output of the previous stage."""

import corpus_pipeline
from barlake.llm.corpus import read_table, store
from tests.llm.corpora import replace_words, edge_case_documents, generate_text
from tests.llm.tokens import assert_packed


def test_each_stage_affects_only_targeted_documents(spark, corpus):
    benchmark_text = generate_text(500, 30)
    clean = [(n, generate_text(n, 150)) for n in range(40)]
    low_quality = [
        (n, generate_text(n, 150).upper().replace(" ", "!! ")) for n in range(40, 60)
    ]
    duplicates = [(100, clean[1][1]), (101, replace_words(clean[2][1], 1, 1)), clean[3]]
    contaminated = [(102, f"{generate_text(102, 100)} {benchmark_text}")]
    # The password is a dummy test value.
    with_secret = [(103, f"{generate_text(103, 150)} password=hunter2x")]
    data_dir = corpus(
        documents=clean + low_quality + duplicates + contaminated + with_secret,
        labels=[(n, int(n < 40)) for n in range(60)],
        benchmark=[(0, benchmark_text)],
    )
    redacted = [(103, f"{generate_text(103, 150)} password=[REDACTED]")]
    expected = [
        clean + duplicates + contaminated + with_secret,
        clean + contaminated + with_secret,
        clean + with_secret,
        clean + redacted,
    ]

    docs = source_df = read_table(spark, data_dir, "documents")
    for (name, stage), expected_rows in zip(
        corpus_pipeline.STAGES[:-1], expected, strict=True
    ):
        docs = store(stage(spark, docs, data_dir), name)
        assert docs.dtypes == source_df.dtypes
        assert sorted(row[:2] for row in docs.collect()) == sorted(expected_rows)
    assert_packed(corpus_pipeline.pack(spark, docs, data_dir).collect(), expected[-1])


def test_edge_case_documents_pass_through_all_stages(spark, corpus):
    packed = corpus_pipeline.run(
        spark, corpus(documents=edge_case_documents())
    ).collect()
    assert_packed(packed, set(edge_case_documents()))


def test_mask_secrets_updates_n_chars_for_redacted_text(spark):
    # The password is a dummy test value.
    rows = [(1, "password=hunter2x", 17), (2, None, 5), (3, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    masked_df = corpus_pipeline.mask_secrets(spark, docs, "")
    assert sorted(masked_df.collect()) == [(1, "password=[REDACTED]", 19), *rows[1:]]


def test_empty_input_returns_no_sequences(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []
