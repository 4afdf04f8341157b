"""Tests for the containment search against a brute-force check of all document-item pairs."""

import re
from unittest.mock import patch

from barlake.llm import decontamination
from barlake.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from barlake.operators.joins import broadcast_if_small
from tests.llm.corpora import (
    replace_words,
    edge_case_documents,
    generate_text,
    read_rows,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force(documents, items):
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    return {
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in ((doc_id, shingles(text)) for doc_id, text in documents)
        for item_id, item in shingled_items
        if item and 5 * len(item & doc) >= 4 * len(item)
    }


def test_query_matches_brute_force(spark, corpus, market_dir):
    documents = read_rows(market_dir, "documents") + edge_case_documents()
    items = read_rows(market_dir, "benchmark")
    items += [
        (100, None),
        (101, ""),
        (102, "ONE!"),
        (None, generate_text(9009, 20)),
        items[2],
    ]
    items += [(103, generate_text(9006, 30)), (103, generate_text(9008, 30))]

    result = benchmark_contamination(
        spark, corpus(documents=documents, benchmark=items)
    ).collect()

    assert set(map(tuple, result)) == brute_force(documents, items)
    assert len(result) == len(set(result)) > 25


def test_finds_items_across_lengths_offsets_and_edits(frame):
    items = [
        (length, generate_text(length, length))
        for length in (5, 6, 8, 12, 19, 20, 36, 67, 68, 500)
    ]
    documents = [
        (
            1000 * length + offset,
            f"{generate_text(1, offset)} {text.upper()}, {generate_text(2, 40)}",
        )
        for length, text in items
        for offset in range(9)
    ]
    documents += [
        (-n, f"{generate_text(3, n)} {replace_words(items[-1][1], n, n)}")
        for n in range(1, 40)
    ]
    documents += [(0, f"{generate_text(4, 60_000)} {items[2][1]}")]

    matches_df = find_contamination(frame(documents), frame(items, "benchmark")).drop(
        "text_hash"
    )

    assert set(map(tuple, matches_df.collect())) == brute_force(documents, items)
    assert not re.search(
        "Python|Arrow|Pandas", matches_df._jdf.queryExecution().toString()
    )


def test_shared_instruction_causes_no_extra_candidates_or_false_negatives(frame):
    instruction = generate_text(0, 14)
    long_instruction = generate_text(1, 60)
    items = [
        (n, f"{instruction} {generate_text(n, 10 + n % 30)}") for n in range(100, 140)
    ]
    items += [(n, f"{long_instruction} {n}") for n in range(200, 212)]
    documents = [(n, f"{generate_text(n, n % 9)} {text}") for n, text in items]
    documents += [(n, f"{generate_text(n, n)} {instruction}") for n in range(2, 20)]

    with patch.object(
        decontamination, "broadcast_if_small", wraps=broadcast_if_small
    ) as spy:
        matches_df = find_contamination(
            frame(documents), frame(items, "benchmark")
        ).drop("text_hash")

    assert set(map(tuple, matches_df.collect())) == brute_force(documents, items)
    broadcast_inputs = (call.args[0] for call in spy.mock_calls)
    (index_df,) = (df for df in broadcast_inputs if "size_class" in df.columns)
    assert (
        index_df.where("item_id < 200")
        .groupBy("minhash")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_drops_only_contaminated_documents(frame):
    item = generate_text(1, 30)
    clean = [
        (1, generate_text(2, 99)),
        (2, generate_text(1, 15)),
        (3, None),
        (None, "fine"),
        (4, "fine"),
    ] * 2
    documents_df = frame([*clean, (4, f"Before. {item} After."), (None, item)])

    result_df = drop_contaminated(documents_df, frame([(0, item)], "benchmark"))

    assert result_df.columns == documents_df.columns
    assert sorted((row[:2] for row in result_df.collect()), key=str) == sorted(
        clean, key=str
    )


def test_empty_benchmark_or_corpus_has_no_contamination(spark, corpus):
    rows = [(1, generate_text(1, 30))]
    assert benchmark_contamination(spark, corpus(documents=rows)).collect() == []
    assert benchmark_contamination(spark, corpus(benchmark=rows)).collect() == []
