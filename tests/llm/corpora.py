"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "text_hash document content start end group node count size score unique hash row length lot "
    "piece is_query vector template n_tokens secrets removed_spans kept_bytes a.b"
).split()

_SYLLABLES = "ba ce di fo gu ha jé ki lo mu ña pe qui ro sü ta ve wi xo zu".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words; texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with tokens unique to the seed and position."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "One"),
        (9005, generate_text(9005, 60_000)),
        (9006, generate_text(9006, 50)),
        (9006, generate_text(9006, 50)),
        (9007, generate_text(9007, 50)),
        (9007, generate_text(9008, 50)),
        (None, generate_text(9009, 50)),
        (None, None),
        (-9010, "Ünï 😀 中文\x00 İß"),
    ]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from the given rows, with conflicting extra columns."""
    columns = {
        column: pa.array([row[i] for row in rows], dtype)
        for i, (column, dtype) in enumerate(SCHEMAS[name].items())
    }
    return pa.table(
        columns
        | dict.fromkeys(CONFLICTING_COLUMNS, pa.array(["x"] * len(rows), pa.string()))
    )


def read_rows(data_dir: str, name: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name])
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))
