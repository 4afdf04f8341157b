"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one and is checkpointed to the cluster's shared
storage before the next one starts, so losing an executor never recomputes an earlier stage.

    python corpus_pipeline.py --tables /data/corpus --output /data/sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from barlake.llm.corpus import read_table, store
from barlake.llm.decontamination import drop_contaminated
from barlake.llm.near_duplicates import drop_near_duplicates
from barlake.llm.packing import TOKENIZER, assemble_sequences, pack_documents
from barlake.llm.quality_classifier import (
    drop_low_quality,
    is_held_out,
    train_quality_model,
)
from barlake.llm.secret_scan import redact_secrets
from barlake.llm.vocabularies import load_vocabulary
from barlake.session import get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents with a classifier trained on the non-held-out ``labels``."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, train_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, keeping all documents and updating ``n_chars`` where the text changes."""
    redacted = redact_secrets(docs.select(struct("*").alias("before"), "text"))
    columns = {name: col("before")[name] for name in docs.columns}
    if "n_chars" in columns:
        is_changed = col("text") != columns["text"]
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    columns["text"] = col("text")
    return redacted.select(*(column.alias(name) for name, column in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token ids, to a 2,048-token sequence."""
    return pack_documents(docs, load_vocabulary(TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    assemble_sequences(run(get_or_create_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
