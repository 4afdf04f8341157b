"""Train a quality classifier on labelled documents and use it to score and filter a corpus."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from barlake.llm.corpus import read_table, store, sanitize_text
from barlake.llm.ragged import bounded_slices
from barlake.llm.subword_model import (
    SubwordModel,
    build_example,
    run_sgd,
    predict_probabilities,
    init_model,
)
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

MIN_SCORE = 0.3
MAX_EXAMPLES = 16_000

_EXAMPLES_PER_SHARD = 2_000
_STEPS_PER_PASS = 6_000
_BATCH_BYTES = 4 << 20
_MODEL_SLICES = 32


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the evaluation fold. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return fold.eqNullSafe(0)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    passes: int = 3,
) -> SubwordModel:
    """Fit a model to ``labels`` (``doc_id``, and ``quality`` 0 or 1) using only text features.

    Training uses the full text of at most ``max_examples`` labelled documents, sampled by a hash
    of the id and partitioned into shards of about 2,000. In each pass, every shard runs stochastic
    gradient descent from the current model in its own task, and the parameters are averaged. The
    result is deterministic and independent of input partitioning.

    Labels with a null id or quality are ignored, and multiple labels for one id are averaged. If an
    id has multiple texts, the one that sorts first is used. Without examples, every text scores 0.5.
    """
    targets = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    targets = targets.agg(avg("quality").alias("target"))
    sampled_targets = targets.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = documents.select("doc_id", "text").join(
        broadcast(sampled_targets), "doc_id"
    )
    examples = texts.groupBy("doc_id", "target").agg(
        F.min(sanitize_text()).alias("text")
    )
    examples = store(examples, "examples")

    model = init_model()
    num_shards = math.ceil(examples.count() / _EXAMPLES_PER_SHARD)
    learning_rates = np.linspace(1, 0, passes * _STEPS_PER_PASS, endpoint=False)
    for seed, pass_rates in enumerate(
        np.split(learning_rates, passes) if num_shards else []
    ):
        model = _train_shards(model, examples, num_shards, pass_rates, seed)
    return model


def quality_score(model: SubwordModel, column: str = "text") -> Column:
    """Return the probability of label 1 for the full text. Null is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for row_slice in bounded_slices(texts, _BATCH_BYTES):
            scores[row_slice] = predict_probabilities(
                model, texts[row_slice].to_pylist()
            )
        return pa.array(scores)

    return score(sanitize_text(column))


def drop_low_quality(
    documents: DataFrame, model: SubwordModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, preserving all columns."""
    return documents.filter(quality_score(model) >= min_score)


def _train_shards(
    model: SubwordModel,
    examples: DataFrame,
    num_shards: int,
    learning_rates: np.ndarray,
    seed: int,
) -> SubwordModel:
    """Train a copy of ``model`` on each shard and average the resulting parameters.

    Executors average them slice by slice, so the driver collects only one 4 MB model.
    """

    def train_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        by_id = {
            row["doc_id"]: build_example(row["text"], row["target"])
            for batch in batches
            for row in batch.to_pylist()
        }
        trained = run_sgd(
            model, [by_id[doc_id] for doc_id in sorted(by_id)], learning_rates, seed
        )
        slices = np.array_split(
            np.concatenate([param.ravel() for param in trained]), _MODEL_SLICES
        )
        yield pa.RecordBatch.from_pylist(
            [
                {"slice": slice_id, "shard": key[0].as_py(), "values": values.tobytes()}
                for slice_id, values in enumerate(slices)
            ]
        )

    def average_slice(shard_slices: pa.Table) -> pa.Table:
        values = b"".join(shard_slices.sort_by("shard")["values"].to_pylist())
        mean = (
            np.frombuffer(values, np.float32)
            .reshape(len(shard_slices), -1)
            .mean(axis=0)
        )
        return pa.table(
            {"slice": shard_slices["slice"][:1], "values": [mean.tobytes()]}
        )

    sharded = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    shard_slices = by_shard.applyInArrow(
        train_shard, "slice bigint, shard bigint, values binary"
    )
    means = shard_slices.groupBy("slice").applyInArrow(
        average_slice, "slice bigint, values binary"
    )
    flat_params = np.frombuffer(
        b"".join(values for _, values in sorted(means.collect())), np.float32
    )
    params = np.split(flat_params, np.cumsum([param.size for param in model])[:-1])
    return SubwordModel(
        *(new.reshape(old.shape) for new, old in zip(params, model, strict=True))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% held-out fold."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(documents, labels.filter(~is_held_out()))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))
