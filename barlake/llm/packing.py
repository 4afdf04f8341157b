"""Pack tokenized documents into training sequences to reduce padding.

A document is split only when it exceeds the sequence length, so it has at most one partial piece.
Pieces are hash-partitioned into groups of bounded size, and each group is packed independently by
first-fit decreasing. Each group approximates the corpus's length distribution, so the result is
almost as efficient as packing globally, regardless of input order or skew.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    octet_length,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from barlake.llm.corpus import read_table, sanitize_text
from barlake.llm.ragged import (
    bounded_slices,
    unflatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from barlake.llm.vocabularies import BATCH_BYTES, Vocabulary, load_vocabulary
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
PIECES_PER_GROUP = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = """
    doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"""
# Rough average for most vocabularies; used only to estimate the number of groups.
_BYTES_PER_TOKEN = 4


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``token_ids`` (little-endian unsigned 32-bit integers). Null or empty text yields one piece
    with only the EOS token. Each row is a separate document, even if its id is null or duplicated.
    ``copy`` is 0 unless the same task has already processed a row with the same id and text.
    """

    def tokenize_batch(
        batch: pa.RecordBatch, seen_counts: Counter[int]
    ) -> pa.RecordBatch:
        ids, offsets = vocabulary.encode(batch["text"])
        ids = np.insert(ids.astype(_TOKEN_ID_DTYPE), offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        token_bytes = unflatten_bytes(
            ids.view(np.uint8), lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "copy": _assign_copy_numbers(
                    batch["fingerprint"].to_pylist(), seen_counts
                )[doc_indices],
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "token_ids": token_bytes.cast(pa.binary()),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_counts = Counter()
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], BATCH_BYTES):
                yield tokenize_batch(batch[row_slice], seen_counts)

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.withColumn("fingerprint", xxhash64("*")).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def _assign_copy_numbers(
    fingerprints: Sequence[int], seen_counts: Counter[int]
) -> np.ndarray:
    """Assign 0 to a fingerprint's first occurrence in this task and a unique number to each repeat.

    Identical rows are interchangeable, so a retry produces the same rows regardless of input order.
    """
    partition_id = TaskContext.get().partitionId()
    copy_numbers = np.zeros(len(fingerprints), np.int64)
    for i, fingerprint in enumerate(fingerprints):
        if prior_count := seen_counts[fingerprint]:
            copy_numbers[i] = partition_id << 32 | prior_count
        seen_counts[fingerprint] += 1
    return copy_numbers


def estimate_group_count(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> int:
    """Estimate the number of groups of about ``group_pieces`` pieces each, without tokenizing."""
    pieces_per_doc = 1 + floor(
        octet_length(sanitize_text()) / (capacity * _BYTES_PER_TOKEN)
    )
    return max(
        1,
        math.ceil(
            (documents.agg(F.sum(pieces_per_doc)).first()[0] or 0) / group_pieces
        ),
    )


def pack_pieces(
    pieces: DataFrame, num_groups: int, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Only ``length`` is required; other columns are passed through. A hash of the piece determines
    its group and breaks ties, so task retries are deterministic. Sequence ids are unique but not
    consecutive. A group oversized by duplicate pieces is packed one Arrow batch at a time.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bins_used = 0
        for batch in batches:
            batch = batch.sort_by([("length", "descending"), ("lot", "ascending")])
            bin_ids, offsets = np.array(
                first_fit(batch["length"].to_pylist(), capacity), np.int64
            ).T
            packed_batch = pa.RecordBatch.from_struct_array(batch["piece"])
            sequence_ids = pa.array((bins_used + bin_ids) * num_groups + key[0].as_py())
            packed_batch = packed_batch.append_column("sequence_id", sequence_ids)
            yield packed_batch.append_column("offset", pa.array(offsets))
            bins_used += bin_ids.max() + 1

    hashed = pieces.select(
        struct("*").alias("piece"), "length", xxhash64(lit(seed), "*").alias("lot")
    )
    # Partition directly by group id, since hashing a few large groups would heavily skew the tasks.
    num_partitions = min(
        num_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucketed = hashed.withColumn("group", pmod("lot", lit(num_groups)).cast("int"))
    return (
        bucketed.repartitionById(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item to the first bin that fits it and return the ``(bin, offset)`` pairs.

    A tournament tree stores each bin's remaining capacity in a leaf and the maximum of the children
    in each internal node. Finding a bin and updating its ancestors both take logarithmic time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    group_pieces: int = PIECES_PER_GROUP,
    with_ids: bool = True,
) -> DataFrame:
    """Return a row per piece (see ``tokenize_into_pieces``) and its position (see ``pack_pieces``).

    ``ids_crc32`` is the checksum of the piece's token ids. If ``with_ids`` is false, only the
    packing plan is returned and the token ids are not shuffled. Other document columns are dropped.
    Duplicate rows are all kept and distributed across groups like any other rows.
    """
    pieces = tokenize_into_pieces(documents, vocabulary, capacity, eos_id)
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids"))
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_cols = ["token_ids"] if with_ids else []
    num_groups = estimate_group_count(documents, capacity, group_pieces)
    packed = pack_pieces(
        pieces.select(*metadata_cols, "copy", *token_cols), num_groups, capacity
    )
    return packed.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``token_ids``, ``n_tokens`` (before padding) and ``piece_offsets``.
    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_hex = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex())
    unpadded_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concat(unpadded_ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias(
            "token_ids"
        ),
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
    )


def document_packing(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Return the packing plan that assigns every document piece to a 2,048-token sequence."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents, load_vocabulary(tokenizer), with_ids=False)
