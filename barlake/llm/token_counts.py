"""Count tokens per document, for budgeting a corpus and finding texts over the context limit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length

from barlake.llm.corpus import read_table, sanitize_text
from barlake.llm.ragged import bounded_slices
from barlake.llm.vocabularies import BATCH_BYTES, Vocabulary, load_vocabulary
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of BPE tokens in the full text (see ``pair_merging``).

    BOS and EOS tokens are excluded, so a null or empty text has zero tokens. Rows are counted
    independently, regardless of id, and no shuffle is required.
    """

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in bounded_slices(texts, BATCH_BYTES):
            counts[row_slice] = vocabulary.count(texts[row_slice])
        return pa.array(counts)

    return documents.withColumn("n_tokens", token_count(sanitize_text(column)))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    with_counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer)
    )
    return with_counts.select(
        "doc_id",
        octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )
