"""Streaming sinks that apply each micro-batch to a table exactly once.

No job sets a watermark, so late corrections are never dropped. Each job returns an unstarted
``DataStreamWriter``, so the caller can start a long-running query or use ``run_available_now``.
A job's directory contains its ``checkpoint`` and its tables, which must be kept together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barlake.sources.keyed_table import KeyedTable


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def checkpointed_writer(stream_df: DataFrame, job_dir: str) -> DataStreamWriter:
    """Return a stream writer with its checkpoint location under ``job_dir``."""
    return stream_df.writeStream.option("checkpointLocation", f"{job_dir}/checkpoint")


def upsert_once(
    table: KeyedTable, batch_id: int, compute_updates: Callable[[], DataFrame]
) -> None:
    """Upsert ``compute_updates()`` as version ``batch_id``, skipping already committed batches."""
    if batch_id > table.version:
        table.upsert(compute_updates(), batch_id)


def merge_batches(
    stream_df: DataFrame,
    job_dir: str,
    table: KeyedTable,
    compute_updates: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Upsert each batch's ``compute_updates`` result into ``table``, the job's only state."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_once(table, batch_id, lambda: compute_updates(batch_df))

    return checkpointed_writer(stream_df, job_dir).foreachBatch(process_batch)


def publish_aggregate(
    agg_df: DataFrame,
    job_dir: str,
    table: KeyedTable,
    digest: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Upsert a streaming aggregate's changed rows after each batch.

    If ``digest`` is given, apply it to the complete aggregate and overwrite the table instead.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version:
            # The batch is already committed, but must still run to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        elif digest:
            table.replace(digest(batch_df), batch_id)
        else:
            table.upsert(batch_df, batch_id)

    writer = checkpointed_writer(agg_df, job_dir).outputMode(
        "complete" if digest else "update"
    )
    return writer.foreachBatch(process_batch)
