"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

No corpus-wide suffix array is needed, because equal windows share an anchor (see ``segments``).
The job has three steps, all exact, since a hash collision only adds a candidate:

1. Shuffle only the anchors. Windows whose anchor occurs once are unique, which covers most text.
2. Deduplicate the remaining segments and bucket them by anchor. Each bucket's suffix array (see
   ``suffix_arrays``) identifies which of its windows are also unique.
3. Remove from each document the windows that neither step found to be unique.

Reporting unique windows instead of repeated ones avoids fanning out to every copy of a passage.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from barlake.llm.corpus import (
    DOCUMENT_KEY,
    attach,
    document_key_columns,
    read_table,
    store,
)
from barlake.llm.expressions import bind
from barlake.llm.ragged import bounded_slices
from barlake.llm.segments import (
    MARKS_SCHEMA,
    RANGES_SCHEMA,
    SEGMENTS_SCHEMA,
    cut_segments,
    next_anchor_length,
    mark_segments,
    unique_windows,
)
from barlake.operators.joins import broadcast_if_small, null_safe_join, stack
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

WINDOW_BYTES = 200

_BATCH_BYTES = 2 << 20


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_BYTES, task_bucket_segments: int = 4096
) -> DataFrame:
    """Add ``kept_bytes`` and ``removed_spans``, the maximal ``(start, end)`` byte ranges removed.

    A UTF-8 byte is removed if it lies in a substring of ``window`` bytes that also starts anywhere
    else in the input: in another row, a duplicate row or the same text, overlapping or not. Every
    occurrence is removed. Matches never cross documents, so null, empty and shorter texts are
    unaffected. A span may split a multi-byte character, which is why ``kept_bytes`` is binary.

    No task receives more than ``task_bucket_segments`` segments of one anchor. Larger buckets are
    first split using longer anchors, which does not affect the result.
    """
    if window < 2 or task_bucket_segments < 2:
        raise ValueError("the window and the bucket size must be at least 2")
    content = coalesce(col("text").cast("binary"), lit(b""))
    texts = documents.select(*document_key_columns(), content.alias("content"))
    anchor = window // 2

    marks = _apply_segment_kernel(
        texts.withColumn("start", lit(0)), mark_segments, MARKS_SCHEMA, window, anchor
    )
    by_anchor = marks.groupBy("anchor").agg(
        ((count("*") == 1) & ~bool_or("periodic")).alias("is_unique"),
        *(F.max(name).alias(name) for name in (*DOCUMENT_KEY, "start", "end")),
    )
    known_unique = store(_merge_ranges(by_anchor.filter("is_unique")), "unique-anchors")

    regions = bind(col("content"), lambda text: _candidate_regions(text, window))
    candidates = null_safe_join(texts, known_unique, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY, lit(False).alias("repeated"), inline(regions)
    )
    buckets = stack(
        _split_skewed_buckets(candidates, window, anchor, task_bucket_segments)
    )
    buckets = buckets.repartition("anchor").sortWithinPartitions("anchor")
    bucket_ranges = buckets.mapInArrow(
        partial(unique_windows, window=window, anchor=anchor), RANGES_SCHEMA
    )
    anchor_ranges = known_unique.select(*DOCUMENT_KEY, inline("unique"))
    unique_ranges = store(
        _merge_ranges(bucket_ranges.unionByName(anchor_ranges)), "unique-windows"
    )

    def extract_kept_bytes(text: Column) -> Column:
        kept_spans = _complement_spans(col("removed_spans"), F.length(text))
        parts = transform(
            kept_spans, lambda span: text.substr(span.start + 1, span.end - span.start)
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    removed_spans = bind(
        _non_unique_window_spans(content, window), _merge_overlapping_spans
    )
    with_spans = attach(documents, unique_ranges, {"removed_spans": removed_spans})
    return with_spans.withColumn("kept_bytes", bind(content, extract_kept_bytes))


def _split_skewed_buckets(
    regions: DataFrame, window: int, anchor: int, max_segments: int
) -> Iterator[DataFrame]:
    """Yield at most ``max_segments`` segments per anchor, splitting hot keys by longer anchors."""
    while True:
        segments = store(
            _apply_segment_kernel(
                regions, cut_segments, SEGMENTS_SCHEMA, window, anchor
            ),
            "segments",
        )
        hot_anchors = broadcast_if_small(
            segments.groupBy("anchor").count().filter(col("count") > max_segments)
        )
        if hot_anchors.isEmpty():
            yield segments
            return
        yield segments.join(hot_anchors, "anchor", "anti").select(*segments.columns)
        by_content = segments.join(hot_anchors, "anchor", "semi").groupBy("content")
        regions = by_content.agg(
            ((count("*") > 1) | bool_or("repeated")).alias("repeated"),
            *(F.max(name).alias(name) for name in (*DOCUMENT_KEY, "start")),
        )
        anchor = next_anchor_length(anchor, window)


def _apply_segment_kernel(
    regions: DataFrame,
    kernel: Callable[[pa.RecordBatch, int, int], pa.RecordBatch],
    schema: str,
    window: int,
    anchor: int,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["content"], _BATCH_BYTES):
                yield kernel(batch[row_slice], window, anchor)

    return regions.mapInArrow(process_batches, schema)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Collect disjoint ranges into a sorted ``unique`` array per document, merging adjacent ones."""
    starts = collect_list("start")
    ends = collect_list("end")
    merged = _zip_spans(
        sort_array(array_except(starts, ends)), sort_array(array_except(ends, starts))
    )
    return ranges.groupBy(*DOCUMENT_KEY).agg(merged.alias("unique"))


def _candidate_regions(text: Column, window: int) -> Column:
    """Return the regions not yet known to be unique, as batch-sized ``(start, content)`` chunks."""

    def split_span(span: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            length = least(span.end - start, lit(_BATCH_BYTES + window - 1))
            return struct(
                start.alias("start"), text.substr(start + 1, length).alias("content")
            )

        return transform(
            sequence(span.start, span.end - window, lit(_BATCH_BYTES)), build_chunk
        )

    return flatten(transform(_non_unique_window_spans(text, window), split_span))


def _non_unique_window_spans(text: Column, window: int) -> Column:
    """Return the byte span of each run of windows not listed in ``unique``."""
    unique_ranges = coalesce("unique", array().cast("array<struct<start:int,end:int>>"))
    non_unique_ranges = _complement_spans(unique_ranges, F.length(text) - (window - 1))
    return transform(
        non_unique_ranges, lambda run: run.withField("end", run.end + (window - 1))
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    run_start_flags = transform(
        spans, lambda span, i: coalesce(span.start > get(spans, i - 1).end, lit(True))
    )
    return bind(
        run_start_flags,
        lambda is_start: _zip_spans(
            F.filter(spans["start"], lambda _, i: is_start[i]),
            F.filter(
                spans["end"], lambda _, i: coalesce(get(is_start, i + 1), lit(True))
            ),
        ),
    )


def _complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` not covered by the sorted, disjoint ``spans``."""
    gaps = _zip_spans(
        array_prepend(spans["end"], 0), array_append(spans["start"], length)
    )
    return F.filter(gaps, lambda span: span.start < span.end)


def _zip_spans(starts: Column, ends: Column) -> Column:
    return zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed from each document, with a checksum of the kept bytes."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
