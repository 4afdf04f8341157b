"""Segment text so that equal windows share a bucket, and detect duplicates with suffix arrays.

A *window* is a fixed-length substring, identified by its start offset. Its *anchor* (minimizer) is
the minimum hash of its substrings of a shorter length, so equal windows have equal anchors. A
*segment* is a run of windows with the same anchor, and a *bucket* holds the segments of one anchor.
Each window belongs to exactly one segment, and all its duplicates are in the same bucket, so
buckets can be searched independently.

An oversized bucket is split again with longer anchors. In the limit, the anchor covers the whole
window and a bucket has a single distinct segment.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from barlake.llm.ragged import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from barlake.llm.suffix_arrays import suffix_arrays
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

# A range ``[start, end)`` of window offsets within a document.
RANGES_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"
# ``periodic``: the anchor recurs within the segment, so its windows may duplicate each other.
MARKS_SCHEMA = f"{RANGES_SCHEMA}, anchor bigint, periodic boolean"
# ``repeated``: the row represents multiple identical segments.
SEGMENTS_SCHEMA = f"{MARKS_SCHEMA}, repeated boolean, content binary"

_HASH_CHUNK_SIZE = 1 << 15
_BATCH_BYTES = 1 << 20
# Cap the bucket size: the largest bucket sets the step count for all suffix arrays in a batch.
_BUCKET_SEGMENTS = 8
# The golden ratio as a 64-bit fraction, the standard multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def next_anchor_length(anchor: int, window: int) -> int:
    """Return the next anchor length, which has a quarter as many positions within a window."""
    return window - (window - anchor) // 4


def mark_segments(
    stretches: pa.RecordBatch, window: int, anchor: int
) -> pa.RecordBatch:
    """Return ``MARKS_SCHEMA`` rows for regions whose ``content`` begins at byte ``start``."""
    return _compute_marks(stretches, window, anchor)[0]


def cut_segments(stretches: pa.RecordBatch, window: int, anchor: int) -> pa.RecordBatch:
    """Split regions into distinct ``SEGMENTS_SCHEMA`` rows, propagating their ``repeated`` flag."""
    marks, row_indices, starts, counts = _compute_marks(stretches, window, anchor)
    data = flatten_bytes(stretches["content"])[0]
    lengths = counts + window - 1
    max_length = lengths.max(initial=1)
    rows = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    content = unflatten_bytes(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )
    segments = marks.append_column("repeated", stretches["repeated"].take(row_indices))
    return _deduplicate_segments(
        segments.append_column("content", content.cast(pa.binary()))
    )


def unique_windows(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``RANGES_SCHEMA`` rows for windows that occur once, given segments sorted by anchor."""
    pending = []
    for segments in rebatch_by_group(batches, "anchor", _BATCH_BYTES):
        for singletons, buckets in _refine_buckets(segments, window, anchor):
            yield singletons.select(["doc_id", "text_hash", "start", "end"])
            pending += [buckets] if len(buckets) else []
        if sum(buckets.nbytes for buckets in pending) >= _BATCH_BYTES:
            yield _find_unique_in_buckets(pa.concat_batches(pending), window)
            pending = []
    if pending:
        yield _find_unique_in_buckets(pa.concat_batches(pending), window)


def _refine_buckets(
    segments: pa.RecordBatch, window: int, anchor: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """For each anchor length, yield the trivially unique segments and the buckets to suffix-sort.

    Buckets whose segments are all repeated contain no unique windows and are skipped.
    """
    while len(segments):
        segments = _deduplicate_segments(segments).sort_by("anchor")
        bucket_offsets = run_offsets(segments["anchor"].to_numpy())
        sizes = np.diff(bucket_offsets)
        occurs_once = ~_get_bool_column(segments, "repeated")
        is_candidate = np.logical_or.reduceat(occurs_once, bucket_offsets[:-1]).repeat(
            sizes
        )
        is_singleton = (sizes == 1).repeat(sizes) & ~_get_bool_column(
            segments, "periodic"
        )
        is_large = (sizes > _BUCKET_SEGMENTS).repeat(sizes) & (anchor < window)
        yield segments.filter(is_candidate & is_singleton), segments.filter(
            is_candidate & ~is_singleton & ~is_large
        )
        anchor = next_anchor_length(anchor, window)
        segments = cut_segments(
            segments.filter(is_candidate & is_large), window, anchor
        )


def _find_unique_in_buckets(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find unique window ranges by comparing adjacent windows in each bucket's suffix order."""
    data, offsets = flatten_bytes(segments["content"])
    counts = np.diff(offsets) - (window - 1)
    is_window, is_unique = np.zeros((2, len(data) + 1), bool)
    positions = concat_ranges(offsets[:-1], counts)
    is_window[positions], is_unique[positions] = True, ~_get_bool_column(
        segments, "repeated"
    ).repeat(counts)

    order = suffix_arrays(data, offsets[run_offsets(segments["anchor"].to_numpy())])
    order = order[is_window[order]]
    lower, upper = order[:-1], order[1:]
    words = _sliding_word_view(data, window)
    for shift in (
        window - words.itemsize,
        *range(0, window - words.itemsize, words.itemsize),
    ):
        is_equal = words[lower + shift] == words[upper + shift]
        lower, upper = lower[is_equal], upper[is_equal]
    is_unique[lower] = is_unique[upper] = False

    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return _as_ranges(
        segments, row_indices, starts - offsets[row_indices], ends - starts
    )


def _compute_marks(
    stretches: pa.RecordBatch, window: int, anchor: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment marks with their source row indices, buffer offsets and window counts."""
    data, offsets = flatten_bytes(stretches["content"])
    run_starts, anchors, recurrences = _anchor_runs(data, window, anchor)
    window_ends = np.maximum(offsets[1:] - (window - 1), offsets[:-1])
    bounds = np.sort(np.concatenate([run_starts, offsets, window_ends]))
    row_indices = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
    run_lengths = np.diff(bounds) * (bounds[:-1] < window_ends[row_indices])

    # Only periodic text has longer runs; splitting at a fixed size yields few distinct segments.
    max_windows = window - anchor + 1
    num_segments = -(-run_lengths // max_windows)
    starts = (
        bounds[:-1].repeat(num_segments)
        + concat_ranges(np.zeros_like(num_segments), num_segments) * max_windows
    )
    counts = np.minimum(bounds[1:].repeat(num_segments) - starts, max_windows)
    row_indices = row_indices.repeat(num_segments)
    is_periodic = recurrences.searchsorted(
        starts + counts - 1
    ) > recurrences.searchsorted(starts)
    hashes = anchors[np.searchsorted(run_starts, starts, "right") - 1].view(np.int64)
    marks = _as_ranges(stretches, row_indices, starts - offsets[row_indices], counts)
    marks = marks.append_column("anchor", pa.array(hashes))
    return (
        marks.append_column("periodic", pa.array(is_periodic)),
        row_indices,
        starts,
        counts,
    )


def _anchor_runs(data: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Return the start offsets and hashes of the anchor runs, and the offsets of recurrences.

    An anchor recurs when it slides out of one window but the next contains the same hash.
    """
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    ]
    for start in range(0, len(data) - window + 1, _HASH_CHUNK_SIZE):
        hashes = _substring_hashes(
            data[start : start + _HASH_CHUNK_SIZE + window], anchor
        )
        min_hashes = hashes
        for shift in _doubling_shifts(1, window - anchor + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        run_starts = run_offsets(min_hashes)[:-1]
        expiring = np.flatnonzero(hashes[: len(min_hashes) - 1] == min_hashes[:-1])
        recurring = expiring[min_hashes[expiring + 1] == min_hashes[expiring]]
        chunk_results.append(
            (start + run_starts, min_hashes[run_starts], start + recurring)
        )
    run_starts, anchors, recurrences = map(
        np.concatenate, zip(*chunk_results, strict=True)
    )
    change_indices = run_offsets(anchors)[:-1]
    return run_starts[change_indices], anchors[change_indices], recurrences


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    def mix_hashes(values: np.ndarray) -> np.ndarray:
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
        return values

    words = _sliding_word_view(data, length)
    hashes = words.astype(np.uint64)
    for shift in _doubling_shifts(words.itemsize, length):
        hashes = mix_hashes(hashes[:-shift]) + hashes[shift:]
    return mix_hashes(hashes)


def _sliding_word_view(data: np.ndarray, max_bytes: int) -> np.ndarray:
    """Return a view of the widest machine word of up to ``max_bytes`` at each byte offset."""
    size = min(8, 1 << max_bytes.bit_length() - 1)
    return np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=(1,))


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        yield (shift := min(width, target_width - width))
        width += shift


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    codes = segments["content"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    repeated = pa.array(
        _get_bool_column(segments, "repeated")[first_indices] | (counts > 1)
    )
    columns = {
        name: segments[name].take(first_indices) for name in segments.column_names
    }
    return pa.record_batch(columns | {"repeated": repeated})


def _as_ranges(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    relative_starts: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    starts = (batch["start"].to_numpy()[row_indices] + relative_starts).astype(np.int32)
    keys = {name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")}
    return pa.record_batch(
        {**keys, "start": starts, "end": starts + counts.astype(np.int32)}
    )


def _get_bool_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)
