"""Split text into segments by minimizer and detect repeated windows.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the substring
of half that length with the lowest hash. Equal windows have the same anchor at the same offset, so
grouping by anchor co-locates them. Consecutive windows usually share an anchor and are shuffled as
one *segment* (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ringledger.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    run_bounds,
)
from ringledger.llm.suffix_sort import PolynomialHash, SuffixArray

# A segment is ``n_windows`` consecutive windows from byte ``start`` of a document. ``content`` holds
# the bytes they cover, and ``lead`` is the anchor's offset within it. Segments in the same
# ``bucket`` are compared, and ``is_split`` marks anchors that are salted across several buckets.
# Null ``content`` marks windows that are known repeats.
SEGMENT_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_windows": pa.int64(),
        "lead": pa.int64(),
        "is_split": pa.bool_(),
        "content": pa.binary(),
    }
)

# Anchors are computed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**15


def to_segment_batch(**columns) -> pa.RecordBatch:
    """Build a record batch with ``SEGMENT_SCHEMA``, filling missing columns with nulls."""
    n_rows = len(columns["doc_id"])
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in SEGMENT_SCHEMA
    ]
    return pa.record_batch(arrays, schema=SEGMENT_SCHEMA)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping substrings from a byte buffer."""
    width = int(lengths.max(initial=1))
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return buffers_to_strings(
        rows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
    )


class Segmenter:
    """Splits texts into segments and finds repeated windows of ``length`` bytes within one task."""

    def __init__(self, length: int):
        self.length = length
        self.anchor_length = (length + 1) // 2
        self.hash = PolynomialHash()

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Split concatenated texts into segments.

        Returns each segment's ``row``, ``first`` window offset, ``n_windows``, ``lead`` and
        ``anchor`` hash. Windows that cross a text boundary are excluded.
        """
        n_starts = len(data) - self.length + 1
        boundaries = np.union1d(offsets, offsets - self.length + 1)
        chunks = [
            self._cut_chunk(data, offset, boundaries)
            for offset in range(0, n_starts, _CHUNK_SIZE)
        ]
        first, lead, anchor = np.hstack([np.empty((3, 0), np.int64), *chunks])
        row = np.searchsorted(offsets, first, side="right") - 1
        n_windows = np.diff(first, append=n_starts)
        columns = {
            "row": row,
            "first": first,
            "n_windows": n_windows,
            "lead": lead,
            "anchor": anchor,
        }
        in_bounds = first + self.length <= offsets[row + 1]
        return {name: values[in_bounds] for name, values in columns.items()}

    def _cut_chunk(
        self, data: np.ndarray, offset: int, boundaries: np.ndarray
    ) -> np.ndarray:
        chunk = data[offset : offset + _CHUNK_SIZE + self.length - 1]
        hashes = self.hash.over(chunk).sliding_hashes(self.anchor_length)
        # Pack the position into the low bits so that the sliding minimum also gives the argmin.
        # Ties resolve to the leftmost position.
        position_mask = np.uint64(2 ** (_CHUNK_SIZE + self.length).bit_length() - 1)
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        target_width = self.length - self.anchor_length + 1
        while step := min(width, target_width - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        is_start = is_run_start(minima)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [offset, offset + len(minima)]))
            ]
            - offset
        ] = True
        first = np.flatnonzero(is_start)
        anchors = (minima[first] & position_mask).astype(np.int64)
        return np.stack(
            [first + offset, anchors - first, hashes[anchors].view(np.int64)]
        )

    def settle(self, segments: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the segments sorted by bucket and position, and a mask of their repeated windows.

        A window is a repeat if an identical window in the same bucket starts earlier.
        """
        segments = segments.sort_by(
            [(name, "ascending") for name in ("bucket", "doc_id", "start")]
        )
        bucket_sizes = np.diff(run_bounds(segments["bucket"].to_numpy()))
        shares_bucket = np.repeat(bucket_sizes > 1, bucket_sizes)
        is_repeat = np.repeat(shares_bucket, segments["n_windows"].to_numpy())
        if shares_bucket.any():
            is_repeat[np.flatnonzero(is_repeat)] = self._repeats(
                segments.filter(shares_bucket)
            )
        return segments, is_repeat

    def _repeats(self, segments: pa.RecordBatch) -> np.ndarray:
        """Flag repeated windows by suffix-sorting forwards and backwards from the anchors.

        Two windows with ``n`` bytes before their anchors are equal if and only if their forward
        suffixes share a prefix of ``length - n`` bytes and their backward suffixes share a prefix
        of ``n`` bytes. One suffix array per direction checks this.
        """
        bucket, doc_id, start, n_windows, lead = (
            x.to_numpy() for x in segments.columns[:5]
        )
        data, offsets = strings_to_buffers(segments["content"])
        anchors = offsets[:-1] + lead
        forward = SuffixArray(
            self.hash.over(data), anchors, offsets[1:] - anchors, bucket
        )
        backward = SuffixArray(
            self.hash.over(data[::-1].copy()), len(data) - anchors, lead, bucket
        )
        position_rank = np.cumsum(is_run_start(doc_id, start + lead))
        window_at_anchor = lengths_to_offsets(n_windows)[:-1] + lead
        min_lead = lead - n_windows + 1
        is_repeat = np.zeros(n_windows.sum(), bool)
        for n in range(lead.max() + 1):
            rows = np.flatnonzero((min_lead <= n) & (n <= lead))
            window_keys = forward.names(rows, self.length - n) << 32 | backward.names(
                rows, n
            )
            _, first, inverse = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            is_repeat[window_at_anchor[rows] - n] = (
                position_rank[rows] > position_rank[rows[first]][inverse]
            )
        return is_repeat

    def single_windows(
        self, segments: pa.RecordBatch, window_mask: np.ndarray
    ) -> pa.RecordBatch:
        """Return each selected window as its own segment, bucketed by a hash of its full content."""
        rows, positions = _locate_windows(segments, np.flatnonzero(window_mask))
        data, offsets = strings_to_buffers(segments["content"])
        starts = offsets[rows] + positions
        return to_segment_batch(
            bucket=self.hash.over(data).hashes(starts, self.length).view(np.int64),
            doc_id=segments["doc_id"].take(rows),
            start=segments["start"].to_numpy()[rows] + positions,
            n_windows=np.ones_like(rows),
            lead=np.zeros_like(rows),
            is_split=np.zeros(len(rows), bool),
            content=extract_substrings(data, starts, np.full(len(rows), self.length)),
        )


def _locate_windows(
    segments: pa.RecordBatch, window_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map batch-wide window indices to their segment rows and positions within those segments."""
    offsets = lengths_to_offsets(segments["n_windows"].to_numpy())
    rows = np.searchsorted(offsets, window_indices, side="right") - 1
    return rows, window_indices - offsets[rows]


def merge_repeated_windows(
    segments: pa.RecordBatch, is_repeat: np.ndarray
) -> pa.RecordBatch:
    """Return the repeated windows as segments with null content, merging consecutive windows."""
    doc_id, start, n_windows = (
        segments[x].to_numpy() for x in ("doc_id", "start", "n_windows")
    )
    order = np.lexsort((start, doc_id))
    repeat_mask = is_repeat[
        concat_ranges(lengths_to_offsets(n_windows)[order], n_windows[order])
    ]
    starts = concat_ranges(start[order], n_windows[order])[repeat_mask]
    doc_ids = np.repeat(doc_id[order], n_windows[order])[repeat_mask]
    bounds = run_bounds(doc_ids, starts - np.arange(len(starts)))
    doc_ids = doc_ids[bounds[:-1]]
    starts = starts[bounds[:-1]]
    return to_segment_batch(
        bucket=doc_ids, doc_id=doc_ids, start=starts, n_windows=np.diff(bounds)
    )
