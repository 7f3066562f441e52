"""Exact substring deduplication: remove long passages that occur earlier in the corpus.

A suffix array over a whole corpus (Lee et al., "Deduplicating training data makes language models
better", 2022) is many times larger than the corpus. This module instead partitions suffixes into
buckets by anchor (see ``segments``) and sorts only those that can match another suffix:

1. Count the anchors. Most are unique, so their text needs no further comparison.
2. Extract the segments with shared anchors and deduplicate them locally within each task.
3. Shuffle the segments into buckets and suffix-sort each. Hot anchors are salted across buckets.
4. Reshuffle each salted bucket's first occurrences by window content to deduplicate across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, make_valid_utf8, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from ringledger.llm import arrays
from ringledger.llm.frames import stage, select_id_and_text
from ringledger.llm.segments import (
    SEGMENT_SCHEMA,
    Segmenter,
    to_segment_batch,
    merge_repeated_windows,
    extract_substrings,
)

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 2**23
_SORT_BATCH_SIZE = 10_000


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 100, bucket_size: int = 2048
) -> DataFrame:
    """Remove every byte covered by a window of ``min_length`` UTF-8 bytes that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same ``text``. Occurrences may
    overlap, never cross documents, and are matched against the original input. Hash collisions
    cannot affect the result. ``bucket_size`` limits how many segments a task sorts together.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (``start``,
    ``end``), the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD where a removal
    split a character. Null text is treated as empty. Rows with the same id share a position in the
    corpus: none is earlier than another, and the same ranges are removed from all of them. Rows
    with a null id are dropped, and other columns are ignored.
    """
    if min_length < 1 or bucket_size < 1:
        raise ValueError("min_length and bucket_size must be positive.")
    texts = select_id_and_text(docs)
    schema = from_arrow_schema(SEGMENT_SCHEMA)
    texts_with_anchors = texts.join(
        _find_shared_anchors(texts, min_length, bucket_size), "doc_id"
    )
    segments = texts_with_anchors.mapInArrow(
        partial(_extract_shared_segments, min_length), schema
    )
    for _ in ("by anchor", "by window"):
        buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
        segments = buckets.mapInArrow(partial(_find_bucket_repeats, min_length), schema)

    end = (col("start") + col("n_windows") + min_length - 1).alias("end")
    covered = collect_list(struct("start", end)).alias("covered")
    repeats = segments.repartition("doc_id").groupBy("doc_id").agg(covered)
    output_schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    deduped = texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove_covered_ranges, output_schema
    )
    return deduped.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_shared_anchors(texts: DataFrame, length: int, bucket_size: int) -> DataFrame:
    """Return, per ``doc_id``, the anchors ``shared`` with other segments and their ``n_buckets``."""
    counts = texts.mapInArrow(
        partial(_count_anchors, length), "anchor long, doc_id long, n long"
    )
    salt = when(col("n") == 0, col("doc_id"))
    counts = counts.withColumn("n", F.sum("n").over(Window.partitionBy("anchor", salt)))
    shared = stage(counts.where(col("n") != 1))
    n_buckets = ceil(col("n") / bucket_size).alias("n_buckets")
    hot_anchors = stage(
        shared.where(col("n") > bucket_size).select("anchor", n_buckets).distinct()
    )
    with_bucket_counts = (
        shared.drop("n").join(hot_anchors, "anchor", "left").fillna(1, "n_buckets")
    )
    anchor_list = collect_list(struct("anchor", "n_buckets")).alias("shared")
    return with_bucket_counts.repartition("doc_id").groupBy("doc_id").agg(anchor_list)


def _count_anchors(length: int, batches: Batches) -> Batches:
    """Yield partial anchor counts, with one row per anchor and document in each batch.

    An anchor's first row holds its count for the whole batch. Its other rows are already known to
    be shared and hold 0, so they need not go to the partition that sums the anchor's counts. This
    avoids skew on hot anchors.
    """
    segmenter = Segmenter(length)
    for batch in arrays.rebatch_by_text_size(batches, 2 * _SLICE_BYTES):
        segments = segmenter.cut(*arrays.strings_to_buffers(batch["text"]))
        order = np.argsort(segments["anchor"], kind="stable")
        anchor = segments["anchor"][order]
        doc_id = batch["doc_id"].to_numpy()[segments["row"][order]]
        bounds = arrays.run_bounds(anchor)
        counts = np.zeros_like(anchor)
        counts[bounds[:-1]] = np.diff(bounds)
        rows = pa.record_batch({"anchor": anchor, "doc_id": doc_id, "n": counts})
        yield rows.filter(arrays.is_run_start(anchor, doc_id))


def _extract_shared_segments(length: int, batches: Batches) -> Batches:
    """Yield the segments with shared anchors, deduplicated within each batch."""
    segmenter = Segmenter(length)
    for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES // 2):
        data, offsets = arrays.strings_to_buffers(batch["text"])
        candidates = pa.record_batch(segmenter.cut(data, offsets))
        anchors, n_buckets = batch["shared"].flatten().flatten()
        n_buckets = n_buckets.take(pc.index_in(candidates["anchor"], anchors))
        candidates = (
            candidates.append_column("n_buckets", n_buckets)
            .drop_null()
            .sort_by("anchor")
        )
        for chunk_start in range(0, len(candidates), _SORT_BATCH_SIZE):
            chunk = candidates.slice(chunk_start, _SORT_BATCH_SIZE)
            row, first, n_windows, lead, anchor, n_buckets = (
                x.to_numpy() for x in chunk.columns
            )
            doc_id = batch["doc_id"].to_numpy()[row]
            start = first - offsets[row]
            segments = to_segment_batch(
                bucket=anchor + _salt(doc_id, start + lead) % n_buckets,
                doc_id=doc_id,
                start=start,
                n_windows=n_windows,
                lead=lead,
                is_split=n_buckets > 1,
                content=extract_substrings(data, first, n_windows + length - 1),
            )
            yield from _drop_fully_repeated_segments(*segmenter.settle(segments))


def _salt(doc_id: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Compute a salt from the document id and the 1 KiB block containing the position.

    Nearby segments of repetitive text share a bucket, so they are deduplicated before the shuffle.
    """
    block_key = arrays.splitmix64(doc_id.view(np.uint64)) + (position >> 10).view(
        np.uint64
    )
    return (arrays.splitmix64(block_key) >> 1).view(np.int64)


def _drop_fully_repeated_segments(
    segments: pa.RecordBatch, is_repeat: np.ndarray
) -> Batches:
    n_windows = segments["n_windows"].to_numpy()
    is_full_repeat = np.logical_and.reduceat(
        is_repeat, arrays.lengths_to_offsets(n_windows)[:-1]
    )
    yield merge_repeated_windows(
        segments.filter(is_full_repeat), np.ones(n_windows[is_full_repeat].sum(), bool)
    )
    yield segments.filter(~is_full_repeat)


def _find_bucket_repeats(length: int, batches: Batches) -> Batches:
    """Pass through known repeats and yield the new repeats in each bucket.

    First occurrences in salted buckets are re-emitted as single windows for the next pass.
    """
    segmenter = Segmenter(length)
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        yield batch.filter(batch["content"].is_null())
        segments, is_repeat = segmenter.settle(batch.drop_null())
        yield merge_repeated_windows(segments, is_repeat)
        is_split = segments["is_split"].to_numpy(zero_copy_only=False)
        if is_split.any():
            in_split_bucket = np.repeat(is_split, segments["n_windows"].to_numpy())
            yield segmenter.single_windows(
                segments.filter(is_split), ~is_repeat[in_split_bucket]
            )


def _remove_covered_ranges(batches: Batches) -> Batches:
    """Merge each text's ``covered`` byte ranges and remove them from the text."""
    for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
        data, offsets = arrays.strings_to_buffers(batch["text"])
        row, start, end = _merge_ranges(batch["covered"], offsets)
        run_lengths = np.diff(
            np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        range_offsets = np.searchsorted(row, np.arange(len(offsets))).astype(np.int32)
        kept_offsets = offsets - arrays.lengths_to_offsets(end - start)[range_offsets]
        bounds = [start - offsets[row], end - offsets[row]]
        removed = pa.StructArray.from_arrays(bounds, ["start", "end"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(range_offsets, removed),
            "kept": arrays.buffers_to_strings(data[keep_mask], kept_offsets),
        }
        yield pa.record_batch(columns)


def _merge_ranges(covered: pa.ListArray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each merged range's row, and its start and end offsets in the concatenated texts."""
    row = np.repeat(
        np.arange(len(covered)), covered.value_lengths().fill_null(0).to_numpy()
    )
    bounds = covered.flatten().flatten()
    start, end = (
        np.minimum(x.to_numpy() + offsets[row], offsets[row + 1]) for x in bounds
    )
    order = np.flatnonzero(start < end)[np.argsort(start[start < end])]
    row, start, max_end = row[order], start[order], np.maximum.accumulate(end[order])
    is_range_start = arrays.is_run_start(row)
    is_range_start[1:] |= start[1:] > max_end[:-1]
    return (
        row[is_range_start],
        start[is_range_start],
        max_end[np.roll(is_range_start, -1)],
    )
