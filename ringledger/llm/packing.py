"""Pack documents into fixed-length sequences using online, bounded-space bin packing.

Each partition keeps a fixed number of bins open. A segment goes into the best-fit bin; if it fits
in none, the fullest bin is emitted to make room (Csirik and Johnson, "Bounded space on-line bin
packing: best is better than first", 2001). Only bins still open at the end are shuffled, to be
merged with those from other partitions.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from ringledger.llm.frames import (
    hash_bucket,
    apply_per_group,
    stage,
    select_id_and_text,
)
from ringledger.llm.tokenization import Encoded, Vocabulary

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "is_open": pa.bool_(),
    }
)

# Approximate number of tokens per output batch, and per group of leftover bins to merge.
_TOKENS_PER_BATCH = 2**20
_REMAINING_CAPACITY_KEY = attrgetter("room")


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 1024,
    n_open: int = 64,
    max_padding: int = 8,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` and pack the token ids into sequences of at most ``length``.

    Documents are split at each multiple of ``length``. They are split further only to fill a bin
    that would otherwise be emitted with more than ``max_padding`` unused positions. Setting
    ``max_padding`` to ``length`` disables these extra splits.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` (little-endian uint32, padded to ``length``
    unless the token count is a power of two) and ``pieces``, with each segment's ``doc_id``,
    ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the sequence. Which
    documents share a sequence depends on the partitioning. Null text encodes to just the end
    token, and duplicate rows are each packed. Rows with a null id are dropped, and other columns
    are ignored.
    """
    if length < 1 or n_open < 1 or max_padding < 0:
        raise ValueError(
            "length and n_open must be positive, and max_padding not negative."
        )
    config = _PackingConfig(length, n_open, max_padding, pad_id)
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    pack_partition = partial(
        _pack_partition, config, vocabulary.for_tasks(docs.sparkSession)
    )
    packed = stage(select_id_and_text(docs).mapInArrow(pack_partition, schema))
    open_bins = packed.where("is_open")
    n_groups = max(1, math.ceil(open_bins.count() * length / _TOKENS_PER_BATCH))
    groups = open_bins.withColumn(
        "group", hash_bucket("sequence_id", n_groups)
    ).groupBy("group")
    merged = apply_per_group(groups, schema, _merge_open_bins, config)
    return packed.where(~col("is_open")).unionByName(merged).drop("is_open")


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output to one row per segment, with ``sequence_id`` and its ``ids``."""
    segments = sequences.select("sequence_id", "ids", inline("pieces"))
    ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return segments.select(
        *_PIECE_FIELDS[:-1], "sequence_id", "offset", ids.alias("ids")
    )


@dataclass(frozen=True)
class _PackingConfig:
    length: int
    n_open: int
    max_padding: int
    pad_id: int


@dataclass
class _Segment:
    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def take(self, n_tokens: int) -> _Segment:
        """Remove up to ``n_tokens`` leading tokens and return them as a new segment."""
        head = _Segment(self.doc_id, self.doc_tokens, self.start, self.ids[:n_tokens])
        self.start, self.ids = self.start + len(head.ids), self.ids[n_tokens:]
        return head


@dataclass
class _Bin:
    room: int
    pieces: list[_Segment] = field(default_factory=list)

    def fill_from(self, segment: _Segment) -> None:
        """Move as many tokens as fit from ``segment`` into this bin."""
        self.pieces.append(segment.take(self.room))
        self.room -= len(self.pieces[-1].ids)


class _Packer:
    """Best-fit bin packer. Open bins are sorted fullest first, and ties go to the oldest."""

    def __init__(self, shape: _PackingConfig, bins: Iterable[_Bin] = ()):
        self.shape = shape
        self.open = sorted(bins, key=_REMAINING_CAPACITY_KEY)

    def place(self, segment: _Segment) -> Iterator[_Bin]:
        """Pack a segment and yield any bins that are closed as a result."""
        while len(segment.ids):
            best_fit = bisect_left(
                self.open, len(segment.ids), key=_REMAINING_CAPACITY_KEY
            )
            if best_fit < len(self.open):
                yield from self._fill(self.open.pop(best_fit), segment)
            elif (
                len(segment.ids) >= self.shape.length
                or len(self.open) < self.shape.n_open
            ):
                yield from self._fill(_Bin(self.shape.length), segment)
            else:
                yield self._close_fullest(segment)

    def drain(self) -> Iterator[_Bin]:
        """Repeatedly repack the emptiest bin into the others, yielding all resulting bins."""
        while len(self.open) > 1:
            for segment in sorted(
                self.open.pop().pieces, key=lambda segment: -len(segment.ids)
            ):
                while self.open and self.open[-1].room < len(segment.ids):
                    yield self._close_fullest(segment)
                yield from self.place(segment)
        yield from self.open

    def _fill(self, bin_: _Bin, segment: _Segment) -> Iterator[_Bin]:
        bin_.fill_from(segment)
        if bin_.room:
            insort(self.open, bin_, key=_REMAINING_CAPACITY_KEY)
        else:
            yield bin_

    def _close_fullest(self, segment: _Segment) -> _Bin:
        fullest = self.open.pop(0)
        if fullest.room > self.shape.max_padding:
            fullest.fill_from(segment)
        return fullest


def _pack_partition(
    shape: _PackingConfig,
    encode: Callable[..., Encoded],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    packer = _Packer(shape)
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    segments = (_Segment(doc_id, len(ids), 0, ids) for doc_id, ids in encode(batches))
    closed_bins = (bin_ for segment in segments for bin_ in packer.place(segment))
    while bins := list(
        islice(closed_bins, math.ceil(_TOKENS_PER_BATCH / shape.length))
    ):
        yield _bins_to_batch(shape, bins, sequence_ids, is_open=False)
    yield _bins_to_batch(shape, packer.open, sequence_ids, is_open=True)


def _merge_open_bins(shape: _PackingConfig, leftovers: pa.Table) -> pa.Table:
    """Merge partially filled bins, reusing their sequence ids since the bin count never grows."""
    rows = leftovers.sort_by("sequence_id").to_pylist()
    merged = list(_Packer(shape, (_row_to_bin(shape, row) for row in rows)).drain())
    sequence_ids = (row["sequence_id"] for row in rows)
    return pa.Table.from_batches(
        [_bins_to_batch(shape, merged, sequence_ids, is_open=False)]
    )


def _row_to_bin(shape: _PackingConfig, row: dict) -> _Bin:
    ids = np.frombuffer(row["ids"], "<u4")
    segments = [
        _Segment(
            x["doc_id"], x["doc_tokens"], x["start"], ids[x["offset"] :][: x["length"]]
        )
        for x in row["pieces"]
    ]
    return _Bin(shape.length - row["n_tokens"], segments)


def _bins_to_batch(
    shape: _PackingConfig, bins: list[_Bin], sequence_ids: Iterator[int], is_open: bool
) -> pa.RecordBatch:
    rows = []
    for bin_ in bins:
        ids = np.full(shape.length, shape.pad_id, "<u4")
        segments = []
        end = 0
        for segment in bin_.pieces:
            segments.append(
                (
                    segment.doc_id,
                    segment.start,
                    len(segment.ids),
                    segment.doc_tokens,
                    end,
                )
            )
            ids[end : end + len(segment.ids)] = segment.ids
            end += len(segment.ids)
        output_ids = ids[:end] if end.bit_count() == 1 else ids
        values = (next(sequence_ids), end, output_ids.tobytes(), segments, is_open)
        rows.append(dict(zip(_SEQUENCE_SCHEMA.names, values)))
    return pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
