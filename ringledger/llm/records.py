"""Length-delimited binary storage for token ids, with an offset index for shuffled reads.

A store is a folder with record files under ``records`` and a Parquet table under ``index``.
A file is a series of records followed by ``END`` and a line feed. All numbers are little-endian:

    record   uint64 length | uint32 length checksum | payload | uint32 payload checksum
    payload  int64 doc_id | uint8 bytes per id, 2 or 4 | token ids

Checksums are masked CRC-32s (rotated and offset), so they stay reliable for data that embeds CRCs.
Files are committed by Spark's own writer, so failed or retried tasks leave no partial output.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, xxhash64

from ringledger.files import Folder
from ringledger.llm.arrays import lengths_to_offsets, run_bounds
from ringledger.llm.frames import stage, select_id_and_text
from ringledger.llm.tokenization import Vocabulary
from ringledger.runtime import create_scratch_folder

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<qB"
_FILE_FOOTER = b"END\n"
_MASK_OFFSET = 0xA282EAD8
_FETCH_BYTES = 2**23

_RECORDS_SCHEMA = (
    "doc_id long, file string, offset long, n_bytes long, n_tokens long, ids binary"
)
_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, n_bytes long, n_tokens long, start long"
)


class CorruptRecordError(ValueError):
    """Raised when a file is truncated or a checksum doesn't match."""


def masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32 of ``data`` as four bytes."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def serialize_record(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    """Serialize a document as a record, using ``width`` bytes per token id."""
    payload = struct.pack(_HEAD, doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def deserialize_record(data: bytes, offset: int = 0) -> tuple[int, np.ndarray, int]:
    """Parse the record at ``offset`` and return its ``doc_id``, token ids and end offset."""
    length, offset = _read_verified_bytes(data, offset, struct.calcsize(_LENGTH))
    payload, offset = _read_verified_bytes(
        data, offset, *struct.unpack(_LENGTH, length)
    )
    doc_id, width = struct.unpack_from(_HEAD, payload)
    return (
        doc_id,
        np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEAD)),
        offset,
    )


def _read_verified_bytes(data: bytes, offset: int, size: int) -> tuple[bytes, int]:
    chunk = data[offset : offset + size]
    end = offset + size + struct.calcsize(_CHECKSUM)
    if data[offset + size : end] != masked_checksum(chunk):
        raise CorruptRecordError(
            f"The {size} bytes at offset {offset} don't match their checksum."
        )
    return chunk, end


def write_records(
    docs: DataFrame, path: str, vocabulary: Vocabulary, file_bytes: int = 2**22
) -> DataFrame:
    """Tokenize each ``text`` into a new store at ``path``, sorted by ``doc_id``; return the index.

    Each file holds one range of document ids and rolls over once it reaches ``file_bytes``;
    documents are never split. Null text is encoded as just the end-of-document id. Duplicate rows
    each get a record, and rows with the same id are ordered by text. Rows with a null id are
    dropped, other columns are ignored, and empty input produces an empty store. An existing store
    is never overwritten. The index is built last, from the written files, so its presence marks
    the store as complete.
    """
    width = 2 if vocabulary.greatest_id() < 2**16 else 4
    encode = vocabulary.for_tasks(docs.sparkSession)

    def serialize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = bytearray()
        for doc_id, ids in encode(batches):
            content += serialize_record(doc_id, ids, width)
            if len(content) >= file_bytes:
                yield pa.record_batch({"content": [bytes(content)]})
                content.clear()
        if content:
            yield pa.record_batch({"content": [bytes(content)]})

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    contents = sorted_docs.mapInArrow(serialize_files, "content binary").select(
        col("content").cast("string")
    )
    # The text writer emits each value's raw bytes, followed by the line separator.
    writer = contents.write.option("maxRecordsPerFile", 1)
    writer.text(f"{path}/records", compression="none", lineSep=_FILE_FOOTER.decode())
    _write_index(docs.sparkSession, path)
    return read_index(docs.sparkSession, path)


def _write_index(spark: SparkSession, path: str) -> None:
    """Write the index. ``start`` sums the tokens in earlier files and earlier in the same file."""
    scratch = create_scratch_folder(spark)
    entries = stage(read_records(spark, path, with_ids=False).drop("ids"), scratch)
    n_tokens = col("n_tokens")
    file_stats = entries.groupBy("file").agg(
        F.min("doc_id").alias("first"), F.sum(n_tokens).alias("n_tokens")
    )
    file_order = Window.orderBy("first", F.length("file"), "file")
    base_offsets = file_stats.select(
        "file", (F.sum(n_tokens).over(file_order) - n_tokens).alias("base")
    )
    local_offset = (
        F.sum(n_tokens).over(Window.partitionBy("file").orderBy("offset")) - n_tokens
    )
    index = entries.join(base_offsets, "file").withColumn(
        "start", col("base") + local_offset
    )
    index.drop("base").write.parquet(f"{path}/index")
    scratch.discard()


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: ``doc_id``, ``file``, ``offset``, ``n_bytes``, ``n_tokens`` and ``start``.

    ``start`` is the total number of tokens in all preceding records.
    """
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Scan and verify all files. The schema matches the index, with ``ids`` instead of ``start``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                yield _to_record_batch(
                    _parse_record_file(name, content.as_py()), with_ids
                )

    files = (
        spark.read.format("binaryFile")
        .load(f"{path}/records")
        .filter(col("length") > 0)
    )
    file_contents = files.select(
        substring_index("path", "/", -1).alias("file"), "content"
    )
    return file_contents.mapInArrow(parse_files, _RECORDS_SCHEMA)


def _parse_record_file(name: str, content: bytes) -> Iterator[tuple]:
    offset = 0
    while len(content) - offset > len(_FILE_FOOTER):
        doc_id, ids, end = deserialize_record(content, offset)
        yield doc_id, name, offset, end - offset, ids
        offset = end
    if content[offset:] != _FILE_FOOTER:
        raise CorruptRecordError(f"{name} is cut short.")


def read_shuffled(spark: SparkSession, path: str, seed: int = 0) -> DataFrame:
    """Read all records in a pseudorandom order set by ``seed``. Only the index is shuffled."""
    return fetch_records(
        read_index(spark, path).orderBy(xxhash64("start", lit(seed))), path
    )


def fetch_records(entries: DataFrame, path: str) -> DataFrame:
    """Fetch the records for the given index entries by offset, preserving their order.

    Tasks open the files directly, so the store must be on a filesystem that PyArrow can access.
    """
    uri = quote(Folder(entries.sparkSession, f"{path}/records").path, safe="/:@")

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = FileSystem.from_uri(uri)

        def read_record(file: str, offset: int, n_bytes: int) -> tuple:
            with filesystem.open_input_file(f"{folder}/{file}") as reader:
                doc_id, ids, _ = deserialize_record(reader.read_at(n_bytes, offset))
            return doc_id, file, offset, n_bytes, ids

        for batch in batches:
            bounds = run_bounds(
                lengths_to_offsets(batch["n_bytes"].to_numpy())[:-1] // _FETCH_BYTES
            )
            for start, end in zip(bounds, bounds[1:]):
                yield _to_record_batch(
                    read_record(**entry) for entry in batch[start:end].to_pylist()
                )

    return entries.select("file", "offset", "n_bytes").mapInArrow(
        fetch_batches, _RECORDS_SCHEMA
    )


def _to_record_batch(records: Iterable[tuple], with_ids: bool = True) -> pa.RecordBatch:
    *metadata_cols, ids = map(list, zip(*records))
    ids_uint32 = pa.array(
        [x.astype("<u4").tobytes() if with_ids else None for x in ids], pa.binary()
    )
    names = ["doc_id", "file", "offset", "n_bytes", "n_tokens", "ids"]
    return pa.record_batch(
        [*metadata_cols, [len(x) for x in ids], ids_uint32], names=names
    )
