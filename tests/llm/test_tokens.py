"""Test token ids from encoding, record files and sequence packing against the tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from ringledger.llm import packing, queries, records, tokenization
from ringledger.llm.frames import read_table
from ringledger.llm.tokenization import Encoder, Vocabulary
from tests.compare import to_dicts, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

VOCABULARY = Vocabulary.load(queries.TOKENIZER, end_id=2)
INPUT_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((i, generate_text(i, i * 7 % 90)) for i in range(10, 300)),
    *[(-5, "twice over")] * 2,
    (2**62, generate_text(0, 30_000)),
]


def encode_texts(texts, vocabulary: Vocabulary = VOCABULARY) -> list[list[int]]:
    encodings = vocabulary.tokenizer().encode_batch(
        [x or "" for x in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(
    monkeypatch, name, special_as_text
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 300)
    rng = random.Random(0)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0 　",
        "  ",
        *"aZéя×1.!'😀中",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    vocabulary = Vocabulary.load(name, end_id=0, special_as_text=special_as_text)
    actual = [
        ids.tolist() for _, ids in Encoder(vocabulary).encode(table.to_batches(700))
    ]
    assert actual == encode_texts(texts, vocabulary)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("store")
    docs = make_documents_df(spark, [*INPUT_DOCS, (None, "no id")])
    records.write_records(docs, str(path), VOCABULARY, file_bytes=4000)
    return path


def test_records_round_trip_in_order(spark, store):
    doc_ids, texts = zip(*sorted(INPUT_DOCS, key=lambda row: row[0]))
    expected = encode_texts(texts)
    actual = rows(
        records.read_records(spark, str(store)), "file", "offset", "doc_id", "ids"
    )
    assert [(doc_id, unpack_token_ids(ids)) for _, _, doc_id, ids in actual] == list(
        zip(doc_ids, expected)
    )
    assert len({file for file, *_ in actual}) > 10
    starts = accumulate(map(len, expected), initial=0)
    index = rows(records.read_index(spark, str(store)), "doc_id", "start")
    assert index == list(zip(doc_ids, starts))


def test_shuffled_read_is_complete_and_deterministic_per_seed(spark, store):
    first, same_seed, other_seed = (
        to_dicts(records.read_shuffled(spark, str(store), seed)) for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert rows(pa.Table.from_pylist(first)) == rows(
        records.read_records(spark, str(store))
    )


def test_writing_to_existing_store_raises(spark, store):
    with pytest.raises(Exception, match="already exists"):
        records.write_records(
            make_documents_df(spark, [(1, "new")]), str(store), VOCABULARY
        )


def test_detects_corrupted_or_truncated_records():
    record = records.serialize_record(7, np.array([1, 70_000]), width=4)
    assert records.deserialize_record(record)[1].tolist() == [1, 70_000]
    # Deliberately corrupt the record at each byte offset by truncating it or flipping a bit.
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(records.CorruptRecordError):
                records.deserialize_record(corrupted)


def test_empty_input_produces_empty_store_and_no_sequences(spark, tmp_path):
    assert (
        records.write_records(
            make_documents_df(spark, []), str(tmp_path), VOCABULARY
        ).count()
        == 0
    )
    assert records.read_records(spark, str(tmp_path)).count() == 0
    assert packing.pack_sequences(make_documents_df(spark, []), VOCABULARY).count() == 0


def test_record_query_returns_offsets_lengths_and_checksums(spark, sample):
    doc_ids, texts = zip(
        *rows(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    ids = encode_texts(texts)
    checksums = (zlib.crc32(np.array(x, "<u4")) for x in ids)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert rows(queries.token_records(spark, sample)) == list(expected)


@pytest.mark.parametrize(("n_open", "max_padding"), [(1, 0), (8, 3), (8, 128)])
def test_packs_each_token_once_with_bounded_padding(spark, n_open, max_padding):
    docs = make_documents_df(spark, [*INPUT_DOCS, (None, "no id")], n_partitions=5)
    packed_df = packing.pack_sequences(
        docs, VOCABULARY, 128, n_open, max_padding, pad_id=9
    )
    sequences = to_dicts(packed_df)
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    for row in sequences:
        boundaries = list(
            accumulate((segment["length"] for segment in row["pieces"]), initial=0)
        )
        assert [segment["offset"] for segment in row["pieces"]] + [
            row["n_tokens"]
        ] == boundaries
        n_pad_tokens = 0 if row["n_tokens"].bit_count() == 1 else 128 - row["n_tokens"]
        assert unpack_token_ids(row["ids"])[row["n_tokens"] :] == [9] * n_pad_tokens
    assert sum(128 - row["n_tokens"] > max_padding for row in sequences) <= 1
    assert sum(row["n_tokens"] for row in sequences) > 0.95 * 128 * len(sequences)

    segments = to_dicts(packing.explode_segments(packed_df))
    actual = Counter(
        (x["doc_id"], x["doc_tokens"], *pair)
        for x in segments
        for pair in enumerate(unpack_token_ids(x["ids"]), x["start"])
    )
    encoded_docs = zip(
        (doc_id for doc_id, _ in INPUT_DOCS),
        encode_texts(text for _, text in INPUT_DOCS),
    )
    assert actual == Counter(
        (doc_id, len(ids), *x) for doc_id, ids in encoded_docs for x in enumerate(ids)
    )
    assert max_padding < 128 or all(segment["start"] % 128 == 0 for segment in segments)


def test_packing_uses_best_fit_and_flushes_fullest_sequence(spark):
    lengths = [6, 7, 2, 5, 4, 5]
    input_rows = [(i, " a" * (n - 1)) for i, n in enumerate(lengths)]
    docs = make_documents_df(spark, input_rows, n_partitions=1).sortWithinPartitions(
        "doc_id"
    )
    packed_df = packing.pack_sequences(
        docs, VOCABULARY, length=10, n_open=2, max_padding=10
    )
    sequences = defaultdict(list)
    for sequence_id, _, n in rows(
        packing.explode_segments(packed_df), "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append(n)
    assert list(sequences.values()) == [[7, 2], [6, 4], [5, 5]]
