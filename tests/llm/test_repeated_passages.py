"""Test repeated passage removal and suffix sorting against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm import queries
from ringledger.llm.frames import read_table
from ringledger.llm.repeated_passages import remove_repeated_passages
from ringledger.llm.suffix_sort import PolynomialHash, SuffixArray
from tests.compare import to_dicts, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_passage_removal(docs: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, byte count, removed spans, retained bytes) for each document."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", is_removed)]
        retained = bytes(byte for byte, removed in zip(data, is_removed) if not removed)
        results.append((doc_id, len(data), spans, retained))
    return results


def run_passage_removal(docs, **options) -> list[tuple]:
    return [
        (
            x["doc_id"],
            x["n_bytes"],
            [tuple(span.values()) for span in x["removed"]],
            x["kept"],
        )
        for x in to_dicts(remove_repeated_passages(docs, **options).orderBy("doc_id"))
    ]


@pytest.mark.parametrize(
    ("length", "bucket_size"), [(100, 2048), (100, 3), (9, 5), (1, 50)]
)
def test_removed_bytes_match_brute_force(spark, length, bucket_size):
    rng = random.Random(length)
    passage = generate_text(0, 60)
    long_text = generate_text(1, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 500,
        "é😀" * 90,
        long_text,
        replace_random_words(long_text, 0, 200),
    ]
    texts += [
        generate_text(i, 9) + passage[i : i + 90 + i % 30] + generate_text(-i, 9)
        for i in range(2, 90)
    ]
    texts += [passage] * 40 + [
        passage[:99],
        passage[:100],
        passage[:60],
        passage[60:120],
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(30)]
    input_rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    actual = run_passage_removal(
        make_documents_df(spark, input_rows), min_length=length, bucket_size=bucket_size
    )
    assert actual == brute_force_passage_removal(input_rows, length)


def test_duplicate_rows_with_same_id_count_as_one_occurrence(spark):
    text = generate_text(5, 40)
    docs = make_documents_df(spark, [(1, text), (1, text), (2, text), (None, text)])
    unchanged = (1, len(text), [], text.encode())
    fully_removed = (2, len(text), [(0, len(text))], b"")
    assert run_passage_removal(docs) == [unchanged, unchanged, fully_removed]


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, "abcé"), (2, "abcè!")]), min_length=4
    )
    assert rows(result_df, "doc_id", "text") == [(1, "abcé"), (2, "�!")]


def test_empty_input_returns_no_rows(spark):
    assert run_passage_removal(make_documents_df(spark, [])) == []


def test_query_hashes_retained_bytes(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = rows(read_table(spark, input_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_passage_removal(texts, 100)
    ]
    assert rows(queries.repeated_passages(spark, input_dir)) == expected


# With base 1 the hash is the sum of the bytes, which forces frequent collisions.
@pytest.mark.parametrize("hashing", [PolynomialHash(), PolynomialHash(base=1)])
@settings(deadline=None)
@given(
    st.text("abc\0", min_size=1, max_size=90), st.integers(1, 40), st.integers(1, 90)
)
def test_suffixes_are_sorted_regardless_of_hash_collisions(
    hashing, text, depth, group_size
):
    data, starts = text.encode(), np.arange(len(text))
    lengths = np.minimum(depth, len(data) - starts)
    groups = starts // group_size
    suffix_array = SuffixArray(
        hashing.over(np.frombuffer(data, np.uint8)), starts, lengths, groups
    )
    actual = [(groups[i], data[i : i + depth]) for i in suffix_array.order]
    assert actual == sorted((groups[i], data[i : i + depth]) for i in starts)
    lcp_lengths = [
        len(os.path.commonprefix([suffix, next_suffix])) if group == next_group else -1
        for (group, suffix), (next_group, next_suffix) in zip(actual, actual[1:])
    ]
    assert suffix_array.shared.tolist() == [-1, *lcp_lengths]
