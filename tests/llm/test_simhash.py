"""Test SimHash fingerprints and block-table search against brute-force Python references."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from ringledger.llm import simhash
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    reference_connected_components,
)
from tests.plans import assert_distributed

ALL_BITS = 2**64 - 1


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(2, 60_000),
        "tie two",
        "Tie, TWO!",
    ]
    counts = [
        Counter(re.findall(r"[中文]|[^\W_中文]+", (text or "").lower()))
        for text in texts
    ]
    terms_df = spark.createDataFrame(
        [(term,) for term in set().union(*counts)], "term string"
    )
    hashes = dict(rows(terms_df.select("term", xxhash64("term"))))

    def compute_simhash(term_counts: Counter) -> int:
        weights = {
            hashes[x]: int(min(len(x), 12) * (1 + math.log(n)))
            for x, n in term_counts.items()
        }
        bit_sums = [
            sum(w if x >> bit & 1 else -w for x, w in weights.items())
            for bit in range(64)
        ]
        return sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)

    result_df = simhash.compute_fingerprints(
        make_documents_df(spark, [*enumerate(texts), (8, texts[8]), (None, "one")])
    )
    assert_distributed(result_df)
    expected = [
        (None, compute_simhash(Counter(["one"]))),
        *enumerate(map(compute_simhash, counts)),
    ]
    assert [(doc_id, bits & ALL_BITS) for doc_id, bits in rows(result_df)] == expected


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(3, 2000)
    versions = [
        text,
        replace_random_words(text, 0, 5),
        replace_random_words(text, 0, 400),
        generate_text(4, 2000),
    ]
    fingerprints_df = simhash.compute_fingerprints(
        make_documents_df(spark, enumerate(versions))
    )
    original = fingerprints_df.filter("doc_id = 0").select("fingerprint").scalar()
    result_df = fingerprints_df.select(
        "doc_id", simhash.hamming_similarity(col("fingerprint"), original)
    )
    identical, light_edit, heavy_edit, unrelated = (
        similarity for _, similarity in rows(result_df)
    )
    assert identical == 1 >= light_edit > 0.93 > heavy_edit > unrelated


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, None), (5, 7)])
def test_block_tables_find_all_pairs_within_hamming_radius(spark, radius, n_blocks):
    rng = random.Random(radius)
    centres = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(400)
    )
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    edges = [
        (a, b)
        for a, left in enumerate(fingerprints)
        for b, right in enumerate(fingerprints)
        if a != b and (left ^ right).bit_count() <= radius
    ]
    signed_rows = [
        (i, bits - (bits >> 63 << 64)) for i, bits in enumerate(fingerprints)
    ]
    input_df = spark.createDataFrame(
        [*signed_rows, (None, 1), (999, None)], "doc_id long, fingerprint long"
    )
    result_df = simhash.group_near_duplicates(
        input_df, radius, n_blocks=n_blocks, slice_size=4
    )
    neighbour_counts = Counter(a for a, _ in edges)
    components = reference_connected_components(range(400), edges)
    expected = [(i, neighbour_counts[i], components[i]) for i in range(400)]
    assert rows(result_df, "doc_id", "n_near", "component_id") == expected


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.group_near_duplicates(
            simhash.compute_fingerprints(make_documents_df(spark, []))
        ).count()
        == 0
    )
