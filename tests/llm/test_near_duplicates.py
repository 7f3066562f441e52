"""Test near-duplicate groups against a brute-force reference, and HyperMinHash accuracy."""

import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from ringledger.llm import hyperminhash, queries, statements
from ringledger.llm import near_duplicates as search
from ringledger.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tests.compare import assert_results_equal, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    reference_connected_components,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, 1 if words else 0))
    return {tuple(words[i : i + size]) for i in starts}


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingle_sets = [shingles(text, 4) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and (n := len(left & right)) * 100 >= 80 * (len(left) + len(right) - n)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(x), components[i], components[i] == i)
        for i, x in enumerate(shingle_sets)
    ]


def test_groups_match_brute_force_with_small_cells(spark):
    long_text = generate_text(2, 50_000)
    chain = [
        base := generate_text(3, 200),
        *(base := replace_random_words(base, seed, 3) for seed in range(25)),
    ]
    cluster = [
        replace_random_words(generate_text(1, 150), seed, 1 + seed % 5)
        for seed in range(120)
    ]
    borderline = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "É x",
        "é x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain[::-1],
        *cluster,
        *borderline,
        *["same text"] * 30,
        "",
        long_text,
    ]
    texts += [
        replace_random_words(long_text, 0, 300),
        *(generate_text(seed, 40) for seed in range(10, 40)),
    ]
    result_df = near_duplicates(
        make_documents_df(spark, enumerate(texts)), shingle_size=4, cell_size=6
    )
    assert rows(result_df) == brute_force_near_duplicates(texts)


def make_boilerplate_text(word_prefix: str, n_unique: int) -> str:
    """Build a text with 100 boilerplate shingles followed by ``n_unique`` unique ones."""
    return " ".join(
        [
            *(f"menu{i}" for i in range(103)),
            *(f"{word_prefix}-{i}" for i in range(n_unique)),
        ]
    )


def test_only_candidate_documents_are_compared_across_cells(spark, monkeypatch):
    dissimilar = [make_boilerplate_text(f"lone{i}", 28 + i % 5) for i in range(150)]
    # Each pair shares 120 of 150 shingles, which is exactly the Jaccard threshold.
    prefixes = [make_boilerplate_text(f"pair{i}", 20) for i in range(12)]
    pairs = [
        f"{prefix} {generate_text(i, 15)}"
        for i, prefix in enumerate(prefixes * 2, 1000)
    ]
    texts = [*pairs, *dissimilar]
    cross_cell_ids = set()
    original_visits = search._visits

    def spy_visits(*args):
        visits_df = original_visits(*args)
        cross_cell_ids.update(doc_id for (doc_id,) in rows(visits_df.select("doc_id")))
        return visits_df

    monkeypatch.setattr(search, "_visits", spy_visits)
    result_df = near_duplicates(
        make_documents_df(spark, enumerate(texts)), shingle_size=4, cell_size=8
    )
    assert rows(result_df) == brute_force_near_duplicates(texts)
    assert result_df.filter("NOT kept").count() == len(prefixes)
    assert cross_cell_ids and cross_cell_ids <= set(range(len(pairs)))


def test_documents_with_little_unique_content_match_on_boilerplate(spark):
    texts = [make_boilerplate_text(f"own{i}", 11 + i % 9) for i in range(90)]
    result_df = near_duplicates(
        make_documents_df(spark, enumerate(texts)), shingle_size=4, cell_size=5
    )
    assert rows(result_df) == brute_force_near_duplicates(texts)


def test_heavily_duplicated_row_is_compared_once(spark):
    text = generate_text(6, 100)
    docs = make_documents_df(
        spark, [*[(2, text)] * 5000, (1, replace_random_words(text, 0, 1))]
    )
    assert rows(near_duplicates(docs), "doc_id", "component_id") == [
        (1, 1),
        *[(2, 1)] * 5000,
    ]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(5, 300)
    input_rows = [
        (-4, text),
        (-4, text),
        (2**62, replace_random_words(text, 0, 2)),
        (7, None),
        (8, None),
        (None, "x"),
    ]
    docs = make_documents_df(spark, input_rows)
    assert rows(drop_near_duplicates(docs)) == rows(
        docs.filter("doc_id IN (-4, 7, 8)").distinct()
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(statements.NEAR_DUPLICATE_DOCUMENTS).to_arrow_table()
    assert_results_equal(queries.near_duplicate_documents(spark, sample), expected)


def make_overlapping_sketches(
    size: int, n_shared: int, n_pairs: int
) -> list[np.ndarray]:
    rng = np.random.default_rng(size)
    hash_pools = rng.integers(0, 2**64, (n_pairs, 2 * size - n_shared), dtype=np.uint64)
    return [
        hyperminhash.build_sketches([np.sort(x[:size]), np.sort(x[-size:])])
        for x in hash_pools
    ]


@pytest.mark.parametrize(("size", "n_shared"), [(9, 8), (900, 800), (3000, 1000)])
def test_estimates_and_register_match_rates_approximate_jaccard(size, n_shared):
    pairs = make_overlapping_sketches(size, n_shared, 100)
    similarity = n_shared / (2 * size - n_shared)
    estimates = [
        hyperminhash.estimate_jaccard(x[0], size, x[1:], np.array([size]))[0]
        for x in pairs
    ]
    match_rates = [
        np.equal(*hyperminhash.compute_band_keys(pair, 1)).mean() for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.012)
    assert np.mean(match_rates) == pytest.approx(similarity, abs=0.012)


def test_disjoint_sets_collide_at_expected_rate():
    n_collisions = sum(
        (left == right).sum()
        for left, right in make_overlapping_sketches(3000, 0, 2500)
    )
    expected = 2500 * hyperminhash.expected_collisions(3000, np.array([3000]))[0]
    assert expected > 50 and n_collisions == pytest.approx(
        expected, abs=3 * expected**0.5
    )
