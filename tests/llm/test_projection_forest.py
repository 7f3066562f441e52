"""Test embedding neighbour counts and groups against the full cosine similarity matrix."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ringledger.llm import projection_forest, queries, statements
from ringledger.llm.projection_forest import ForestConfig, find_near_duplicate_vectors
from tests.compare import assert_results_equal, rows
from tests.llm.corpora import reference_connected_components


def make_embeddings_df(spark, vectors):
    df = spark.createDataFrame(list(vectors), "vec_id long, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["point", "copies", "leaf", "n_links"], lit("extra"))
    )


def brute_force_near_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (i, n - 1, components[i], components[i] == i)
        for i, n in enumerate(adjacency.sum(axis=1))
    ]


def test_duplicates_and_clusters_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((3, 24))
    clusters = [
        x + noise * rng.standard_normal((150, 24))
        for x, noise in zip(centres, (0, 0.1, 0.2))
    ]
    vectors = rng.permutation(np.vstack([*clusters, rng.standard_normal((300, 24))]))
    input_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        input_df, ForestConfig(recall=0.999999, leaf_size=12)
    )
    assert rows(result_df) == brute_force_near_duplicates(vectors)


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    planes = np.linalg.qr(rng.standard_normal((1000, 48, 2)))[0]
    cosines = np.tile([0.9501, 0.9499], 500)[:, None]
    neighbours = planes[:, :, 0] * cosines + planes[:, :, 1] * np.sqrt(1 - cosines**2)
    input_df = make_embeddings_df(
        spark, enumerate(np.vstack([planes[:, :, 0], 7 * neighbours]).tolist())
    )
    actual = rows(
        find_near_duplicate_vectors(input_df, ForestConfig(recall=0.99, leaf_size=32)),
        "vec_id",
        "n_links",
    )
    assert np.mean([n for _, n in actual[::2]]) >= 0.99
    assert not any(n for _, n in actual[1::2])


def get_candidate_points(vectors: np.ndarray) -> list[int]:
    codes = projection_forest._quantise_embeddings(pa.array(list(vectors)))
    leaf = pa.table(
        {"point": range(len(codes)), "leaf": [0] * len(codes), "code": codes}
    )
    return projection_forest._filter_leaf_candidates(ForestConfig(), leaf)[
        "point"
    ].to_pylist()


@pytest.mark.parametrize("width", [2, 3, 64, 1536])
@pytest.mark.parametrize("first_axis", [1, 1000], ids=["even", "lopsided"])
def test_quantisation_preserves_pairs_at_threshold(width, first_axis):
    matrices = np.random.default_rng(width).standard_normal((200, width, 2))
    matrices[:, 0] *= first_axis
    for vector, orthogonal in np.linalg.qr(matrices)[0].transpose(0, 2, 1):
        pair = np.array([vector, 0.95 * vector + math.sqrt(1 - 0.95**2) * orthogonal])
        assert get_candidate_points(pair) == [0, 1]


def test_candidate_filter_drops_vectors_without_neighbours():
    vectors = np.random.default_rng(2).standard_normal((200, 64))
    vectors[150] = 3 * vectors[7]
    assert get_candidate_points(vectors) == [7, 150]


def test_zero_and_invalid_vectors_have_no_neighbours(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    input_df = make_embeddings_df(
        spark, [*enumerate(invalid), *valid, (23, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    )
    matched = [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid]
    singletons = [(i, 0, i, True) for i in [*range(len(invalid)), 23]]
    assert rows(find_near_duplicate_vectors(input_df)) == sorted(matched + singletons)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(statements.NEAR_DUPLICATE_EMBEDDINGS).to_arrow_table()
    assert_results_equal(queries.near_duplicate_embeddings(spark, sample), expected)
