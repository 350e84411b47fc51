"""Tests for exact top-k search, compared against brute-force scoring of all pairs."""

import math

import duckdb
import numpy as np
import pytest

from hangarcast.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from hangarcast.llm.top_k import segment_statistics, top_k
from hangarcast.runtime import create_local_df
from tests.compare import assert_rows
from tests.llm.builders import with_conflicting_columns


def table(spark, rows, element_type: str = "double"):
    return create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def squared_distances(vectors: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - vectors[None]) ** 2).sum(axis=2)


@pytest.mark.parametrize("width", [1, 7, 64, 100])
def test_finer_resolutions_give_tighter_lower_bounds(width):
    vectors = np.random.default_rng(width).normal(size=(40, width))
    bounds = [
        squared_distances(level) for level in [*segment_statistics(vectors), vectors]
    ]
    assert all(
        (coarse <= fine + 1e-9).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    assert bounds[0].sum() > 0


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("kind", ["int", "double"])
def test_matches_brute_force_with_multiple_blocks_and_ties(spark, metric, kind):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (600, 19)) * rng.integers(1, 4, (600, 1))
    vectors[::3] = vectors[0]
    vectors = vectors / 4 if kind == "double" else vectors
    scores, sign = (
        (vectors @ vectors.T, -1)
        if metric == "inner_product"
        else (squared_distances(vectors), 1)
    )
    expected = []
    for query_id in range(0, 600, 7):
        ranked = sorted(
            (sign * score, vec_id)
            for vec_id, score in enumerate(scores[query_id].tolist())
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, sign * score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    df = table(spark, enumerate(vectors.tolist()), kind)
    assert_rows(
        top_k(df.filter("vec_id % 7 = 0"), df, 5, metric, block_values=4000), expected
    )


def test_handles_edge_case_vectors_duplicates_and_extra_columns(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf, 1.0]),
    ]
    df = table(
        spark,
        [
            (1, [1.0, 2.0]),
            (1, [1.0, 2.0]),
            (2, [3.0]),
            (3, []),
            (4, [0.0, -1.0, 5.0]),
            *invalid_rows,
        ],
    )
    df = with_conflicting_columns(df, "score rank query_id query_block")
    queries_df = df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    assert_rows(
        top_k(queries_df, df, 20), [(1, 1, 2, 3.0), (1, 2, 3, 0.0), (1, 3, 4, -2.0)]
    )
    assert_rows(top_k(queries_df, df, 1, exclude_own_id=False), [(1, 1, 1, 5.0)])


@pytest.mark.parametrize("exclude_own_id", [True, False])
def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark, exclude_own_id):
    df = table(spark, [(vec_id, [2, 1]) for vec_id in range(3000)], "int")
    expected = []
    for query_id in (0, 2, 3, 2999):
        candidate_ids = [
            vec_id for vec_id in range(4) if vec_id != query_id or not exclude_own_id
        ]
        expected += [
            (query_id, rank, vec_id, 5)
            for rank, vec_id in enumerate(candidate_ids[:3], 1)
        ]
    assert_rows(
        top_k(
            df.filter("vec_id IN (0, 2, 3, 2999)"), df, 3, exclude_own_id=exclude_own_id
        ),
        expected,
    )


def test_pruning_tiles_by_coarsest_bound_preserves_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (3000, 40)) + 50 * (
        np.arange(3000)[:, None] // 500 % 5
    )
    expected = []
    for query_id in range(3):
        distances = ((vectors - vectors[query_id]) ** 2).sum(axis=1).tolist()
        ranked = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:8], 1)
        ]
    df = table(spark, enumerate(vectors.tolist()), "int")
    assert_rows(top_k(df.filter("vec_id < 3"), df, 8, "euclidean"), expected)


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert [
        top_k(*inputs, 3).count()
        for inputs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (empty_df, empty_df),
            (single_df, single_df),
        ]
    ] == [0] * 4


@pytest.mark.parametrize("size", [2896, 2897, 4097])
def test_scores_are_exact_around_float32_precision_limit(spark, size):
    df = table(spark, [(1, [size, 1]), (2, [size, 0]), (3, [size, 1])], "int")
    assert_rows(
        top_k(df.filter("vec_id = 1"), df, 2),
        [(1, 1, 3, size**2 + 1), (1, 2, 2, size**2)],
    )


def test_large_integer_scores_are_exact_or_raise_overflow_error(spark):
    df = table(spark, [(1, [2**30, 1]), (2, [2**30, 0]), (3, [2**30, 1])], "long")
    assert_rows(top_k(df.filter("vec_id = 1"), df, 1), [(1, 1, 3, 2**60 + 1)])
    with pytest.raises(OverflowError):
        top_k(df, table(spark, [(1, [2**40])], "long"), 1)


def test_nearest_vectors_matches_reference_sql_on_sample_and_invalid_embeddings(
    spark, corpus, tmp_path
):
    invalid_df = table(
        spark,
        [
            (1000, None),
            (1020, [math.nan] * 64),
            (1040, [math.inf] * 64),
            (1060, [None] * 64),
        ],
        "float",
    )
    corpus.table("embeddings").select("vec_id", "embedding").union(
        invalid_df
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/embeddings.parquet/*.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS_SQL).fetchall()
    result = nearest_vectors(spark, str(tmp_path))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result, expected)
