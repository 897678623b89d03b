"""Tests for exact top-k search against a brute-force reference."""

import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import read_table_rows, table
from tests.support import assert_same_rows
from tradesift.llm.jobs import BEST_INNER_PRODUCTS_SQL, best_inner_products
from tradesift.llm.search import quantize, top_k_search

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k_search(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_job_matches_brute_force_search(spark, medium_data):
    rows = read_table_rows(medium_data, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    expected = reference_top_k_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = best_inner_products(spark, medium_data).collect()
    assert_same_rows(actual, expected)
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert_same_rows(actual, connection.execute(BEST_INNER_PRODUCTS_SQL).fetchall())


@pytest.mark.parametrize("n_slices, block_queries", [(1, 100), (3, 25), (7, 100)])
def test_handles_ties_duplicates_and_negative_scores(spark, n_slices, block_queries):
    rng = random.Random(n_slices)
    vectors = {
        vec_id: [rng.randint(1, 3) for _ in range(5)] for vec_id in range(-20, 200)
    }
    vectors |= dict.fromkeys(range(200, 300), [3, 3, 3, 3, 2])
    vectors |= {0: [0] * 5, 7: [-1, -2, -1, -3, -1], 14: [2, -2], 21: [], 28: [1] * 9}
    df = table(spark, vectors.items(), VECTOR_SCHEMA)
    result_df = top_k_search(
        df.filter("vec_id % 7 = 0"), df, 4, n_slices, block_queries
    )
    assert_same_rows(
        result_df.collect(), reference_top_k_search(vectors, range(-14, 300, 7), 4)
    )


@pytest.mark.parametrize(
    "scale", [1, 2**10, 2**22], ids=["floats", "doubles", "integers"]
)
def test_ranks_near_duplicates_across_many_tiles(spark, scale):
    rng = np.random.default_rng(scale)
    vectors = rng.integers(-100, 100, (3000, 8))
    vectors[::3] = vectors[0] + vectors[::3] // 30
    vectors = vectors * scale + rng.integers(0, 2, vectors.shape)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    expected = [
        (query_id, rank, vec_id, int(scores[query_id, vec_id]))
        for query_id, top_ids in enumerate(
            np.argsort(-scores, kind="stable")[:, :5].tolist()
        )
        for rank, vec_id in enumerate(top_ids, 1)
    ]
    df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert sorted(map(tuple, top_k_search(df, df).collect())) == expected


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    vectors = {1: [2**30 + 1, 3], 2: [2**30 + 1, 1], 3: [2**30 + 1, 2]}
    invalid_rows = [(4, None), (5, [1, None]), (6, [2**40, 0]), (None, [9, 9])]
    df = table(spark, [*vectors.items(), (2, vectors[2]), *invalid_rows], VECTOR_SCHEMA)
    assert_same_rows(
        top_k_search(df, df).collect(), reference_top_k_search(vectors, vectors, 5)
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [3e38]]
    df = table(spark, enumerate(vectors), "vec_id bigint, embedding array<float>")
    actual = sorted(df.select("vec_id", quantize(F.col("embedding"))).collect())
    assert [row[1] for row in actual] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
        [2**63 - 1],
    ]


def test_empty_queries_or_corpus_return_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        top_k_search(empty_df, single_row_df).collect()
        == top_k_search(single_row_df, empty_df).collect()
        == []
    )
