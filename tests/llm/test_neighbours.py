"""Test near-duplicate embedding detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.support import reference_connected_components, table
from tests.support import assert_same_rows
from tradesift.llm.jobs import embedding_duplicates
from tradesift.llm.neighbours import NNDescentConfig, find_near_duplicate_vectors
from tradesift.operators.lookup import BROADCAST_SETTING
from tradesift.session import session_settings

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_groups(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_link = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(is_link, False)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(is_link)).tolist()
    )
    return [
        (i, int(is_link[i].sum()), root, i == root) for i, root in components.items()
    ]


def create_embeddings_df(spark, vectors, labels):
    return table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )


def test_pairs_chains_duplicates_and_dense_cluster_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((600, 32))
    angles = np.arange(25)[:, None] * 0.12
    parts = [
        base,
        base[:100] + 0.15 * rng.standard_normal((100, 32)),
        base[100] + 0.08 * rng.standard_normal((30, 32)),
        base[101] + 0.12 * rng.standard_normal((700, 32)),
        np.tile(base[101:103], (150, 1)),
        np.cos(angles) * base[103] + np.sin(angles) * base[104],
    ]
    vectors = np.concatenate(parts)
    labels = (np.arange(len(vectors)) % 11 == 0).astype(int)
    result = find_near_duplicate_vectors(create_embeddings_df(spark, vectors, labels))
    assert_same_rows(result.groups.collect(), reference_groups(vectors, labels))
    assert result.recall > 0.999
    assert result.links.filter("cosine < 0.98").isEmpty()


def test_hub_vector_matches_brute_force_with_small_blocks_and_no_broadcast(spark):
    offsets = np.random.default_rng(3).standard_normal((600, 128))
    offsets[:, 0] = 0
    hub = np.eye(1, 128)
    neighbours = hub + 0.2 * offsets / np.linalg.norm(offsets, axis=1, keepdims=True)
    vectors = np.concatenate([neighbours, hub])
    labels = np.zeros(601, int)
    expected = reference_groups(vectors, labels)
    assert [row[1] for row in expected] == [1] * 600 + [600]
    with session_settings(spark, {BROADCAST_SETTING: "0"}):
        df = create_embeddings_df(spark, vectors, labels)
        result = find_near_duplicate_vectors(
            df, descent=NNDescentConfig(block_values=2**19)
        )
        assert_same_rows(result.groups.collect(), expected)


def test_clusters_connected_by_single_link_form_one_component(spark):
    angles = np.repeat([0.0, 0.4], 1000)
    angles[[500, 1500]] = 0.11, 0.29
    noise = 0.002 * np.random.default_rng(4).standard_normal((2000, 30))
    vectors = np.column_stack([np.cos(angles), np.sin(angles), noise])
    labels = np.zeros(2000, int)
    expected = reference_groups(vectors, labels)
    assert [row[0] for row in expected if row[1] != 999] == [500, 1500]
    result = find_near_duplicate_vectors(create_embeddings_df(spark, vectors, labels))
    groups = result.groups.collect()
    assert [row.vec_id for row in groups if row.kept] == [0]
    assert_same_rows(groups, expected)
    inter_cluster_df = result.links.filter("(node < 1000) != (other < 1000)").select(
        "node", "other"
    )
    assert_same_rows(inter_cluster_df.collect(), [(500, 1500), (1500, 500)])


def test_audit_detects_missed_links_and_nn_descent_recovers_them(spark):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.standard_normal((400, 12)), (2, 1))
    vectors += 0.08 * rng.standard_normal(vectors.shape)
    labels = np.zeros(len(vectors), int)
    n_true = sum(row[1] for row in reference_groups(vectors, labels))

    def compute_recalls(max_rounds):
        config = NNDescentConfig(n_trees=1, leaf_rows=6, max_rounds=max_rounds)
        result = find_near_duplicate_vectors(
            create_embeddings_df(spark, vectors, labels), descent=config
        )
        return (
            result.recall,
            sum(row.n_links for row in result.groups.collect()) / n_true,
        )

    assert max(compute_recalls(0)) < 0.8
    assert min(compute_recalls(6)) > 0.97


def test_recall_counts_missed_links_beyond_neighbour_list_capacity(spark):
    hub = np.eye(1, 41)
    vectors = np.concatenate([hub, hub + 0.2 * np.eye(41)[1:]])
    vectors = np.concatenate([vectors, vectors[:10]])
    labels = np.zeros(len(vectors), int)
    config = NNDescentConfig(
        neighbours=2, max_neighbours=2, n_trees=1, leaf_rows=21, max_rounds=0
    )
    result = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels), descent=config
    )
    n_found = dict(result.groups.select("vec_id", "n_links").collect())
    distinct_rows = reference_groups(vectors, labels)[:41]
    recalls = [
        (n_found[i] - (i < 10)) / (n_true - (i < 10)) for i, n_true, *_ in distinct_rows
    ]
    assert n_found[0] > config.max_neighbours and recalls[0] < 1
    assert result.recall == pytest.approx(np.mean(recalls))


def test_recall_is_null_when_audited_vectors_have_no_links(spark, tmp_path):
    create_embeddings_df(spark, np.eye(5), np.zeros(5, int)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    recall_df = embedding_duplicates(spark, str(tmp_path)).select("audited_recall")
    assert recall_df.dtypes == [("audited_recall", "double")]
    assert recall_df.collect() == [(None,)] * 5


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(7, [1.0, 1.0], None), (8, [1.0, 1.0], None)]
    rows += [(9, [1.0, 1.0], 2), (10, [1.0, 1.0, 0], 1)]
    linked_rows = [
        (11, [1.0, 1.0], 1),
        (12, [1e300, 1e300], 1),
        (13, [1e-300, 1e-300], 1),
    ]
    df = table(
        spark,
        [*rows, *linked_rows, linked_rows[0], (None, [1.0, 1.0], 1)],
        EMBEDDING_SCHEMA,
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(11)]
    expected += [(vec_id, 2, 11, vec_id == 11) for vec_id in (11, 12, 13)]
    assert_same_rows(find_near_duplicate_vectors(df).groups.collect(), expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDING_SCHEMA)).groups.collect()
        == []
    )
