"""Test link counts in synthetic vector clusters against all-pairs cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tradesift.llm.crowds import (
    count_intra_cluster_links,
    find_inter_cluster_links,
    with_core_flag,
)

MEMBER_SCHEMA = "id bigint, crowd bigint, copies bigint, vector array<double>"


def create_members_df(spark, clusters):
    rows = [
        (1000 * cluster_id + i, cluster_id, 1 + i % 3, vector)
        for cluster_id, vectors in enumerate(clusters)
        for i, vector in enumerate(vectors.tolist())
    ]
    return table(spark, rows, MEMBER_SCHEMA)


@pytest.mark.parametrize("threshold", [0.98, -0.5])
def test_core_boundary_and_zero_centroid_link_counts_match_brute_force(
    spark, threshold
):
    rng = np.random.default_rng(1)
    clusters = [
        1 + 0.01 * rng.standard_normal((100, 8)),
        1 + 0.3 * rng.random((200, 1)) * rng.standard_normal((200, 16)),
        np.array([[1.0, 0.0], [1.0, 0.1], [-1.0, 0.0], [-1.0, -0.1]]),
        np.ones((1, 3)),
    ]
    expected = {}
    for cluster_id, vectors in enumerate(clusters):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        copies = 1 + np.arange(len(unit_vectors)) % 3
        counts = (unit_vectors @ unit_vectors.T >= threshold) @ copies - copies
        expected |= enumerate(counts.tolist(), 1000 * cluster_id)
    counts_df = count_intra_cluster_links(
        create_members_df(spark, clusters), threshold, strip_rows=3
    )
    assert dict(counts_df.groupBy("id").sum("n").collect()) == expected


@pytest.mark.parametrize("threshold", [0.98, -0.5])
def test_inter_cluster_links_within_scope_match_brute_force(spark, threshold):
    rng = np.random.default_rng(3)
    centres = 1 + 0.5 * rng.standard_normal((20, 3))
    clusters = [
        c + 0.1 * rng.standard_normal((rng.integers(1, 15), 3)) for c in centres
    ]
    clusters.append(np.array([centres[0], -centres[0]]))
    members_df = create_members_df(spark, clusters).withColumn(
        "scope", F.col("crowd") % 2
    )
    ids, cluster_ids, copies, vectors = map(
        np.array, zip(*[row[:4] for row in members_df.collect()])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    cluster_id_diff = cluster_ids - cluster_ids[:, None]
    is_link = (
        (cosines >= threshold) & (cluster_id_diff != 0) & (cluster_id_diff % 2 == 0)
    )
    pairs = sorted(
        np.argwhere(is_link & (cluster_id_diff > 0)),
        key=lambda pair: cosines[tuple(pair)],
    )

    counts_df, links_df = find_inter_cluster_links(members_df, threshold, strip_rows=3)
    expected = {member_id: n for member_id, n in zip(ids, is_link @ copies) if n}
    assert dict(counts_df.groupBy("id").sum("n").collect()) == expected
    closest_pairs = {tuple(cluster_ids[pair]): tuple(ids[pair]) for pair in pairs}
    assert {
        (r.crowd, r.other_crowd): (r.node, r.other) for r in links_df.collect()
    } == closest_pairs


def test_near_duplicates_are_flagged_as_core_to_skip_comparison(spark):
    vectors = 1 + 0.03 * np.random.default_rng(2).standard_normal((500, 32))
    vectors[7, :3] = 0
    flagged_df = with_core_flag(create_members_df(spark, [vectors]), 0.98)
    assert [row.id for row in flagged_df.filter("NOT is_core").collect()] == [7]
