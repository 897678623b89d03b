"""Tests for k-d tree sharding: load balance, locality, grouping and slot assignment."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import read_table_rows, table
from tradesift.llm.jobs import balanced_shards
from tradesift.llm.sharding import assign_kd_shards, write_shards

POINT_SCHEMA = "doc_id bigint, bytes bigint, x double, name string"


def get_shard_loads(assignments):
    slots, loads = defaultdict(list), Counter()
    for row in assignments:
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return loads


def test_job_balances_bytes_and_colocates_small_groups(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(medium_data, "documents")
    }
    result_df = balanced_shards(spark, medium_data)
    assignments = result_df.collect()
    assert sorted(row[:3] for row in assignments) == [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    loads = get_shard_loads(assignments)
    max_row_size = max(row.size for row in assignments)
    assert set(loads) == set(range(24))
    assert all(
        abs(load - loads.total() / 24) <= max_row_size for load in loads.values()
    )
    small_groups = {
        text
        for text, n in Counter(texts.values()).items()
        if n * (len(text) + 8) <= max_row_size
    }
    group_shards = {
        (texts[row.doc_id], row.shard)
        for row in assignments
        if texts[row.doc_id] in small_groups
    }
    assert len(group_shards) == len(small_groups)


def test_square_grid_is_written_as_one_shard_per_quadrant(spark, output):
    points_df = table(spark, [(i,) for i in range(400)], "doc_id bigint")
    axes = [F.col("doc_id") % 20, F.floor(F.col("doc_id") / 20)]
    written_df = write_shards(
        points_df,
        assign_kd_shards(points_df, F.lit(10), axes, target_bytes=1000),
        output,
    )
    quadrants = Counter(
        (row.shard, row.document.doc_id % 20 // 10, row.document.doc_id // 200)
        for row in written_df.collect()
    )
    assert quadrants == dict.fromkeys([(0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 1, 1)], 100)


def test_splits_at_weighted_median(spark):
    points_df = table(
        spark, [(i, 9 if i == 0 else 1, i, "a") for i in range(10)], POINT_SCHEMA
    )
    assignments = assign_kd_shards(
        points_df, F.col("bytes"), [F.col("name"), F.col("x")], 2
    ).collect()
    assert [row.shard for row in sorted(assignments)] == [0] + [1] * 9


def test_skewed_group_is_split_across_shards(spark):
    rows = [(i, 1, 0.0, "hot" if i % 2 else str(i)) for i in range(1500)]
    name = F.col("name")
    assignments_df = assign_kd_shards(
        table(spark, rows, POINT_SCHEMA), F.col("bytes"), [name], 5, group=name
    )
    assert get_shard_loads(assignments_df.collect()) == dict.fromkeys(range(5), 300)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, -5, float("nan"), ""),
        (3, 7, 1.7e308, "a" * 100_000),
    ]
    rows += [(4, 7, -1.7e308, "b")] * 2 + [(None, 1, 0.0, "no id")]
    dimensions = [F.col("x"), F.col("name"), F.lit(None).cast("int")]
    assignments = assign_kd_shards(
        table(spark, rows, POINT_SCHEMA), F.col("bytes"), dimensions, 7
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (1, 0),
        (2, 0),
        (3, 7),
        (4, 7),
        (4, 7),
    ]
    assert set(get_shard_loads(assignments)) <= set(range(7))


def test_empty_input_returns_no_shards(spark):
    empty_df = table(spark, [], POINT_SCHEMA)
    assert (
        assign_kd_shards(
            empty_df, F.col("bytes"), [F.col("x")], 3, group=F.col("name")
        ).collect()
        == []
    )


def test_shard_count_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="either"):
        assign_kd_shards(
            table(spark, [], POINT_SCHEMA), F.col("bytes"), [F.col("x")], 2, 100
        )
