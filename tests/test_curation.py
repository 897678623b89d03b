"""Tests for delivery curation: input scan counts and edge-case handling.

All test lines are synthetic.
"""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_data_folder,
    make_line_rows,
    create_df,
    collect_sorted_rows,
    rows_per_stage,
)
from tradesift.operators.curation import curate
from tradesift.operators.lookup import BROADCAST_SETTING
from tradesift.plans.cleaning import curate_deliveries
from tradesift.schema import TABLE_SCHEMAS
from tradesift.session import session_settings

EARLY = datetime(2017, 1, 1)
LATE = datetime(2017, 2, 1)
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_trade_line(code, price=5) -> str:
    return f"Chile;2016;{code};Eel;Export;{price};;Kg;1;fish"


def test_input_lines_are_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def make_row_and_count_read(line_id):
        read_count.add(1)
        return (
            line_id,
            "a.csv",
            None,
            f"Chile;2016;{line_id % 7};Eel;Export;5;;Kg;1;fish",
        )

    rows_rdd = spark.sparkContext.range(20, numSlices=2).map(make_row_and_count_read)
    lines_df = spark.createDataFrame(rows_rdd, TABLE_SCHEMAS["trade_lines"])
    assert (
        len(curate(lines_df, create_df(spark, [], "country_aliases")).collect()) == 20
    )
    assert read_count.value == 20


def test_lines_excluded_from_deduplication_need_no_extra_scan(spark, tmp_path, output):
    lines = make_line_rows(
        {"a.csv": [make_trade_line(i % 7) for i in range(20)] + ["", "cut;short"]}
    )
    with rows_per_stage(spark) as counts:
        curate_deliveries(
            spark, create_data_folder(tmp_path / "data", trade_lines=lines), output
        )
    assert len(lines) <= sum(counts) < 5 * len(lines)


@pytest.mark.parametrize(
    "settings", [{}, {**SHUFFLE_JOIN_CONF, BROADCAST_SETTING: "0"}]
)
def test_handles_nulls_and_duplicate_ids(spark, settings):
    cases = [
        ((1, "a", EARLY, make_trade_line("01")), ("published", 1, 5.0)),
        ((1, "a", EARLY, make_trade_line("01")), ("published", 1, 5.0)),
        ((2, "a", None, make_trade_line("01", 6)), ("superseded", 1, None)),
        ((3, "a", EARLY, make_trade_line("TOTAL", "-0")), ("repeated", 4, None)),
        ((4, "a", EARLY, make_trade_line("TOTAL", 0)), ("subtotal", 4, 0.0)),
        ((None, "a", EARLY, make_trade_line("02")), ("superseded", None, None)),
        (
            (None, "a", EARLY, "Chile;2016;03;Eel;Export;;;;;"),
            ("superseded", None, None),
        ),
        (
            (5, "a", EARLY, '";";2016;01;Eel;Export;5;;Kg;1;fish'),
            ("incomplete", None, None),
        ),
        ((6, "a", EARLY, ""), ("skipped", None, None)),
        ((7, "b", LATE, None), ("rejected", None, None)),
        ((1, "b", LATE, make_trade_line("01", 7)), ("held", None, None)),
        ((8, "b", LATE, make_trade_line("")), ("held", None, None)),
        ((9, "c", LATE, ""), ("skipped", None, None)),
    ]
    null_file_row = (10, None, LATE, make_trade_line("01", 8))
    lines_df = create_df(
        spark, [line for line, _ in cases] + [null_file_row], "trade_lines"
    )
    with session_settings(spark, settings):
        curated_df = curate(
            lines_df,
            create_df(spark, [(None, "Peru"), ("chile", None)], "country_aliases"),
        )
        actual = collect_sorted_rows(
            curated_df.select("line_id", "file_name", "fate", "winner_line_id", "price")
        )

    assert Counter(actual) == Counter((*line[:2], *outcome) for line, outcome in cases)


@pytest.mark.parametrize(
    "copies",
    [[make_trade_line("01")] * 3000, [make_trade_line("01"), "cut;short"] * 1500],
)
def test_duplicates_in_passing_or_held_files_do_not_skew_partitions(spark, copies):
    files = {
        "copies.csv": copies,
        "other.csv": [make_trade_line("01"), make_trade_line("02")] * 2,
    }
    lines_df = create_df(spark, make_line_rows(files), "trade_lines")
    aliases_df = create_df(spark, [], "country_aliases")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        rows = (
            curate(lines_df, aliases_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(rows) == 3004
    assert max(Counter(row.task for row in rows).values()) < 1500
