"""Physical plan checks for performance problems that small test datasets would not reveal."""

import re

import pytest
from pyspark.sql import Observation

from tradesift.models.weight import WeightModel, build_weight_examples
from tradesift.operators.cleaning import clean_lines, record_as_line
from tradesift.operators.fires import parse_fires
from tradesift.operators.ingest import project_required, split_plain
from tradesift.operators.lookup import BROADCAST_SETTING
from tradesift.operators.quarantine import route_cleaned_lines, route_raw_lines
from tradesift.operators.repair import get_well_formed_records
from tradesift.operators.revisions import (
    get_latest_revisions,
    merge_revisions,
    build_initial_state,
)
from tradesift.plans import analytics, checks, files, loading, reports, steps
from tradesift.session import session_settings
from tradesift.sources.inputs import read_lines, read_named_table, read_records

# The JVM does not JIT-compile methods above this bytecode size, making a stage several times slower.
LARGEST_COMPILED_METHOD = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_splits_each_line_once_without_shuffle(spark, small_data, plan_of):
    plan = plan_of(clean_lines(read_lines(spark, small_data)).select(record_as_line()))
    assert plan.count("regexp_replace") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.count_for_country,
        reports.count_by_year,
        reports.count_by_category,
        reports.count_by_flow,
        reports.avg_price_by_year,
        reports.price_extremes,
        reports.avg_export_price_by_year,
        reports.amount_range_by_year_country,
        checks.reconcile_report_totals,
        checks.reconcile_subtotals,
        analytics.trade_balance,
        analytics.price_extremes_all_countries,
    ],
)
def test_report_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, small_data, plan_of, job
):
    plan = plan_of(job(spark, small_data))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_" in plan.partition("Exchange")[2]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "table, step",
    [
        ("trade_lines", clean_lines),
        ("trade_lines", route_raw_lines),
        (
            "trade_lines",
            lambda df: project_required(split_plain(df), ["price", "amount"]),
        ),
        ("archive_lines", route_cleaned_lines),
        ("fire_lines", parse_fires),
    ],
)
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, small_data, plan_of, table, step
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = plan_of(step(read_lines(spark, small_data, table)), "codegen")
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    ]
    assert method_sizes and max(method_sizes) < LARGEST_COMPILED_METHOD


def test_year_filter_uses_predicate_pushdown_and_partition_pruning(
    spark, small_data, raw_text, output, plan_of
):
    assert "EqualTo(year,2016)" in plan_of(
        steps.filter_year(spark, small_data), "formatted"
    )
    loading.load_typed_table(spark, raw_text, output)
    assert re.search(
        r"PartitionFilters: .*= 2016", plan_of(steps.filter_year(spark, output))
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_data, plan_of):
    revisions_df = read_named_table(spark, small_data, "trade_revisions")
    for result_df in (
        files.preview_files(spark, small_data),
        get_latest_revisions(revisions_df),
    ):
        assert re.search(
            "Exchange.*WindowGroupLimit.*Partial", plan_of(result_df), re.DOTALL
        )


def test_text_file_lines_are_numbered_without_shuffle(spark, raw_text, plan_of):
    for job in (files.list_malformed, files.scan_lines):
        assert "Exchange" not in plan_of(job(spark, raw_text)).replace(
            "BroadcastExchange", ""
        )


def test_well_formed_lines_are_loaded_without_join(spark, small_data, plan_of):
    plan = plan_of(get_well_formed_records(read_lines(spark, small_data)))
    assert "Join" not in plan and "Exchange" not in plan


def test_merge_revisions_uses_one_join(spark, small_data, plan_of):
    revisions_df = read_named_table(spark, small_data, "trade_revisions")
    state_df = build_initial_state(read_records(spark, small_data))
    plan = plan_of(merge_revisions(state_df, revisions_df, Observation()))
    assert (plan.count("Join"), plan.count("FileScan")) == (1, 2)


def test_model_too_large_to_broadcast_scans_records_once(
    spark, small_data, output, plan_of
):
    examples_df = build_weight_examples(read_records(spark, small_data))
    WeightModel.fit(examples_df.filter("usage = 'train'")).save(output)
    with session_settings(spark, {BROADCAST_SETTING: "0"}):
        plan = plan_of(WeightModel.load(spark, output).predict(examples_df))
    assert "hot_lane" in plan and plan.count("FileScan") == 1
