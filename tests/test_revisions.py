"""Tests for merging revisions into stored tables, including failure recovery and reruns."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    create_data_folder,
    make_records,
    make_revision,
    collect_sorted_rows,
    stop,
)
from tradesift.operators import price_summary
from tradesift.plans import revisions
from tradesift.sources import folders
from tradesift.sources.figures import read_metrics
from tradesift.sources.inputs import read_records
from tradesift.sources.tables import read_table
from tradesift.sources.versions import get_current_version

RECORDS = make_records(
    {"price": 1.0}, {"price": 2.0}, {"price": 9.0}, {"country": "Peru"}, {"year": 1}
)
REVISIONS = [
    make_revision(1, 3, 4, country="Chile"),
    make_revision(2, 4, 5, withdrawn=True),
    make_revision(3, 3, 6, country="Cuba"),
    make_revision(4, 77, 6, price=5.0),
    make_revision(4, 77, 6, price=5.0),
    make_revision(5, 88, 6, withdrawn=True),
]
LATE_REVISIONS = [
    make_revision(6, 4, 4, country="Peru"),
    make_revision(7, 1, 4, withdrawn=True),
]


@pytest.fixture
def source(tmp_path):
    return create_data_folder(
        tmp_path / "data", trade_records=RECORDS, trade_revisions=REVISIONS
    )


def test_upsert_reports_change_counts_and_is_idempotent(spark, source, output):
    merged = collect_sorted_rows(revisions.upsert_revisions(spark, source, output))
    assert read_metrics(spark, output) == {"inserted": 1, "updated": 1, "removed": 1}
    assert (
        collect_sorted_rows(revisions.upsert_revisions(spark, source, output)) == merged
    )
    assert read_metrics(spark, output) == {"inserted": 0, "updated": 0, "removed": 0}


def test_upsert_without_revisions_reports_zero_changes(spark, tmp_path, output):
    source = create_data_folder(tmp_path / "data", trade_records=RECORDS)
    assert revisions.upsert_revisions(spark, source, output).count() == len(RECORDS)
    assert read_metrics(spark, output) == {"inserted": 0, "updated": 0, "removed": 0}


def test_failed_upsert_preserves_table_and_stale_revision_does_not_undo_withdrawal(
    spark, source, tmp_path, output, monkeypatch
):
    late_source = create_data_folder(tmp_path / "late", trade_revisions=LATE_REVISIONS)
    merged = collect_sorted_rows(revisions.upsert_revisions(spark, source, output))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(folders, "rename_new", stop)
        revisions.upsert_revisions(spark, source, output, revisions=late_source)
    assert collect_sorted_rows(read_records(spark, output)) == merged

    merged = revisions.upsert_revisions(spark, source, output, revisions=late_source)
    assert {row.record_id for row in merged.collect()} == {2, 3, 5, 77}


def test_failed_refresh_resumes_from_incomplete_month(
    spark, source, output, monkeypatch
):
    original_store_summary = revisions._store_summary

    def fail_on_may_batch(summary, latest, root, batches):
        if "2017-05" in batches:
            raise SimulatedFailure
        original_store_summary(summary, latest, root, batches)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(revisions, "_store_summary", fail_on_may_batch)
        revisions.refresh_price_summary(spark, source, output)
    assert collect_sorted_rows(read_table(spark, output).filter("year = 2016")) == [
        ("Brazil", 2016, 2, 1.5, 1, 2),
        ("Chile", 2016, 1, 100, 100, 100),
        ("Peru", 2016, 1, 100, 100, 100),
    ]

    for _ in range(2):
        summary_df = revisions.refresh_price_summary(spark, source, output)
        assert_matches_sql(summary_df, source, "refresh_price_summary")
        assert get_current_version(spark, output).number == 4


def test_month_with_late_revisions_is_reprocessed(spark, source, tmp_path, output):
    revisions.refresh_price_summary(spark, source, output)
    full_source = create_data_folder(
        tmp_path / "grown",
        trade_records=RECORDS,
        trade_revisions=REVISIONS + LATE_REVISIONS,
    )
    summary_df = revisions.refresh_price_summary(spark, full_source, output)
    assert_matches_sql(summary_df, full_source, "refresh_price_summary")
    assert get_current_version(spark, output).number == 5


def test_apply_batch_recomputes_only_affected_groups_and_is_idempotent(spark, source):
    revisions_df = price_summary.prepare_price_revisions(
        spark.read.parquet(f"{source}/trade_revisions.parquet")
    )
    prices_df = price_summary.extract_base_prices(read_records(spark, source))
    april_df = revisions_df.filter("month = '2017-04'")
    sentinel_summary_df = price_summary.summarise_prices(prices_df).replace(
        {1: -1, 3: -1}, subset="n"
    )

    first_run_df, latest_df = price_summary.apply_batch(
        sentinel_summary_df, prices_df, revisions_df.limit(0), april_df
    )
    second_run_df, _ = price_summary.apply_batch(
        first_run_df, prices_df, latest_df, april_df
    )
    expected = [
        ("Brazil", 1, -1),
        ("Brazil", 2016, 2),
        ("Chile", 2016, 1),
        ("Peru", 2016, -1),
    ]
    assert [row[:3] for row in collect_sorted_rows(first_run_df)] == expected
    assert collect_sorted_rows(second_run_df) == collect_sorted_rows(first_run_df)


def test_incremental_refresh_does_not_read_base_records_or_earlier_revisions(
    spark, source, tmp_path, output
):
    revisions.refresh_price_summary(spark, source, output)
    late_source = create_data_folder(tmp_path / "late", trade_revisions=LATE_REVISIONS)
    Path(late_source, "trade_records.parquet").unlink()
    full_source = create_data_folder(
        tmp_path / "grown",
        trade_records=RECORDS,
        trade_revisions=REVISIONS + LATE_REVISIONS,
    )
    summary_df = revisions.refresh_price_summary(spark, late_source, output)
    assert_matches_sql(summary_df, full_source, "refresh_price_summary")


def test_revision_impact_matches_hand_computed_values(spark, source):
    assert collect_sorted_rows(revisions.revision_impact(spark, source)) == [
        ("Brazil", 2016, 1, 3, 3, 12, 8),
        ("Cuba", 2016, 0, 0, 1, 0, 100),
        ("Peru", 2016, 1, 1, 0, 100, 0),
    ]


def test_history_tracks_all_versions_and_supports_point_in_time_queries(
    spark, tmp_path, output
):
    changes = [*REVISIONS, *LATE_REVISIONS, make_revision(8, 3, 4, country="Fiji")]
    source = create_data_folder(
        tmp_path / "data", trade_records=RECORDS, trade_revisions=changes
    )
    history_df = revisions.record_history(spark, source, output)
    april, may, june = (datetime(2017, month, 1) for month in (4, 5, 6))
    assert [
        row[:7] for row in collect_sorted_rows(history_df.filter("record_id > 2"))
    ] == [
        (3, 1, None, False, None, april, "Brazil"),
        (3, 2, 1, False, april, april, "Chile"),
        (3, 3, 8, False, april, june, "Fiji"),
        (3, 4, 3, False, june, None, "Cuba"),
        (4, 1, None, False, None, april, "Peru"),
        (4, 2, 6, False, april, may, "Peru"),
        (4, 3, 2, True, may, None, None),
        (5, 1, None, False, None, None, "Brazil"),
        (77, 1, 4, False, june, None, "Brazil"),
        (88, 1, 5, True, june, None, None),
    ]
    changes_as_of_may = [change for change in changes if change["revised_at"] <= may]
    may_source = create_data_folder(
        tmp_path / "then", trade_records=RECORDS, trade_revisions=changes_as_of_may
    )
    may_snapshot_df = revisions.records_as_of(
        spark, output, moment="2017-04-30 21:00-03:00"
    )
    assert collect_sorted_rows(may_snapshot_df) == collect_sorted_rows(
        revisions.upsert_revisions(spark, may_source)
    )
