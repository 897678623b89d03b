"""Tests for multi-batch streaming jobs, covering restarts, batch replay and late-arriving files."""

import os
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_data import write_edge_case_tables
from tests.sample_lines import EXPECTED_COUNTERS, RAW_LINES
from tests.support import (
    assert_matches_sql,
    create_data_folder,
    create_df,
    make_records,
    make_revision,
    collect_sorted_rows,
    create_text_folder,
)
from tradesift.operators.quarantine import get_quarantined_lines
from tradesift.operators.revisions import build_initial_state
from tradesift.plans.checks import find_resent_files
from tradesift.session import session_settings
from tradesift.sources import record_table
from tradesift.sources.inputs import read_records
from tradesift.sources.versions import get_current_version
from tradesift.streaming import reports, tables
from tradesift.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(batch_files=1)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def run_with_batch_replay(table_file, input_dir, output, run_stream):
    """Stream two files, delete the last commit to force a replay, then rerun with a third file."""
    table = pq.read_table(table_file)
    input_dir.mkdir()

    def write_input_file(part):
        pq.write_table(
            table.take(list(range(part, len(table), 3))), input_dir / f"{part}.parquet"
        )

    write_input_file(0)
    write_input_file(1)
    run_stream()
    for commit in Path(output, "_progress", "commits").glob("*1*"):
        commit.unlink()
    write_input_file(2)
    os.utime(input_dir / "2.parquet", (1e9, 1e9))
    return run_stream()


def run_line_stream(spark, job, data, input_dir, output):
    def run_stream():
        return job(spark, str(input_dir), output, pace=ONE_FILE_PER_BATCH)

    return run_with_batch_replay(
        f"{data}/trade_lines.parquet", input_dir, output, run_stream
    )


def test_each_line_is_cleaned_or_quarantined_exactly_once(
    spark, data, tmp_path, output
):
    result_df = run_line_stream(
        spark, tables.stream_clean_transactions, data, tmp_path / "inbox", output
    )
    assert_matches_sql(result_df, data, "stream_clean_transactions")
    assert_matches_sql(
        get_quarantined_lines(spark.read.parquet(output)), data, "quarantine_rejects"
    )


def test_lines_are_deduplicated_across_restarts(spark, data, tmp_path, output):
    result_df = run_line_stream(
        spark, tables.stream_drop_resent_lines, data, tmp_path / "inbox", output
    )
    input_rows = pq.read_table(f"{data}/trade_lines.parquet").to_pylist()
    non_empty_rows = {
        (row["line"], row["line_id"], row["file_name"])
        for row in input_rows
        if row["line"]
    }

    deduplicated_rows = collect_sorted_rows(result_df)
    assert set(deduplicated_rows) <= non_empty_rows
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {row[0] for row in non_empty_rows}
    )


def test_handles_out_of_order_revisions(spark, data, tmp_path, output):
    input_dir = tmp_path / "inbox"

    def run_stream():
        options = {"revisions": str(input_dir), "pace": ONE_FILE_PER_BATCH}
        return tables.stream_apply_revisions(spark, data, output, **options)

    result_df = run_with_batch_replay(
        f"{data}/trade_revisions.parquet", input_dir, output, run_stream
    )
    assert_matches_sql(result_df, data, "stream_apply_revisions")


def test_compaction_merges_pending_revisions_and_retains_tombstones(
    spark, output, monkeypatch
):
    monkeypatch.setattr(record_table, "MAX_PENDING_LAYERS", 1)
    monkeypatch.setattr(record_table, "MAX_PENDING_SHARE", 100)
    record_table.write_state(
        build_initial_state(create_df(spark, make_records({}, {}), "trade_records")),
        output,
    )
    batches = [
        make_revision(1, 1, 6, withdrawn=True),
        make_revision(2, 3, 5),
        make_revision(3, 1, 4),
    ]
    observed_states = []
    for batch in batches:
        record_table.add_revisions(create_df(spark, [batch], "trade_revisions"), output)
        active_ids = {row.record_id for row in read_records(spark, output).collect()}
        observed_states.append(
            (active_ids, len(get_current_version(spark, output).partitions))
        )
    assert observed_states == [({2}, 2), ({2, 3}, 1), ({2, 3}, 2)]


def test_text_file_metrics_are_grouped_by_utc_modification_date(
    spark, tmp_path, output
):
    input_dir = create_text_folder(tmp_path / "inbox", {})
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert reports.stream_cleaning_metrics(spark, input_dir, output).isEmpty()
        create_text_folder(tmp_path / "inbox", {"late.csv": RAW_LINES})
        mtime = datetime(2017, 1, 5, 23, 30, tzinfo=timezone.utc).timestamp()
        os.utime(f"{input_dir}/late.csv", (mtime, mtime))
        counts = collect_sorted_rows(
            reports.stream_cleaning_metrics(spark, input_dir, output)
        )
    assert counts == [
        (date(2017, 1, 5), *counter) for counter in sorted(EXPECTED_COUNTERS.items())
    ]


def test_duplicates_within_text_file_are_dropped(spark, tmp_path):
    input_dir = create_text_folder(
        tmp_path / "inbox", {"a.csv": ["x", "", "x", "x "], "b.csv": ["x", "X"]}
    )
    deduplicated_df = tables.stream_drop_resent_lines(spark, input_dir)
    assert sorted(row.line for row in deduplicated_df.collect()) == ["X", "x", "x "]


def test_empty_input_returns_empty_table(spark, tmp_path):
    assert tables.stream_drop_resent_lines(
        spark, create_data_folder(tmp_path / "data")
    ).isEmpty()
    assert tables.stream_clean_transactions(
        spark, create_text_folder(tmp_path / "inbox", {})
    ).isEmpty()


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    # These two records are crafted so that their XXH64 hashes collide under any seed.
    template = "Brazil;2016;01011100;Lot%s horses, live, pure-bredOOOO%s;Export;100;10;Items;4;01_live"
    lines = [template % ("EM+a}gjN", "sGoZ"), template % ("YOtA!<7O", "-W/C")]
    input_dir = create_text_folder(
        tmp_path / "inbox", {"a.csv": lines[:1], "b.csv": lines[1:]}
    )
    assert tables.stream_drop_resent_lines(spark, input_dir).count() == 2
    assert find_resent_files(spark, input_dir).isEmpty()


def test_text_in_subfolders_is_assigned_ids_and_stored_without_fill_values(
    spark, tmp_path, output
):
    priced_line, unpriced_line = (
        f"Chile;2016;01;Eel;Export;{price};1;Kg;1;fish" for price in ("100", "")
    )
    input_dir = create_text_folder(tmp_path / "inbox", {"a.csv": ["", priced_line]})
    tables.stream_clean_transactions(spark, input_dir, output)
    create_text_folder(
        tmp_path / "inbox" / "2017-01", {"a b.csv": [unpriced_line, priced_line]}
    )
    cleaned_df = tables.stream_clean_transactions(spark, input_dir, output)

    assert collect_sorted_rows(cleaned_df.select("line_id", "price")) == [
        (1, 100),
        (2, -1),
        (3, 100),
    ]
    stored_df = read_records(spark, output).select("record_id", "file_name", "price")
    assert collect_sorted_rows(stored_df)[1] == (2, "2017-01/a b.csv", None)
