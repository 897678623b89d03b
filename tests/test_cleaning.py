"""End-to-end tests for the cleaning jobs on text file input."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.sample_lines import CLEANED_LINES, EXPECTED_COUNTERS, RAW_LINES
from tests.support import (
    SimulatedFailure,
    list_part_files,
    collect_sorted_rows,
    snapshot_folder,
    stop,
    create_text_folder,
    read_output_lines,
)
from tradesift.operators.cleaning import clean_lines
from tradesift.plans import cleaning
from tradesift.plans.files import AuditError
from tradesift.sources.figures import read_metrics
from tradesift.sources.inputs import read_lines, read_records
from tradesift.sources.versions import resolve_current_path

GOOD, BAD = RAW_LINES[2], RAW_LINES[9]


def test_writes_cleaned_text_and_counters(spark, raw_text, output):
    records_df = cleaning.clean_transactions(spark, raw_text, output)

    assert read_output_lines(output) == CLEANED_LINES
    assert read_metrics(spark, output) == EXPECTED_COUNTERS
    filled_row = (
        "Unknown",
        2016,
        "Unknown",
        "Unknown",
        "Unknown",
        -1,
        -1,
        "Unknown",
        -1,
        "Unknown",
    )
    assert filled_row in collect_sorted_rows(records_df)


def test_missing_values_are_null_by_default(spark, raw_text):
    records_df = clean_lines(read_lines(spark, raw_text).select("line"))
    assert (None, 2016, *[None] * 8) in collect_sorted_rows(records_df)


def test_exact_mode_rejects_lines_with_extra_fields(spark, raw_text):
    records_df = clean_lines(read_lines(spark, raw_text), exact=True)
    assert records_df.count() == 9
    assert records_df.filter("commodity = 'Trout'").isEmpty()


def test_existing_output_is_not_overwritten(spark, raw_text, output):
    create_text_folder(Path(output), {"earlier.txt": ["kept"]})
    before = snapshot_folder(output)
    with pytest.raises(FileExistsError):
        cleaning.clean_transactions(spark, raw_text, output)
    assert snapshot_folder(output) == before


def test_failed_run_leaves_no_output_and_can_be_retried(
    spark, raw_text, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(cleaning, "report_figures", stop)
        cleaning.clean_transactions(spark, raw_text, output)
    assert [path.name for path in Path(output).parent.iterdir()] == ["raw"]

    cleaning.clean_transactions(spark, raw_text, output)
    assert read_output_lines(output) == CLEANED_LINES


def test_merge_replaces_previous_output(spark, tmp_path, output):
    source = create_text_folder(
        tmp_path / "many", {f"{i}.csv": [line] for i, line in enumerate(RAW_LINES)}
    )
    for options, max_files in [({"files": 3}, 3), ({}, 1)]:
        audit_df = cleaning.clean_merge_audit(spark, source, output, **options)
        merged_path = resolve_current_path(spark, output)
        assert collect_sorted_rows(audit_df) == [(1, 2, 3, 10, 10, 0, True)]
        assert 1 <= len(list_part_files(merged_path)) <= max_files
        assert sorted(read_output_lines(merged_path)) == sorted(CLEANED_LINES)


def test_merged_text_is_not_published_when_audit_fails(
    spark, raw_text, output, monkeypatch
):
    cleaning.clean_merge_audit(spark, raw_text, output)
    monkeypatch.setattr(
        cleaning, "record_as_line", lambda: F.col("country").alias("line")
    )
    with pytest.raises(AuditError, match="10 of 10 lines"):
        cleaning.clean_merge_audit(spark, raw_text, output)
    assert read_output_lines(resolve_current_path(spark, output)) == CLEANED_LINES


def test_missing_input_raises_without_writing(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        cleaning.clean_merge_audit(spark, str(tmp_path / "nowhere"), output)
    assert not list(tmp_path.iterdir())


def test_quarantines_rejected_lines_and_writes_valid_records(spark, raw_text, output):
    rejects_df = cleaning.quarantine_rejects(spark, raw_text, output)

    expected = [("BAD_YEAR", RAW_LINES[i]) for i in (1, 10, 11)]
    expected += [("PARSE_ERROR", RAW_LINES[i]) for i in (9, 15)]
    assert sorted(collect_sorted_rows(rejects_df.select("status", "line"))) == sorted(
        expected
    )
    assert read_records(spark, output).count() == EXPECTED_COUNTERS["EMITTED"]
    assert spark.read.parquet(f"{output}/area=quarantine/status=BAD_YEAR").count() == 3


def test_publishes_only_files_within_reject_rate_threshold(spark, tmp_path, output):
    files = {
        "at_limit.csv": [RAW_LINES[0], "", BAD] + [GOOD] * 19,
        "over_limit.csv": [BAD] + [GOOD] * 18,
        "only_header.csv": [RAW_LINES[0]],
    }
    verdicts_df = cleaning.gate_deliveries(
        spark, create_text_folder(tmp_path / "in", files), output
    )

    assert collect_sorted_rows(verdicts_df) == [
        ("at_limit.csv", 22, 19, 1, True),
        ("only_header.csv", 1, 0, 0, False),
        ("over_limit.csv", 19, 18, 1, False),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/verdicts")
    ) == collect_sorted_rows(verdicts_df)
    published_df = spark.read.parquet(f"{output}/published")
    assert collect_sorted_rows(published_df.groupBy("file_name").count()) == [
        ("at_limit.csv", 19)
    ]
