"""Tests for CLI arguments, output and exit codes."""

import pytest

from tests.sample_lines import CLEANED_LINES
from tests.support import collect_sorted_rows, read_output_lines
from tradesift.catalog import discover_jobs
from tradesift.cli import (
    EXIT_AUDIT_FAILED,
    EXIT_INPUT_MISSING,
    EXIT_OUTPUT_EXISTS,
    main,
)
from tradesift.sources.tables import read_table


def test_cleaning_logs_counters_and_fails_if_output_exists(
    spark, raw_text, output, caplog
):
    assert main(["clean_transactions", raw_text, output], spark) == 0
    assert "SKIPPED_HEADER=1 PARSE_ERROR=2 BAD_YEAR=3 EMITTED=10" in caplog.text
    assert main(["clean_transactions", raw_text, output], spark) == EXIT_OUTPUT_EXISTS
    assert main(["audit_width", output], spark) == 0
    assert read_output_lines(output) == CLEANED_LINES


def test_failed_audit_logs_counts_and_returns_error_code(spark, raw_text, caplog):
    assert main(["audit_width", raw_text], spark) == EXIT_AUDIT_FAILED
    assert "n_lines=17 n_bad=5 ok=False" in caplog.text


def test_missing_input_or_argument_fails_without_writing(spark, tmp_path, output):
    assert (
        main(["clean_merge_audit", f"{tmp_path}/nowhere", output], spark)
        == EXIT_INPUT_MISSING
    )
    with pytest.raises(SystemExit) as exc_info:
        main(["clean_merge_audit"], spark)
    assert exc_info.value.code == 2
    assert not list(tmp_path.iterdir())


def test_options_are_passed_to_job(spark, raw_text, capsys):
    options = ["--spellings", "chile", "x", "--year", "1899"]
    assert main(["price_extremes", raw_text, *options], spark) == 0
    assert "Eel" in capsys.readouterr().out


def test_read_only_job_result_is_written_as_parquet(spark, raw_text, output):
    assert main(["list_malformed", raw_text, output, "--width", "11"], spark) == 0
    assert spark.read.parquet(output).count() == 15


def test_streaming_job_accepts_batch_files_option(spark, raw_text, output):
    assert main(["stream_counts", raw_text, output, "--batch-files", "1"], spark) == 0
    assert ("count_by_year", "2016", 5) in collect_sorted_rows(
        read_table(spark, output)
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert "source" in capsys.readouterr().out
