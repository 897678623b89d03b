"""Tests for the eight text reports, run individually and as a combined workflow."""

from pathlib import Path

import pytest

from tests.sample_lines import CLEANED_LINES, RAW_LINES, EXPECTED_RAW_REPORTS
from tests.support import (
    SimulatedFailure,
    create_data_folder,
    make_line_rows,
    list_part_files,
    make_records,
    collect_sorted_rows,
    rows_per_stage,
    snapshot_folder,
    create_text_folder,
    read_output_lines,
)
from tradesift.plans import fires, reports, steps, workflows
from tradesift.plans.files import AuditError
from tradesift.session import session_settings
from tradesift.sources.figures import read_metrics
from tradesift.sources.layouts import write_report


@pytest.mark.parametrize("name", EXPECTED_RAW_REPORTS)
def test_report_matches_layout_and_is_not_overwritten(spark, raw_text, output, name):
    job = getattr(reports, name)
    assert job(spark, raw_text, output).count() == len(EXPECTED_RAW_REPORTS[name])
    with pytest.raises(FileExistsError):
        job(spark, raw_text, output)
    assert read_output_lines(output) == EXPECTED_RAW_REPORTS[name]


def test_reports_accept_custom_country_year_and_labels(spark, raw_text, output):
    count_df = reports.count_for_country(
        spark, raw_text, spellings=["CHILE"], label="Chile"
    )
    reports.price_extremes(
        spark,
        raw_text,
        output,
        spellings=["chile"],
        year=1899,
        min_label="low",
        max_label="high",
    )
    assert collect_sorted_rows(count_df) == [("Chile", 1)]
    assert read_output_lines(output) == [
        f"{label}\t{RAW_LINES[10]}\tprice=1.00" for label in ("low", "high")
    ]


def test_multi_file_report_is_sorted_by_key(spark, tmp_path, output):
    keys = [
        (year, name)
        for year in (-5, 9, 10, 2016)
        for name in ("Z", "a", "é", "ｚ", "𝐳")
    ]
    lines = [f"{country};{year};;;;;;;2e7;" for year, country in reversed(keys)]
    source = create_text_folder(tmp_path / "in", {"lines.csv": lines})
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reports.amount_range_by_year_country(spark, source, output)

    assert len(list_part_files(output)) > 1
    assert read_output_lines(output) == [
        f"{y},{name}\tMin: 2.0E7 | Max: 2.0E7" for y, name in keys
    ]
    assert [
        row[:2] for row in steps.ordered_result(spark, source, limit=7).collect()
    ] == keys[:7]


def test_combined_raw_reports_match_individual_reports(spark, raw_text, output):
    lines_df = workflows.write_raw_reports(spark, raw_text, output)

    assert {
        name: read_output_lines(f"{output}/{name}") for name in EXPECTED_RAW_REPORTS
    } == EXPECTED_RAW_REPORTS
    expected = [
        (name, line)
        for name in EXPECTED_RAW_REPORTS
        for line in EXPECTED_RAW_REPORTS[name]
    ]
    assert sorted(collect_sorted_rows(lines_df)) == sorted(expected)


def test_reports_from_cleaned_text_include_fill_value_in_average(
    spark, raw_text, output
):
    workflows.clean_then_report(spark, raw_text, output)

    assert read_output_lines(f"{output}/cleaned") == CLEANED_LINES
    assert read_output_lines(f"{output}/avg_price_by_year")[0] == "2015\t24.50\tcount=2"
    assert read_output_lines(f"{output}/price_extremes")[0].endswith(
        f"\t{CLEANED_LINES[8]}\tprice=7.00"
    )
    assert "Unknown\t1" in read_output_lines(f"{output}/count_by_flow")


def test_rerun_writes_only_missing_reports(spark, raw_text, output, monkeypatch):
    def fail_on_count_by_year(result, layout, path):
        if path.endswith("count_by_year"):
            raise SimulatedFailure
        write_report(result, layout, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(workflows, "write_report", fail_on_count_by_year)
        workflows.clean_then_report(spark, raw_text, output)
    before = snapshot_folder(output)
    workflows.clean_then_report(spark, raw_text, output)

    assert before.items() <= snapshot_folder(output).items()
    assert {path.parent.name for path in snapshot_folder(output).keys() - before} == {
        "count_by_year"
    }
    assert read_output_lines(f"{output}/count_by_year") == ["2015\t2", "2016\t8"]


def test_rerun_with_different_input_does_not_reuse_cleaned_text(
    spark, raw_text, tmp_path, output
):
    workflows.clean_then_report(spark, raw_text, output)
    with pytest.raises(FileExistsError, match="other arguments"):
        workflows.clean_then_report(
            spark, create_text_folder(tmp_path / "next", {"a.csv": []}), output
        )


def test_rerun_fails_after_new_input_files_arrive(spark, raw_text, output):
    workflows.clean_then_report(spark, raw_text, output)
    create_text_folder(Path(raw_text) / "later", {"more.csv": CLEANED_LINES})
    with pytest.raises(FileExistsError, match="input files"):
        workflows.clean_then_report(spark, raw_text, output)


def test_no_report_runs_after_failed_audit(spark, raw_text, output):
    create_text_folder(
        Path(output) / "cleaned", {"part-0.txt": [CLEANED_LINES[0], "cut;short"]}
    )
    with pytest.raises(AuditError):
        workflows.clean_then_report(spark, raw_text, output)
    assert [path.name for path in Path(output).iterdir() if path.is_dir()] == [
        "cleaned"
    ]


def test_audit_does_not_trigger_extra_scan(spark, raw_text, output):
    with rows_per_stage(spark) as counts:
        workflows.clean_then_report(spark, raw_text, output).collect()
    assert sorted(n for n in counts if n > 1) == [
        len(CLEANED_LINES),
        len(CLEANED_LINES),
        len(RAW_LINES),
    ]


def test_returned_reports_are_not_recomputed(spark, raw_text, output):
    result_df = workflows.clean_then_report(spark, raw_text, output)
    with rows_per_stage(spark) as counts:
        assert {row.report for row in result_df.collect()} == set(EXPECTED_RAW_REPORTS)
    assert counts == [0]


@pytest.mark.parametrize("merged", ["true", "false"])
def test_cached_reports_are_sorted_with_or_without_coalescing(
    spark, tmp_path, output, merged
):
    keys = [
        (year, name)
        for year in (1999, 2015, 2016)
        for name in ("Z", "a", "é", "ｚ", "𝐳")
    ]
    lines = [f"{country};{year};;;;;;;2e7;" for year, country in reversed(keys)]
    source = create_text_folder(tmp_path / "in", {"lines.csv": lines})
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merged}
    ):
        workflows.clean_then_report(spark, source, output)

    report_path = f"{output}/amount_range_by_year_country"
    assert (len(list_part_files(report_path)) == 1) == (merged == "true")
    assert read_output_lines(report_path) == [
        f"{y},{name}\tMin: 2.0E7 | Max: 2.0E7" for y, name in keys
    ]


# The malformed lines are synthetic test data.
@pytest.mark.parametrize("sound", [CLEANED_LINES, []])
def test_audit_counts_short_long_and_empty_lines(spark, raw_text, output, sound):
    malformed_lines = ["cut;short", f"{CLEANED_LINES[0]};more", ""]
    create_text_folder(
        Path(output) / "cleaned", {"part-0.txt": sound, "part-1.txt": malformed_lines}
    )
    with pytest.raises(AuditError, match=f"^3 of {len(sound) + 3} lines"):
        workflows.clean_then_report(spark, raw_text, output)
    assert [path.name for path in Path(output).iterdir() if path.is_dir()] == [
        "cleaned"
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_reports_skip_null_and_empty_lines_and_count_duplicates(
    spark, tmp_path, output, copies
):
    lines = (
        make_line_rows({None: [None, ""]})
        + make_line_rows({"a.csv": [RAW_LINES[2]]}) * copies
    )
    source = create_data_folder(tmp_path / "data", trade_lines=lines)
    rows = collect_sorted_rows(workflows.clean_then_report(spark, source, output))

    assert len(rows) == (9 if copies else 0)
    assert all((Path(output) / name).is_dir() for name in EXPECTED_RAW_REPORTS)
    assert read_output_lines(f"{output}/count_by_year") == (
        ["2016\t2"] if copies else []
    )


def test_reports_from_records_exclude_nulls(spark, tmp_path, output):
    chile = {"country": " Chile", "year": 2001, "flow": "IMPORT"}
    rows = make_records(
        chile, {**chile, "price": None}, {**chile, "price": 50.0, "flow": None}, {}
    )
    source = create_data_folder(tmp_path / "data", trade_records=rows)
    options = {"spellings": ["chile"], "flow": "import", "year": 2001}
    workflows.all_reports_from_table(spark, source, output, **options)

    assert {path.name for path in Path(output).iterdir()} == set(EXPECTED_RAW_REPORTS)
    assert read_output_lines(f"{output}/avg_price_by_year") == ["2001\t75.00\tcount=2"]
    assert read_output_lines(f"{output}/avg_export_price_by_year") == [
        "2001\t100.00 (count=1)"
    ]
    assert read_output_lines(f"{output}/count_by_flow") == ["Export\t1", "IMPORT\t2"]


def test_fire_reports_and_table(spark, tmp_path):
    lines = [
        "X,Y,month,day,FFMC,DMC,DC,ISI,temp,RH,wind,rain,area",
        "1,2,mar,fri,1,1,1,1,8,50,6.5,0,0",
        "1,2,MAR,fri,1,1,1,1,10,50,2,0,12.5",
        "1,2,aug,fri,1,1,1,1,30,50,,0,0",
        "",
    ]
    source = create_text_folder(tmp_path / "in", {"fires.csv": lines})
    fires.fire_avg_temperature(spark, source, f"{tmp_path}/means")
    fires.fire_monthly_ranges(spark, source, f"{tmp_path}/ranges")
    fires.fire_load_table(spark, source, f"{tmp_path}/table")

    assert read_output_lines(tmp_path / "means") == [
        "all\t16.00\tcount=3",
        "aug\t30.00\tcount=1",
        "mar\t9.00\tcount=2",
    ]
    assert read_output_lines(tmp_path / "ranges") == [
        "aug\ttemperature=30.0..30.0\twind=\tarea=0.0..0.0\tcount=1",
        "mar\ttemperature=8.0..10.0\twind=2.0..6.5\tarea=0.0..12.5\tcount=2",
    ]
    assert read_metrics(spark, f"{tmp_path}/table") == {"loaded": 3, "rejected": 1}
