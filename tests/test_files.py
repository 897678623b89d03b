"""Tests for reading, compacting and exporting text files."""

import gzip
import math
from pathlib import Path

import pytest

from tests.sample_lines import RAW_LINES
from tests.support import (
    create_data_folder,
    list_part_files,
    make_records,
    collect_sorted_rows,
    snapshot_folder,
    create_text_folder,
    read_output_lines,
)
from tradesift.plans import cleaning, files
from tradesift.session import session_settings
from tradesift.sources import inputs
from tradesift.sources.inputs import read_lines
from tradesift.sources.versions import resolve_current_path, list_superseded_folders


def test_malformed_line_numbers_are_one_based(spark, raw_text):
    malformed_df = files.list_malformed(spark, raw_text).select(
        "line_number", "n_fields"
    )
    assert sorted(collect_sorted_rows(malformed_df)) == [
        (8, 11),
        (9, 11),
        (10, 3),
        (15, 0),
        (16, 1),
    ]


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    line_counts = {"long.txt": 3000, "other.txt": 1234, "short.txt": 3}
    content = {
        name: map(str, range(1, count + 1)) for name, count in line_counts.items()
    }
    source = create_text_folder(tmp_path / "in", content)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, split_conf):
        assert read_lines(spark, source).rdd.getNumPartitions() > 10
        actual = collect_sorted_rows(files.scan_lines(spark, source))

    expected = [
        (name, i, str(i))
        for name in line_counts
        for i in range(1, line_counts[name] + 1)
    ]
    assert sorted(actual) == expected


def test_reads_single_files_globs_and_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"one\r\ntwo")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"three\n"))

    def collect_lines(path):
        return {row.line for row in read_lines(spark, f"{tmp_path}/{path}").collect()}

    assert collect_lines("a.csv") == {"one", "two"}
    assert collect_lines("*.csv*") == {"one", "two", "three"}


def test_same_named_files_in_different_folders_are_numbered_separately(spark, tmp_path):
    for day in ("day=1", "day=2"):
        create_text_folder(tmp_path / day, {"delivery.csv": ["only line"]})
    for source in (str(tmp_path), f"{tmp_path}/*"):
        assert [
            row.line_number for row in files.scan_lines(spark, source).collect()
        ] == [1, 1]


def test_large_unsplittable_file_is_repartitioned(spark, tmp_path, monkeypatch):
    path = tmp_path / "one [piece 100%.gz"
    path.write_bytes(gzip.compress("\n".join(RAW_LINES * 10).encode()))
    lines_df = read_lines(spark, str(tmp_path))
    assert inputs.ensure_parallelism(lines_df) is lines_df

    monkeypatch.setattr(inputs, "SPREAD_BYTES", 10)
    cores = spark.sparkContext.defaultParallelism
    assert inputs.ensure_parallelism(lines_df).rdd.getNumPartitions() == min(cores, 16)
    assert collect_sorted_rows(
        inputs.ensure_parallelism(lines_df)
    ) == collect_sorted_rows(lines_df)


def test_failed_audit_raises_only_in_strict_mode(spark, raw_text):
    assert collect_sorted_rows(files.audit_width(spark, raw_text)) == [(17, 5, False)]
    with pytest.raises(files.AuditError, match="5 of 17"):
        files.audit_width(spark, raw_text, strict=True)


def test_compaction_preserves_all_lines_and_source_files(spark, tmp_path, output):
    source = create_text_folder(
        tmp_path / "in", {f"{i}.txt": RAW_LINES for i in range(40)}
    )
    before = snapshot_folder(source)
    for options, expected in [({"files": 4}, 4), ({}, 1)]:
        files.compact_files(spark, source, output, **options)
        merged_path = resolve_current_path(spark, output)
        assert len(list_part_files(merged_path)) == expected
        assert sorted(read_output_lines(merged_path)) == sorted(RAW_LINES * 40)
    assert read_lines(spark, output).count() == 40 * len(RAW_LINES)
    assert snapshot_folder(source) == before


def test_recursive_read_preserves_file_names(spark, tmp_path):
    names = ["100%.csv", "a b.csv", "c+d%2B.csv", "é.csv"]
    source = create_text_folder(tmp_path / "in é+%", {"top.csv": [RAW_LINES[2]]})
    create_text_folder(Path(source) / "2017 01", dict.fromkeys(names, [RAW_LINES[2]]))

    def collect_file_names(path):
        return sorted(row.file_name for row in files.scan_lines(spark, path).collect())

    assert collect_file_names(source) == [
        *[f"2017 01/{name}" for name in names],
        "top.csv",
    ]
    assert collect_file_names(f"{source}/2017 01/a b.csv") == ["a b.csv"]
    assert collect_file_names(f"file://{source}/*/a*") == ["2017 01/a b.csv"]
    assert cleaning.clean_merge_audit(spark, source).first().n_lines == 5


def test_reading_current_path_returns_only_latest_run(spark, tmp_path, output):
    for i, lines in enumerate([["a", "b"], ["c"], [], ["d", "d"]]):
        files.compact_files(
            spark, create_text_folder(tmp_path / str(i), {"x.txt": lines}), output
        )
        assert [
            row.value for row in spark.read.text(f"{output}/current").collect()
        ] == lines
        assert len(list_superseded_folders(spark, output)) == i


def test_unmanaged_current_folder_is_not_overwritten(spark, raw_text, output):
    create_text_folder(Path(output) / "current", {"notes.txt": ["not ours"]})
    before = snapshot_folder(output)
    with pytest.raises(FileExistsError):
        files.compact_files(spark, raw_text, output)
    assert snapshot_folder(output) == before


def test_compaction_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [{"line_id": i, "file_name": "a", "line": "\ufeffx"} for i in range(2)]
    merged_df = files.compact_files(
        spark, create_data_folder(tmp_path / "data", archive_lines=lines)
    )
    assert collect_sorted_rows(merged_df) == [("\ufeffx",)] * 2


def test_export_replaces_previous_output_and_preserves_unmanaged_files(
    spark, tmp_path, output
):
    create_text_folder(Path(output), {"notes.txt": ["not ours"]})
    edge_case = {
        "commodity": ' 5" nails;\r\nsteel ',
        "unit": '""',
        "price": math.nan,
        "amount": -1.0,
    }
    for i, rows in enumerate(
        [make_records({}, {}), make_records(edge_case, {"year": 1899})]
    ):
        files.export_clean_text(
            spark, create_data_folder(tmp_path / str(i), trade_records=rows), output
        )

    assert read_output_lines(resolve_current_path(spark, output)) == [
        "Brazil;2016;010111;5 nails   steel;Export;-1;10.0;Unknown;-1.0;01_live"
    ]
    assert (Path(output) / "notes.txt").exists()
