"""Tests for merging text into a small number of files using parallel tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.sample_lines import CLEANED_LINES, RAW_LINES
from tests.support import (
    create_data_folder,
    make_line_rows,
    list_part_files,
    collect_sorted_rows,
    create_text_folder,
    read_output_lines,
)
from tradesift.plans import cleaning, steps
from tradesift.plans.files import AuditError, compact_files
from tradesift.session import session_settings
from tradesift.sources import merging
from tradesift.sources.text import (
    coalesce_lines,
    read_text,
    write_merged_text,
    write_text,
)
from tradesift.sources.versions import resolve_current_path

SPLIT_BYTES = 2**14
COPIES = 300


@contextmanager
def rows_per_task(spark) -> Iterator[list[int]]:
    """Run a block with small input splits; on exit, fill the yielded list with rows read per task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
        ):
            yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = status_store.taskList(stage_id, 0, 1000).iterator()
            while tasks.hasNext():
                metrics = tasks.next().taskMetrics().get()
                shuffle_records_read = metrics.shuffleReadMetrics().recordsRead()
                row_counts.append(
                    metrics.inputMetrics().recordsRead() + shuffle_records_read
                )


def create_partitioned_df(spark, partitions):
    """Create a DataFrame of lines with exactly the given partitions."""
    lines_rdd = spark.sparkContext.parallelize(partitions, len(partitions)).flatMap(zip)
    return spark.createDataFrame(lines_rdd, "line string")


@pytest.fixture
def deliveries(tmp_path) -> str:
    return create_text_folder(
        tmp_path / "in", {f"{i}.csv": RAW_LINES * (COPIES // 3) for i in range(3)}
    )


def test_merge_and_audit_distribute_reads_across_tasks(spark, deliveries, output):
    with rows_per_task(spark) as row_counts:
        audit = cleaning.clean_merge_audit(spark, deliveries, output).first()

    merged_path = resolve_current_path(spark, output)
    assert len(list_part_files(merged_path)) == 1
    assert sorted(read_output_lines(merged_path)) == sorted(CLEANED_LINES * COPIES)
    assert (audit.n_lines, audit.ok) == (len(CLEANED_LINES) * COPIES, True)
    assert 0 < max(row_counts) < audit.n_lines / 5


def test_merge_and_audit_each_scan_cleaned_text_once(spark, deliveries, output):
    with rows_per_task(spark) as row_counts:
        cleaning.clean_merge_audit(spark, deliveries, output)
    assert sum(row_counts) // COPIES == len(RAW_LINES) + 2 * len(CLEANED_LINES)


@pytest.mark.parametrize("split_bytes", [1, 2, 5, 16])
def test_verbatim_merge_matches_scanned_merge_for_any_split_size(
    spark, tmp_path, split_bytes
):
    content = {
        "a.txt": ["", "ab", "é😀 long", "c"],
        "b é+100%.txt": ["d", ""],
        "c.txt": [],
    }
    parts_path = create_text_folder(tmp_path / "parts", content)
    split_conf = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": 0,
        "minPartitionNum": 1,
    }
    with session_settings(
        spark,
        {f"spark.sql.files.{key}": str(value) for key, value in split_conf.items()},
    ):
        write_merged_text(read_text(spark, parts_path), f"{tmp_path}/scanned")
        write_merged_text(
            read_text(spark, parts_path), f"{tmp_path}/verbatim", verbatim=True
        )
    assert len(read_output_lines(tmp_path / "verbatim")) == 6
    assert read_output_lines(tmp_path / "verbatim") == read_output_lines(
        tmp_path / "scanned"
    )


@pytest.mark.parametrize(
    "store, compression", [("viewfs://parts/store", None), (None, "gzip")]
)
def test_sizing_falls_back_to_scan_for_unmounted_or_compressed_parts(
    spark, tmp_path, store, compression
):
    mount_key = "fs.viewfs.mounttable.parts.link./store"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    parts_path = f"{store or tmp_path}/parts"
    create_partitioned_df(spark, [["a"], ["b"]]).write.text(parts_path, compression)
    write_merged_text(read_text(spark, parts_path), f"{tmp_path}/merged", verbatim=True)
    assert sorted(read_output_lines(tmp_path / "merged")) == ["a", "b"]


# Synthetic edge-case lines.
@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_merge_handles_null_lines_duplicate_ids_and_byte_order_marks(
    spark, tmp_path, output, mark
):
    lines = make_line_rows({None: [mark + CLEANED_LINES[0], None, ""]}) * 1000
    source = create_data_folder(tmp_path / "data", trade_lines=lines)
    with rows_per_task(spark):
        audit_df = cleaning.clean_merge_audit(spark, source, output, files=2)
    merged_path = resolve_current_path(spark, output)
    assert collect_sorted_rows(audit_df) == [(0, 0, 1000, 1000, 1000, 0, True)]
    assert len(list_part_files(merged_path)) == 2
    assert (
        collect_sorted_rows(read_text(spark, merged_path).select("line"))
        == [(mark + CLEANED_LINES[0],)] * 1000
    )


# Synthetic malformed lines.
@pytest.mark.parametrize("line_break", ["\n", "\r", "\r\n"])
def test_line_break_within_field_fails_audit(spark, tmp_path, output, line_break):
    lines = make_line_rows(
        {"a.csv": [CLEANED_LINES[0].replace("Horses", f"Hor{line_break}ses")] * 1000}
    )
    source = create_data_folder(tmp_path / "data", trade_lines=lines)
    with rows_per_task(spark), pytest.raises(AuditError, match="2000 of 2000 lines"):
        cleaning.clean_merge_audit(spark, source, output)


@pytest.mark.parametrize(
    "job, lines", [(steps.compact_parts, CLEANED_LINES), (compact_files, RAW_LINES)]
)
def test_compaction_distributes_reads_across_tasks(
    spark, deliveries, output, job, lines
):
    with rows_per_task(spark) as row_counts:
        result_lines = [row.line for row in job(spark, deliveries, output).collect()]

    merged_path = resolve_current_path(spark, output)
    assert len(list_part_files(merged_path)) == 1
    assert (
        sorted(result_lines)
        == sorted(read_output_lines(merged_path))
        == sorted(lines * COPIES)
    )
    assert 0 < max(row_counts) < len(result_lines) / 5


# Synthetic edge-case lines.
@pytest.mark.parametrize(
    "partitions",
    [
        [["a", "", None], [], [' é;"😀\t', "a"], ["b\r\nc", "\0"]],
        [[], ["\ufeffa", "\ufeffb"], ["\ufeffc"]],
        [["a", "\ufeffb"], ["\ufeffc"]],
        [[], []],
    ],
)
def test_parallel_write_is_byte_identical_to_single_task_write(
    spark, tmp_path, partitions
):
    lines_df = create_partitioned_df(spark, partitions)
    serial_path = tmp_path / "one"
    parallel_path = tmp_path / "many é+100%"
    write_text(coalesce_lines(lines_df), str(serial_path))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_merged_text(lines_df, f"file://{parallel_path}")

    (expected_file,), (merged_file,) = list_part_files(serial_path), list_part_files(
        parallel_path
    )
    assert merged_file.read_bytes() == expected_file.read_bytes()
    assert (parallel_path / "_SUCCESS").exists()


@pytest.mark.parametrize("files, expected", [(2, 2), (4, 3)])
def test_merged_files_round_trip(spark, output, files, expected):
    lines_df = create_partitioned_df(
        spark, [[], ["\ufeffa"], ["\ufeffb", ""], [], ["\ufeffc"]]
    )
    write_merged_text(lines_df, output, files)
    assert len(list_part_files(output)) == expected
    assert collect_sorted_rows(
        read_text(spark, output).select("line")
    ) == collect_sorted_rows(lines_df)


def test_merge_writes_single_file_to_unmounted_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.merging.link./store"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    write_merged_text(
        create_partitioned_df(spark, [["a"], ["b"]]), "viewfs://merging/store/merged"
    )
    assert len(list_part_files(tmp_path / "merged")) == 1
    assert read_output_lines(tmp_path / "merged") == ["a", "b"]


@pytest.mark.parametrize(
    "later", [[["aa"], ["b"], []], [["a"], [], []], [["a"], ["b"], ["c"]]]
)
def test_merge_fails_when_input_changes_between_scans(
    spark, output, monkeypatch, later
):
    fill_ranges = merging._fill_ranges
    changed_df = create_partitioned_df(spark, later).selectExpr(
        "binary(line || chr(10)) AS text"
    )
    monkeypatch.setattr(
        merging, "_fill_ranges", lambda df, ranges: fill_ranges(changed_df, ranges)
    )
    with pytest.raises(PythonException, match="the input changed"):
        write_merged_text(create_partitioned_df(spark, [["a"], ["b"], []]), output)


def test_task_retries_are_idempotent(spark, output, monkeypatch):
    fill_ranges = merging._fill_ranges
    monkeypatch.setattr(
        merging, "_fill_ranges", lambda *args: (fill_ranges(*args), fill_ranges(*args))
    )
    write_merged_text(create_partitioned_df(spark, [["a", "b"], ["c"]]), output)
    assert read_output_lines(output) == ["a", "b", "c"]


def test_merge_with_lost_writes_is_not_published(
    spark, raw_text, deliveries, output, monkeypatch
):
    cleaning.clean_merge_audit(spark, raw_text, output)
    monkeypatch.setattr(merging, "_fill_ranges", lambda df, ranges: None)
    with pytest.raises(OSError, match="did not arrive"):
        cleaning.clean_merge_audit(spark, deliveries, output)
    assert read_output_lines(resolve_current_path(spark, output)) == CLEANED_LINES
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "_versions",
        "current",
    ]
