"""Tests for versioned outputs and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import (
    SimulatedFailure,
    create_data_folder,
    create_df,
    make_records,
    collect_sorted_rows,
)
from tradesift.sources.inputs import read_lines, read_records
from tradesift.sources.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    stage_as_parquet,
)
from tradesift.sources.tables import (
    read_table,
    replace_partition,
    replace_table,
    write_table_version,
)
from tradesift.sources.text import write_text
from tradesift.sources.versions import (
    resolve_current_path,
    new_version,
    list_superseded_folders,
)

SCHEMA = "name string, year int"


def test_reader_keeps_snapshot_when_table_is_replaced(spark, output):
    replace_table(create_df(spark, [("old", 1)], SCHEMA), output)
    snapshot_df = read_table(spark, output)
    replace_table(create_df(spark, [("new", 1)], SCHEMA), output)
    assert collect_sorted_rows(snapshot_df) == [("old", 1)]
    assert collect_sorted_rows(read_table(spark, output)) == [("new", 1)]


def test_uncommitted_version_is_not_visible(spark, output):
    replace_table(create_df(spark, [("old", 1)], SCHEMA), output)
    with pytest.raises(SimulatedFailure), new_version(spark, output) as version:
        write_table_version(version, create_df(spark, [("new", 1)], SCHEMA))
        assert collect_sorted_rows(read_table(spark, output)) == [("old", 1)]
        assert list_superseded_folders(spark, output) == []
        raise SimulatedFailure
    assert collect_sorted_rows(read_table(spark, output)) == [("old", 1)]


def test_read_lines_fails_until_first_version_is_committed(spark, output):
    with new_version(spark, output) as version:
        write_text(create_df(spark, [("a",)], "line string"), version.path)
        with pytest.raises(FileNotFoundError, match="no run has finished"):
            read_lines(spark, output)
    assert read_lines(spark, output).count() == 1


def test_second_concurrent_commit_fails(spark, output):
    with pytest.raises(FileExistsError), new_version(spark, output) as pending_version:
        write_table_version(pending_version, create_df(spark, [("slower", 1)], SCHEMA))
        replace_table(create_df(spark, [("faster", 1)], SCHEMA), output)
    assert collect_sorted_rows(read_table(spark, output)) == [("faster", 1)]


def test_folder_is_superseded_when_none_of_its_partitions_are_referenced(spark, output):
    replace_table(create_df(spark, [("a", 1), ("b", 2)], SCHEMA), output, "year")
    first_version_path = resolve_current_path(spark, output)
    replace_partition(
        create_df(spark, [("c", 1), ("ignored", 2)], SCHEMA), output, "year", 1
    )
    assert collect_sorted_rows(read_table(spark, output)) == [("b", 2), ("c", 1)]
    assert list_superseded_folders(spark, output) == []

    replace_partition(create_df(spark, [], SCHEMA), output, "year", 2)
    assert collect_sorted_rows(read_table(spark, output)) == [("c", 1)]
    assert list_superseded_folders(spark, output) == [first_version_path]


def test_replace_partition_rejects_unpartitioned_table(spark, output):
    replace_table(create_df(spark, [("a", 1)], SCHEMA), output)
    with pytest.raises(ValueError, match="not partitioned by year"):
        replace_partition(create_df(spark, [("b", 2)], SCHEMA), output, "year", 2)


def test_read_records_fails_when_table_is_missing_from_data_folder(spark, tmp_path):
    folder = create_data_folder(tmp_path)
    (Path(folder) / "trade_records.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="no table trade_records"):
        read_records(spark, folder)


def test_glob_matching_marker_files_is_read_as_table(spark, output):
    create_df(spark, make_records({}), "trade_records").write.parquet(output)
    assert read_records(spark, f"{output}/*").count() == 1


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    files = stage_as_parquet(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(get_shared_folder(spark)).path in file for file in files
    )


def test_cluster_requires_and_uses_configured_shared_folder():
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=mock_context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert (
        [get_shared_folder(configured_spark)] == checkpoint_dirs == ["hdfs:///shared"]
    )
