"""Tests for the table layout and rerun behaviour of the loading jobs."""

import random

import pyarrow.parquet as pq
import pytest

from tests.sample_lines import CLEANED_LINES, EXPECTED_COUNTERS, RAW_LINES
from tests.support import (
    SimulatedFailure,
    create_data_folder,
    make_line_rows,
    list_part_files,
    make_records,
    collect_sorted_rows,
    snapshot_folder,
    stop,
    create_text_folder,
)
from tradesift.operators.quarantine import get_quarantined_lines
from tradesift.plans import analytics, cleaning, loading
from tradesift.schema import FIELDS
from tradesift.session import session_settings
from tradesift.sources import folders
from tradesift.sources.figures import read_metrics
from tradesift.sources.inputs import read_records
from tradesift.sources.tables import read_table
from tradesift.sources.versions import resolve_current_path


def test_second_load_replaces_table(spark, raw_text, output):
    loading.load_typed_table(spark, raw_text, output)
    loaded_df = loading.load_typed_table(spark, raw_text, output)

    assert loaded_df.count() == EXPECTED_COUNTERS["EMITTED"]
    assert read_metrics(spark, output) == EXPECTED_COUNTERS
    assert (
        spark.read.parquet(f"{resolve_current_path(spark, output)}/year=2015").count()
        == 2
    )
    assert ("Chile", 2016, 0, 70, -70) in collect_sorted_rows(
        analytics.trade_balance(spark, output)
    )


def test_record_jobs_accept_raw_text_and_loaded_tables(spark, tmp_path, output):
    source = create_text_folder(tmp_path / "in", {"twice.csv": RAW_LINES * 2})
    loading.load_typed_table(spark, source, output)
    from_text_df = loading.drop_repeated_records(spark, source)

    assert [row.n_copies for row in from_text_df.collect()] == [2] * EXPECTED_COUNTERS[
        "EMITTED"
    ]
    assert collect_sorted_rows(
        loading.drop_repeated_records(spark, output)
    ) == collect_sorted_rows(from_text_df)


def test_clean_then_migrate_matches_direct_load(spark, small_data, output):
    cleaning.clean_transactions(spark, small_data, output)
    migrated_df = loading.migrate_archive(spark, output)
    loaded_df = loading.load_typed_table(spark, small_data)
    lossless_cols = ["year", "price", "weight", "amount"]
    assert collect_sorted_rows(
        migrated_df.select(lossless_cols)
    ) == collect_sorted_rows(loaded_df.select(lossless_cols))


def test_migration_quarantines_invalid_lines(spark, tmp_path, output):
    expected_statuses = {
        "": "PARSE_ERROR",
        RAW_LINES[0]: "BAD_YEAR",
        RAW_LINES[5]: "BAD_NUMBER",
        RAW_LINES[8]: "PARSE_ERROR",
    }
    source = create_text_folder(
        tmp_path / "in", {"old.txt": [*expected_statuses, CLEANED_LINES[7]]}
    )
    migrated_df = loading.migrate_archive(spark, source, output)

    assert collect_sorted_rows(migrated_df.select(*FIELDS)) == [
        (None, 2016, *[None] * 8)
    ]
    quarantined_rows = get_quarantined_lines(spark.read.parquet(output)).collect()
    assert {row.line: row.status for row in quarantined_rows} == expected_statuses
    assert sorted(row[:2] for row in quarantined_rows) == [
        (n, "old.txt") for n in range(4)
    ]


def test_reload_replaces_one_year_partition_and_is_idempotent(
    spark, tmp_path, output, monkeypatch
):
    source = create_data_folder(
        tmp_path / "data",
        trade_records=make_records(
            {"year": 2015}, {"year": 2016}, {"year": None}, {"year": 1999}
        ),
        trade_lines=make_line_rows({"new.csv": RAW_LINES}),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(loading, "replace_partition", stop)
        loading.reload_one_year(spark, source, output, year=2015)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(folders, "rename_new", stop)
        loading.reload_one_year(spark, source, output, year=2015)
    assert read_table(spark, output).count() == 4
    before = snapshot_folder(output)

    unchanged_years = [(2016, 1, 1, 100), (None, 1, 1, 100)]
    for _ in range(2):
        summary_df = loading.reload_one_year(spark, source, output, year=2015)
        assert collect_sorted_rows(summary_df) == [
            (1999, 1, 1, 100),
            (2015, 2, 1, 50),
            *unchanged_years,
        ]
    after = snapshot_folder(output)
    assert before.items() <= after.items()
    written_partitions = {
        path.parent.name for path in after.keys() - before if path.suffix == ".parquet"
    }
    assert written_partitions == {"year=2015"}

    final_summary_df = loading.reload_one_year(spark, source, output, year=1999)
    assert collect_sorted_rows(final_summary_df) == [(2015, 2, 1, 50), *unchanged_years]


def test_sort_writes_ordered_balanced_files_with_skewed_key(spark, tmp_path, output):
    rng = random.Random(1)
    rare_keys = [
        {
            "year": rng.choice([None, -1, 9, 10]),
            "country": rng.choice([None, " b", "ｚ", "𝐳"]),
        }
        for _ in range(200)
    ]
    rows = make_records(*rng.sample(rare_keys + [{}] * 800, 1000))
    source = create_data_folder(
        tmp_path / "data", trade_records=rng.sample(rows, len(rows))
    )
    positions_df = loading.sort_records(spark, source, output)

    rows.sort(key=lambda row: (row["year"] or -99, (row["country"] or "").encode()))
    parts = [pq.read_table(part).to_pylist() for part in list_part_files(output)]
    assert [row for part in parts for row in part] == rows
    assert max(map(len, parts)) < 300
    expected = {
        row["record_id"]: position for position, row in enumerate(rows, start=1)
    }
    assert {
        row.record_id: row.row_position for row in positions_df.collect()
    } == expected


def test_extract_applies_filter_parameters(spark, tmp_path, output):
    peru = {"country": " PERU\t", "flow": "import", "year": 2001, "price": None}
    rows = make_records(peru, {**peru, "unit": " "}, {**peru, "flow": "Re-Import"}, {})
    options = {
        "spellings": ["Peru"],
        "flow": "Import",
        "year": 2001,
        "required": ["unit", "year"],
    }
    source = create_data_folder(tmp_path / "data", trade_records=rows)
    loading.extract_country_flow_year(spark, source, output, **options)
    assert collect_sorted_rows(
        spark.read.parquet(output).select("record_id", "country")
    ) == [(1, " PERU\t")]


def test_record_ids_from_text_are_independent_of_input_splits(spark, tmp_path):
    source = create_text_folder(
        tmp_path / "in", {"b.csv": RAW_LINES * 9, "a.csv": RAW_LINES * 5}
    )
    expected = collect_sorted_rows(loading.load_typed_table(spark, source))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "900",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, split_conf):
        assert collect_sorted_rows(loading.load_typed_table(spark, source)) == expected


def test_record_ids_are_unique_after_reload(spark, raw_text, tmp_path, output):
    loading.load_typed_table(spark, raw_text, output)
    loading.reload_one_year(
        spark,
        create_text_folder(tmp_path / "new", {"a.csv": [RAW_LINES[2]] * 30}),
        output,
    )
    ids = [row.record_id for row in read_records(spark, output).collect()]
    assert len(set(ids) - {None}) == len(ids) == 32
