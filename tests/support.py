"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tradesift.crosscheck import load_duckdb_sql
from tradesift.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Synthetic record used as the baseline for test data.
DEFAULT_RECORD = {
    "country": "Brazil",
    "year": 2016,
    "commodity_code": "010111",
    "commodity": "Horses",
    "flow": "Export",
    "price": 100.0,
    "weight": 10.0,
    "unit": "Items",
    "amount": 4.0,
    "category": "01_live",
}


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


def stop(*arguments, **options):
    """Raise ``SimulatedFailure``. Patch this over the step where a run should fail."""
    raise SimulatedFailure


def create_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from dicts or tuples and a schema like ``id bigint, name string``."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    """Create a multi-partition DataFrame. ``schema`` is a DDL string or an input table name."""
    table = create_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(table).repartition(3)


def make_records(*overrides: dict) -> list[dict]:
    """Build records with sequential IDs by applying each override to ``DEFAULT_RECORD``."""
    return [
        {
            "record_id": record_id,
            **DEFAULT_RECORD,
            "loaded_at": datetime(2017, 1, 1),
            **override,
        }
        for record_id, override in enumerate(overrides, start=1)
    ]


def make_revision(revision_id: int, record_id: int, month: int, **overrides) -> dict:
    """Build a revision from ``DEFAULT_RECORD`` and overrides, dated the first of ``month``."""
    return {
        "revision_id": revision_id,
        "record_id": record_id,
        "revised_at": datetime(2017, month, 1),
        "withdrawn": False,
        **DEFAULT_RECORD,
        **overrides,
    }


def make_line_rows(files: dict[str, Iterable[str]], first_id: int = 1) -> list[dict]:
    """Build rows for a lines table from a mapping of file names to lines."""
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {
            "line_id": line_id,
            "file_name": name,
            "sent_at": datetime(2017, 1, 1),
            "line": line,
        }
        for line_id, (name, line) in enumerate(lines, start=first_id)
    ]


def create_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def create_text_folder(folder: Path, files: dict[str, Iterable[str]]) -> str:
    """Write text files to ``folder`` from a mapping of file names to lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def list_part_files(folder: str | Path) -> list[Path]:
    """List the Spark part files in ``folder``, sorted by name."""
    return sorted(Path(folder).glob("part-*"))


def read_output_lines(folder: str | Path) -> list[str]:
    """Read the lines of all text part files in file name order."""
    return (
        b"".join(part.read_bytes() for part in list_part_files(folder))
        .decode()
        .split("\n")[:-1]
    )


def snapshot_folder(folder: str | Path) -> dict[Path, bytes]:
    """Return the contents of every file under ``folder``, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


@contextmanager
def rows_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, filled on exit with the input row count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        store.lastStageAttempt, {stage for job in jobs for stage in job.stageIds}
    ):
        if stage.numCompleteTasks():
            counts.append(stage.inputRecords())


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``df`` has the same columns and rows as the named cross-check query."""
    expected = run_sql(data_dir, load_duckdb_sql(query_name))
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match as multisets, with a float tolerance to allow for summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
