"""Resolve and read job inputs.

A job's ``source`` is either a data folder containing named tables such as ``trade_lines.parquet``,
or a direct path to the input: text files, a Parquet table, or the output of another job.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.operators.cleaning import clean_lines
from tradesift.operators.ingest import compute_once
from tradesift.operators.quarantine import AREA_COLUMN, get_valid_records
from tradesift.operators.revisions import get_active_records
from tradesift.schema import FIELDS, TABLE_SCHEMAS
from tradesift.sources import record_table
from tradesift.sources.folders import (
    find_any_data_file,
    join_path,
    exists,
    glob_exists,
    size_in_bytes,
)
from tradesift.sources.tables import read_table
from tradesift.sources.text import read_numbered_text, read_text
from tradesift.sources.versions import resolve_current_path, get_current_version

# Below this size, cleaning an input partition is faster than shuffling it.
SPREAD_BYTES = 1024**2

# Beyond this many tasks per input partition, reading it takes longer than processing it.
_MAX_REPARTITION_FACTOR = 16


def require_input(spark: SparkSession, source: str) -> None:
    """Raise ``FileNotFoundError`` if nothing matches the path or glob pattern."""
    if not glob_exists(spark, source):
        raise FileNotFoundError(f"input does not exist: {source}")


def find_table_path(spark: SparkSession, source: str, table: str) -> str | None:
    """Return the path of a named table if ``source`` is a data folder that contains it."""
    path = join_path(source, f"{table}.parquet")
    if exists(spark, path):
        return path
    require_input(spark, source)
    return None


def is_text_source(spark: SparkSession, source: str, table: str) -> bool:
    """Return whether ``source`` is text files, not a table or a data folder with ``table``."""
    if find_table_path(spark, source, table) or source.rstrip("/").endswith(".parquet"):
        return False
    version = get_current_version(spark, source)
    if version:
        return version.schema is None
    return not (find_any_data_file(spark, source) or "").endswith(".parquet")


def read_named_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the named table if ``source`` is a data folder, otherwise the table at ``source``."""
    path = find_table_path(spark, source, table)
    if path:
        return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    if any(
        exists(spark, join_path(source, f"{name}.parquet")) for name in TABLE_SCHEMAS
    ):
        raise FileNotFoundError(f"the data folder {source} has no table {table}")
    if get_current_version(spark, source):
        return read_table(spark, source)
    return spark.read.parquet(source)


def read_lines(
    spark: SparkSession, source: str, table: str = "trade_lines"
) -> DataFrame:
    """Read lines and their source metadata from a stored table or from text files."""
    if is_text_source(spark, source, table):
        return read_text(spark, source)
    return read_named_table(spark, source, table)


def read_lines_with_stable_ids(
    spark: SparkSession, source: str, table: str = "trade_lines"
) -> DataFrame:
    """Like ``read_lines``, but with IDs that are stable across runs. Text needs an extra scan."""
    if is_text_source(spark, source, table):
        return read_numbered_text(spark, source).drop("line_number")
    return read_named_table(spark, source, table)


def fingerprint_input(
    spark: SparkSession, source: str, table: str = "trade_lines"
) -> str:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    path = find_table_path(spark, source, table) or resolve_current_path(spark, source)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_hash = F.sha2(
        F.concat_ws(" ", "path", "length", F.unix_millis("modificationTime")), 256
    )
    hash_sum = F.sum(F.conv(file_hash.substr(1, 16), 16, 10).cast("decimal(28)"))
    return str(files.agg(hash_sum).first()[0])


def ensure_parallelism(df: DataFrame, key: str = "line_id") -> DataFrame:
    """Repartition a scan across cores by a unique key if it has too few partitions, as with gzip.

    This is worthwhile before work that costs more than a shuffle, such as cleaning. Large inputs
    already have enough partitions and are returned unchanged.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if 2 * n_partitions > n_cores:
        return df
    n_bytes = sum(size_in_bytes(spark, unquote(file)) for file in df.inputFiles())
    if n_bytes <= n_partitions * SPREAD_BYTES:
        return df
    return df.repartition(min(n_cores, n_partitions * _MAX_REPARTITION_FACTOR), key)


def read_records(
    spark: SparkSession, source: str, spread_out: bool = False
) -> DataFrame:
    """Read typed records from source data or from the output of any load or merge job.

    Text input is cleaned on read. Records without a ``record_id`` fall back to their ``line_id``.
    ``spread_out`` applies ``ensure_parallelism`` to a plain table.
    """
    if is_text_source(spark, source, "trade_records"):
        records = compute_once(
            clean_lines(read_lines_with_stable_ids(spark, source)), *FIELDS
        )
    else:
        records = read_named_table(spark, source, "trade_records")
    if record_table.LAYER_COLUMN in records.columns:
        return get_active_records(record_table.read_state(spark, source))
    if AREA_COLUMN in records.columns:
        records = get_valid_records(records)
    records = with_record_id(records)
    return ensure_parallelism(records, "record_id") if spread_out else records


def with_record_id(records: DataFrame) -> DataFrame:
    """Use ``line_id`` as the ``record_id`` for records that lack one."""
    if {"record_id", "line_id"} <= set(records.columns):
        return records.withColumn("record_id", F.coalesce("record_id", "line_id"))
    return records.withColumnRenamed("line_id", "record_id")
