"""Read and write text files as DataFrames with one row per line."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradesift.functions.text import replace
from tradesift.operators.lookup import Lookup
from tradesift.operators.ranking import with_prefix_sum
from tradesift.sources.folders import folder_uri, get_mounted_path
from tradesift.sources.merging import merge_partitions
from tradesift.sources.versions import resolve_current_path, new_text_version

_WILDCARDS = frozenset("*?[{")
_BYTE_ORDER_MARK = "\ufeff"
_ROWS_PER_TASK = 2**33
_SPLIT_COLUMNS = ["file_name", "split_start", "split_length"]


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob into rows of ``line_id``, ``file_name`` and ``line``.

    Folders are read recursively, and ``file_name`` is relative to the source. Compressed files are
    decompressed, and a versioned output resolves to its current version. ``line_id`` is unique and
    increases within a file, but depends on the input splits; use ``read_numbered_text`` for ids
    that will be stored.
    """
    lines = _read_splits(spark, path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), "file_name", "line"
    )


def read_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_text``, with the ids and line numbers of ``number_split_lines``."""
    return number_split_lines(_read_splits(spark, path))


def line_and_split_columns(spark: SparkSession, path: str) -> list[Column]:
    """Return the file name, input split and line columns for a batch or streaming text read."""
    root = folder_uri(
        spark, "/".join(takewhile(_WILDCARDS.isdisjoint, path.split("/"))) or "."
    )
    encoded = F.substr("_metadata.file_path", F.lit(len(root) + 1))
    decoded = F.url_decode(replace(encoded, "+", "%2B"))
    return [
        F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        F.col("value").alias("line"),
    ]


def number_split_lines(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Add ``line_number`` (1-based within each file) and ``line_id`` (consecutive across files).

    Neither depends on the input splits. A separate scan counts the lines per split, so the lines
    themselves are never shuffled; the windows process only one row per split.
    """
    lines = lines.withColumn("row", F.monotonically_increasing_id())
    splits = lines.groupBy(*_SPLIT_COLUMNS).agg(
        F.count("*").alias("n"), F.min("row").alias("first_row")
    )
    splits = with_prefix_sum(splits, ["file_name"], [], "split_start", "n")
    splits = with_prefix_sum(
        splits.withColumnRenamed("before", "in_file"), [], [], _SPLIT_COLUMNS, "n"
    )
    split_error = F.raise_error(
        F.lit("the files were split differently when their lines were counted")
    )
    row_offset = F.col("row") - F.coalesce("first_row", split_error)
    return (
        Lookup(splits, _SPLIT_COLUMNS, frequency="n")
        .join(lines, "left")
        .select(
            (first_id + F.col("before") + row_offset).alias("line_id"),
            *[
                name
                for name in lines.columns
                if name not in ("row", *_SPLIT_COLUMNS[1:])
            ],
            (F.col("in_file") + row_offset + 1).alias("line_number"),
        )
    )


def write_text(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new folder, one file per partition.

    Readers strip a byte order mark (BOM) at the start of a file, so an extra one is prepended when
    a file's first line starts with that character.
    """
    line = F.col("line")
    line_with_bom = F.concat(F.lit(_BYTE_ORDER_MARK), line)
    lines.select(F.when(_needs_bom(line), line_with_bom).otherwise(line)).write.text(
        path
    )


def observe_verbatim(lines: DataFrame, observation: Observation) -> DataFrame:
    """Attach a ``verbatim`` metric that reports whether the lines will round-trip byte for byte.

    Readers treat a carriage return as a line break and may strip a byte order mark.
    """
    may_change = F.col("line").contains("\r") | F.col("line").startswith(
        _BYTE_ORDER_MARK
    )
    return lines.observe(observation, (F.count_if(may_change) == 0).alias("verbatim"))


def write_merged_text(
    lines: DataFrame, path: str, max_files: int = 1, verbatim: bool = False
) -> None:
    """Write lines from a file scan like ``write_text``, merged into at most ``max_files`` files.

    On a local or mounted file system, each task writes its own input split regardless of the file
    count. Other storage systems allow only one writer per file, so each file is written by one task.
    Set ``verbatim`` to skip a scan when the input is whole files that passed ``observe_verbatim``.
    """
    coalesced_df = coalesce_lines(lines, max_files)
    mounted_path = get_mounted_path(lines.sparkSession, path)
    if mounted_path is None or lines.rdd.getNumPartitions() <= max_files:
        write_text(coalesced_df, path)
        return
    line = F.coalesce("line", F.lit(""))
    line_bytes = F.concat(line, F.lit("\n")).cast("binary")
    encoded_df = lines.select(
        line_bytes.alias("text"), _needs_bom(line).alias("needs_mark")
    )
    merge_partitions(encoded_df, mounted_path, max_files, verbatim)


def replace_text(
    lines: DataFrame, root: str, max_files: int | None = None
) -> DataFrame:
    """Replace the contents of ``root/current`` with ``lines`` and read them back.

    If ``max_files`` is set, ``write_merged_text`` merges the output into at most that many files.
    """
    with new_text_version(lines.sparkSession, root) as version:
        if max_files is None:
            write_text(lines, version.path)
        else:
            write_merged_text(lines, version.path, max_files)
    return read_text(lines.sparkSession, root)


def coalesce_lines(lines: DataFrame, max_files: int = 1) -> DataFrame:
    """Coalesce lines into at most ``max_files`` partitions without a shuffle."""
    return lines.select("line").coalesce(max_files)


def _needs_bom(line: Column) -> Column:
    is_first_in_partition = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    return is_first_in_partition & line.startswith(_BYTE_ORDER_MARK)


def _read_splits(spark: SparkSession, path: str) -> DataFrame:
    path = resolve_current_path(spark, path)
    return spark.read.text(path, recursiveFileLookup=True).select(
        line_and_split_columns(spark, path)
    )
