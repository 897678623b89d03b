"""Merge partitions into text files in parallel, with each task writing its own byte range.

Spark writes each file from a single task, so merging into one file would send every line through
that task. Instead, one scan measures the partitions to compute their file offsets, and a second
scan writes them at those offsets. No shuffle is needed, and task retries are idempotent.
Text that is copied verbatim skips the first scan, because the sizes come from its input files.
"""

import os
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.session import session_settings

# Maps a partition ID to (output file, start offset, exclusive end offset).
ByteRanges = Mapping[int, tuple[str, int, int]]

_PARALLELISM_SETTING = "spark.sql.leafNodeDefaultParallelism"


class _PartitionInfo(NamedTuple):
    number: int
    size: int
    needs_mark: bool = False


def merge_partitions(
    rows: DataFrame, folder: Path, files: int, verbatim: bool = False
) -> None:
    """Write a scan's rows to at most ``files`` files in a new folder mounted on all executors.

    ``text`` holds the bytes of a line, including its line break. ``needs_mark`` is set on a
    partition's first row if that row needs a byte order mark (BOM) when it starts a file.
    ``verbatim`` means that the rows are the complete content of text files, byte for byte.
    """
    spark = rows.sparkSession
    measure = (
        _measure_partitions_from_splits
        if verbatim and _reads_mounted_text(rows)
        else _measure_partitions_from_rows
    )
    # Pin the parallelism so both scans use the same splits, even if executors are added or removed.
    parallelism = spark.conf.get(_PARALLELISM_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_PARALLELISM_SETTING: parallelism}):
        ranges = _allocate_byte_ranges(measure(rows), folder, files)
        _fill_ranges(rows, ranges)
    _verify_ranges_written(ranges)
    (folder / "_SUCCESS").touch()


def _measure_partitions_from_rows(rows: DataFrame) -> list[_PartitionInfo]:
    """Scan the rows to get the size and BOM flag of each non-empty partition, ordered by ID."""
    sizes = rows.groupBy(F.spark_partition_id().alias("number")).agg(
        F.sum(F.octet_length("text")), F.max("needs_mark")
    )
    return sorted(_PartitionInfo(*row) for row in sizes.collect())


def _reads_mounted_text(rows: DataFrame) -> bool:
    """Return whether all input files are uncompressed text on a locally mounted file system."""
    return all(
        uri.startswith("file:") and uri.endswith(".txt") for uri in rows.inputFiles()
    )


def _measure_partitions_from_splits(rows: DataFrame) -> list[_PartitionInfo]:
    """Like ``_measure_partitions_from_rows``, but use Spark's planned splits instead of a scan."""
    partitions = []
    for partition in rows.rdd._jrdd.partitions():
        size = 0
        for split in partition.files():
            path = split.pathUri().getPath()
            start = split.start()
            size += _find_first_line_offset(
                path, start + split.length()
            ) - _find_first_line_offset(path, start)
        if size:
            partitions.append(_PartitionInfo(partition.index(), size))
    return partitions


def _find_first_line_offset(path: str, split_start: int) -> int:
    """Return the offset of a split's first line. A boundary line belongs to the previous split."""
    with open(path, "rb") as file:
        file.seek(split_start)
        return split_start + len(file.readline()) if split_start else 0


def _allocate_byte_ranges(
    partitions: Sequence[_PartitionInfo], folder: Path, files: int
) -> ByteRanges:
    """Assign partitions to files round-robin, and create each file at its final size."""
    folder.mkdir(parents=True)
    ranges = {}
    for file_index in range(min(files, len(partitions)) or 1):
        path = str(folder / f"part-{file_index:05d}-{uuid.uuid4()}.txt")
        file_partitions = partitions[file_index::files]
        with open(path, "xb") as file:
            end = (
                file.write(BOM_UTF8)
                if file_partitions and file_partitions[0].needs_mark
                else 0
            )
            for partition in file_partitions:
                ranges[partition.number] = path, end, end + partition.size
                end += partition.size
            file.truncate(end)
    return ranges


def _fill_ranges(rows: DataFrame, ranges: ByteRanges) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, offset, end = ranges.get(TaskContext.get().partitionId(), ("", 0, 0))
        for batch in filter(len, batches):
            lines = pa.ListArray.from_arrays([0, len(batch)], batch["text"])
            buffer = pc.binary_join(lines, pa.scalar(b"", batch["text"].type))[
                0
            ].as_buffer()
            if offset + buffer.size > end:
                raise RuntimeError(
                    "the input changed while it was merged: it has grown"
                )
            with open(os.open(path, os.O_WRONLY), "wb") as file:
                file.seek(offset)
                offset += file.write(buffer)
        if offset < end:
            raise RuntimeError("the input changed while it was merged: it has shrunk")
        return iter(())

    rows.select("text").mapInArrow(write_partition, "text binary").collect()


def _verify_ranges_written(ranges: ByteRanges) -> None:
    """Fail if a range lacks its trailing newline, e.g. on a mount that loses concurrent writes."""
    for path, start, end in ranges.values():
        with open(path, "rb") as file:
            file.seek(end - 1)
            if file.read(1) != b"\n":
                raise OSError(f"bytes {start} to {end} did not arrive in {path}")
