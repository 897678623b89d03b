"""Hadoop FileSystem helpers for folders and small files on local disks, HDFS and object stores."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark ignores files and folders whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def folder_uri(spark: SparkSession, path: str) -> str:
    """Return the encoded URI of a folder, or of a file's parent folder, with a trailing slash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    folder = fs.makeQualified(hadoop_path)
    if fs.getFileStatus(folder).isFile():
        folder = folder.getParent()
    return join_path(
        _resolve_hadoop_path(spark, folder.toString())[1].toUri().toString(), ""
    )


def get_mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local file system path, or None for remote storage such as HDFS or S3."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_name(spark: SparkSession, folder: str) -> str | None:
    """Return the name that sorts last in a folder, if any. The listing stays in the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, "*"))
    sorted_entries = fs.globStatus(hadoop_path)
    return (
        sorted_entries[len(sorted_entries) - 1].getPath().getName()
        if sorted_entries
        else None
    )


def find_any_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of any file Spark would read at a path or glob, without a full listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def iter_file_names(status: JavaObject) -> Iterator[str]:
        if status.isFile():
            yield status.getPath().getName()
            return
        entries = fs.listStatusIterator(status.getPath())
        while entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(_HIDDEN_PREFIXES):
                yield from iter_file_names(entry)

    matches = fs.globStatus(hadoop_path) or []
    names = (name for status in matches for name in iter_file_names(status))
    return next((name for name in names if not name.startswith(_HIDDEN_PREFIXES)), None)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of files under a folder or matching a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return fs.getContentSummary(hadoop_path).getLength()
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


@contextmanager
def draft_in(spark: SparkSession, folder: str, prefix: str) -> Iterator[str]:
    """Yield a unique staging path in ``folder``, and delete it if the block fails."""
    staging_path = join_path(folder, f"{prefix}-{uuid.uuid4().hex[:12]}")
    try:
        yield staging_path
    except Exception:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise


def rename_new(spark: SparkSession, draft: str, target: str) -> None:
    """Rename the staging path ``draft`` to ``target``, which must not exist."""
    require_absent(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {target}")


@contextmanager
def publish(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``target`` when the block succeeds.

    The target must not exist. It appears only when complete, so an interrupted run leaves no
    partial output at the target and can safely be retried.
    """
    require_absent(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    with draft_in(spark, parent, "_draft") as staging_path:
        yield staging_path
        rename_new(spark, staging_path, target)


def create_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create a temporary folder in ``folder`` that is deleted when the application exits."""
    path = join_path(folder, f"tradesift-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def working_folder_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a temporary folder in ``folder``, and delete it when the block exits."""
    path = create_temp_folder(spark, folder)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
