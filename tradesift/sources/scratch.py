"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradesift.session import session_settings
from tradesift.sources.folders import join_path, create_temp_folder, working_folder_in

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a result is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tradesift-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder. Its contents last for the session's lifetime."""
    return join_path(create_temp_folder(spark, get_shared_folder(spark)), "data")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage.

    Best for results that are small relative to their input.
    """
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage_as_parquet(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, for compact storage and accurate size statistics."""
    return _write_and_read_back(
        frame, new_scratch_path(frame.sparkSession), compression
    )


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage_as_parquet``, but delete the staged table when the block exits."""
    spark = frame.sparkSession
    with working_folder_in(spark, get_shared_folder(spark)) as folder:
        yield _write_and_read_back(frame, join_path(folder, "data"))


def _write_and_read_back(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    spark = frame.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)
