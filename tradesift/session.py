"""Helpers for creating and configuring a Spark session and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_HASH_JOIN_THRESHOLD_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "tradesift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and memory settings are left to ``spark-submit``.

    A local session defaults to one shuffle partition per core.
    """
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def prefer_shuffled_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins to sort-merge joins when AQE finds one side small.

    The build side is held in memory, so none of its partitions may exceed the advisory size.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return session_settings(spark, {_HASH_JOIN_THRESHOLD_SETTING: advisory_size})


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
