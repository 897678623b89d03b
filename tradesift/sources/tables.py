"""Read and write Parquet tables, either as write-once folders or as replaceable versioned tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradesift.sources import folders
from tradesift.sources.figures import report_figures
from tradesift.sources.versions import Version, get_current_version, new_version

_WRITE_SALT_BUCKETS = 16


def rebalance_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by the partition columns to avoid writing many small files.

    Each partition value is salted across several buckets, and the rebalance splits any bucket that
    is still large, so a skewed value is written by many tasks.
    """
    salted_df = df.withColumn("lane", F.spark_partition_id() % _WRITE_SALT_BUCKETS)
    return salted_df.hint("rebalance", *columns, "lane").drop("lane")


def create_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    figures: Observation | None = None,
) -> DataFrame:
    """Write an unversioned Parquet table to a path that must not exist yet, and read it back.

    Metrics collected by ``figures`` during the write are logged and saved in the table folder.
    """
    spark = df.sparkSession
    with folders.publish(spark, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
        if figures is not None:
            report_figures(spark, staging_path, figures.get)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table_version(
    version: Version, df: DataFrame, partition_by: str | None = None
) -> None:
    """Write the data for an uncommitted version and record its schema and partitions."""
    df.write.parquet(version.path, partitionBy=partition_by)
    version.schema = df.schema.jsonValue()
    if partition_by:
        for name in folders.list_names(df.sparkSession, version.path):
            if name.startswith(f"{partition_by}="):
                version.partitions[name] = version.folder


def replace_table(
    df: DataFrame, root: str, partition_by: str | None = None, notes: dict | None = None
) -> None:
    """Atomically replace the contents of a versioned table with ``df``."""
    with new_version(df.sparkSession, root) as version:
        write_table_version(version, df, partition_by)
        version.notes = notes or {}


def replace_partition(df: DataFrame, root: str, column: str, value: int) -> None:
    """Replace one partition of a versioned table with its rows in ``df``, even if there are none.

    Other partitions are not rewritten. The schemas are merged: a column missing from either the
    existing or the new rows reads as null for those rows.
    """
    spark = df.sparkSession
    previous = require_table(spark, root)
    partitioning_matches = all(
        name.startswith(f"{column}=") for name in previous.partitions
    )
    if not partitioning_matches or not (
        previous.partitions or read_version(spark, previous).isEmpty()
    ):
        raise ValueError(f"{root} is not partitioned by {column}")
    schema = StructType.fromJson(previous.schema)
    new_fields = [field for field in df.schema if field.name not in schema.names]
    with new_version(spark, root) as version:
        version.partitions = dict(previous.partitions)
        version.partitions.pop(f"{column}={value}", None)
        write_table_version(version, df.filter(F.col(column) == value), column)
        version.schema = StructType([*schema, *new_fields]).jsonValue()


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """Read one version of a table, with support for partition pruning."""
    schema = StructType.fromJson(version.schema)
    paths_by_folder: dict[str, list[str]] = {}
    for partition, folder in version.partitions.items():
        base_path = folders.join_path(version.root, folder)
        paths_by_folder.setdefault(base_path, []).append(
            folders.join_path(base_path, partition)
        )
    dfs = [
        spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        for base_path, paths in (
            paths_by_folder or {version.path: [version.path]}
        ).items()
    ]
    return reduce(DataFrame.unionByName, dfs).select(*schema.names)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a versioned table."""
    return read_version(spark, require_table(spark, root))


def require_table(spark: SparkSession, root: str) -> Version:
    """Return the current version of a table, or raise ``FileNotFoundError`` if there is none."""
    version = get_current_version(spark, root)
    if version is None or version.schema is None:
        raise FileNotFoundError(f"no finished table at {root}")
    return version
