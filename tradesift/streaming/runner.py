"""Sources, triggers and sinks shared by the streaming jobs.

Each stream checkpoints to ``_progress`` under its output. Restarting a job with the same output
resumes from the checkpoint, and every sink here is idempotent, so replaying a micro-batch is safe.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tradesift.schema import TABLE_SCHEMAS
from tradesift.sources.figures import read_metrics, report_figures
from tradesift.sources.folders import join_path, exists, publish
from tradesift.sources.inputs import is_text_source, find_table_path
from tradesift.sources.tables import read_table, replace_table
from tradesift.sources.text import number_split_lines, line_and_split_columns
from tradesift.sources.versions import get_current_version

# Aggregates have one row per group, so a file per state partition would create many small files.
_NUM_OUTPUT_FILES = 4


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Each micro-batch reads at most ``batch_files`` new files. Without ``every``, the job processes all
    available data and returns; with a trigger interval such as ``"5 minutes"``, it runs until stopped.
    """

    batch_files: int = 1000
    every: str | None = None


def read_table_stream(
    spark: SparkSession, source: str, table: str, config: Pace
) -> DataFrame:
    """Stream a table from a data folder, or from a landing folder for that table's Parquet files."""
    path = (find_table_path(spark, source, table) or source).rstrip("/")
    # The streaming file source rejects a single file path, but accepts a glob matching only that file.
    pattern = re.sub(r"\.parquet$", "[.]parquet", path)
    return (
        _create_stream_reader(spark, config)
        .schema(TABLE_SCHEMAS[table])
        .parquet(pattern)
    )


def read_line_stream(spark: SparkSession, source: str, config: Pace) -> DataFrame:
    """Stream raw lines from a table, or from a landing folder for text files.

    Subfolders are included. For text files, ``sent_at`` is the file's modification time, and lines
    have no ``line_id`` until ``append_batches`` assigns one.
    """
    if not is_text_source(spark, source, "trade_lines"):
        return read_table_stream(spark, source, "trade_lines", config)
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    sent_at = F.convert_timezone(None, F.lit("UTC"), modified_at).alias("sent_at")
    return (
        _create_stream_reader(spark, config)
        .text(source, recursiveFileLookup=True)
        .select(*line_and_split_columns(spark, source), sent_at)
    )


def run_stream(writer: DataStreamWriter, output: str, config: Pace) -> None:
    """Start a streaming query, or resume it from its checkpoint, and wait for it to terminate."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", join_path(output, "_progress")
    ).trigger(**trigger)
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_aggregate_snapshots(
    agg_df: DataFrame, output: str, config: Pace
) -> DataFrame:
    """Write a streaming aggregate as a new table version per micro-batch, and return the latest.

    There is no watermark because late data must always be counted. The state is one row per group.
    """
    spark = agg_df.sparkSession

    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        replace_table(
            snapshot_df.repartition(_NUM_OUTPUT_FILES),
            output,
            notes={"batch_id": batch_id},
        )

    run_stream(
        agg_df.writeStream.outputMode("complete").foreachBatch(write_snapshot),
        output,
        config,
    )
    if get_current_version(spark, output) is None:
        return spark.createDataFrame([], agg_df.schema)
    return read_table(spark, output)


def append(df: DataFrame, output: str, config: Pace) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the full table."""
    writer = df.writeStream.format("parquet").option("path", output)
    run_stream(writer, output, config)
    return df.sparkSession.read.schema(df.schema).parquet(output)


def append_batches(
    lines: DataFrame,
    func: Callable[[DataFrame], DataFrame],
    output: str,
    config: Pace,
    partition_by: str,
) -> DataFrame:
    """Apply ``func`` to each micro-batch, write each result to its own folder, and return all rows.

    Each folder is published only when complete and is never rewritten. Lines without a ``line_id``
    get sequential ids that continue from the previous batch.
    """
    spark = lines.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_path, batch_path = (
            join_path(output, f"batch={i}") for i in (batch_id - 1, batch_id)
        )
        if exists(spark, batch_path):
            return
        line_offset = (
            read_metrics(spark, previous_path)["lines_so_far"] if batch_id else 0
        )
        if "line_id" not in batch_df.columns:
            batch_df = number_split_lines(batch_df, line_offset)
        observation = Observation()
        result_df = func(batch_df.observe(observation, F.count("*").alias("n")))
        with publish(spark, batch_path) as staging_path:
            result_df.write.parquet(staging_path, partitionBy=partition_by)
            report_figures(
                spark,
                staging_path,
                {"lines_so_far": line_offset + observation.get["n"]},
            )

    run_stream(lines.writeStream.foreachBatch(write_batch), output, config)
    schema = func(lines.withColumn("line_id", F.lit(None).cast("bigint"))).schema
    return spark.read.schema(schema).parquet(output)


def _create_stream_reader(spark: SparkSession, config: Pace) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=config.batch_files, maxFileAge="36500d"
    )
