"""Streaming jobs that append to or update stored tables."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.functions.text import sha256_digest
from tradesift.operators.cleaning import fill_missing
from tradesift.operators.quarantine import (
    AREA_COLUMN,
    get_valid_records,
    route_raw_lines,
)
from tradesift.operators.revisions import get_active_records, build_initial_state
from tradesift.session import session_settings
from tradesift.sources.inputs import read_records
from tradesift.sources.record_table import add_revisions, read_state, write_state
from tradesift.sources.scratch import new_scratch_path
from tradesift.sources.versions import get_current_version
from tradesift.streaming.runner import (
    Pace,
    append,
    append_batches,
    run_stream,
    read_line_stream,
    read_table_stream,
)

# Use RocksDB to keep unbounded state on executor disks rather than on the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_clean_transactions(
    spark: SparkSession, source: str, output: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Clean incoming raw lines exactly once, and return all valid records so far.

    Each micro-batch atomically writes valid records to ``area=records`` and rejected lines to
    ``area=quarantine``. Missing values are filled in the result but stored as nulls, so downstream
    jobs cannot mistake a fill value for real data.
    """
    lines = read_line_stream(spark, source, pace)
    routed_df = append_batches(
        lines, route_raw_lines, output or new_scratch_path(spark), pace, AREA_COLUMN
    )
    return fill_missing(get_valid_records(routed_df).drop("file_name"))


def stream_drop_resent_lines(
    spark: SparkSession, source: str, output: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Drop empty lines and deduplicate the rest, no matter how late duplicates arrive.

    The state holds the SHA-256 digest of every line seen. Returns all lines written so far;
    ``line_id`` is null for those from text files.
    """
    lines = read_line_stream(spark, source, pace)
    line_id = (
        F.col("line_id") if "line_id" in lines.columns else F.lit(None).cast("bigint")
    )
    non_empty_df = lines.filter(F.col("line") != "").select(
        "line", line_id.alias("line_id"), "file_name"
    )
    hashed_df = _deduplicate_within_batches(non_empty_df).withColumn(
        "digest", sha256_digest("line")
    )
    deduplicated_df = hashed_df.dropDuplicates(["digest"]).drop("digest")
    with session_settings(spark, _ROCKSDB_STATE_STORE_CONF):
        return append(deduplicated_df, output or new_scratch_path(spark), pace)


def stream_apply_revisions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    revisions: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply incoming revisions to the stored record table, including late and duplicate ones.

    If the table at ``output`` does not exist yet, it is initialized with the records from ``source``.
    Each micro-batch is committed atomically. Returns the resulting active records.
    """
    revisions_df = read_table_stream(
        spark, revisions or source, "trade_revisions", pace
    )
    output = output or new_scratch_path(spark)
    if get_current_version(spark, output) is None:
        write_state(build_initial_state(read_records(spark, source)), output)
    writer = revisions_df.writeStream.foreachBatch(
        lambda batch_df, _: add_revisions(batch_df, output)
    )
    run_stream(writer, output, pace)
    return get_active_records(read_state(spark, output))


def _deduplicate_within_batches(lines: DataFrame) -> DataFrame:
    """Deduplicate lines within each Arrow batch to reduce shuffle skew.

    In a streaming query, Spark drops duplicates only after the shuffle, so all copies of a very
    frequent line would otherwise go to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["line"].unique(), value_set=batch["line"])
            )

    return lines.mapInArrow(deduplicate, lines.schema)
