"""Record version history (SCD Type 2) and point-in-time snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.operators.lookup import salted_join
from tradesift.operators.ranking import with_prefix_sum
from tradesift.operators.revisions import (
    STATE_COLUMNS,
    get_active_records,
    build_initial_state,
)
from tradesift.schema import FIELDS
from tradesift.sources.scratch import stage_as_parquet


def build_record_history(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per record ``version``, valid over [``valid_from``, ``valid_to``).

    The initially loaded record is the first version, and a null bound is open-ended. A withdrawal
    is a version with null fields. Only revisions are sorted, in one-minute buckets, so that a
    frequently revised record does not skew a single task.
    """
    initial_state = build_initial_state(records)
    day = F.to_date("revised_at")
    minute = F.hour("revised_at") * 60 + F.minute("revised_at")
    deduplicated = revisions.select(*STATE_COLUMNS).distinct()
    bucketed = deduplicated.withColumns({"day": day, "minute": minute, "one": F.lit(1)})
    ranked = with_prefix_sum(
        bucketed, ["record_id"], ["day", "minute"], ["revised_at", "revision_id"], "one"
    )
    ranked = stage_as_parquet(
        ranked.select(*STATE_COLUMNS, (F.col("before") + 1).alias("place"))
    )
    revision_counts = ranked.groupBy("record_id").agg(F.count("*").alias("n"))
    matched_counts = stage_as_parquet(
        revision_counts.join(initial_state, "record_id", "semi")
    )
    revised = salted_join(ranked, matched_counts, ["record_id"], "left", "n", "place")
    versions = revised.withColumn(
        "version", F.col("place") + F.col("n").isNotNull().cast("int")
    )
    versions = versions.drop("n").unionByName(
        initial_state.withColumns({"place": F.lit(0), "version": F.lit(1)})
    )
    next_revisions = ranked.select("record_id", F.col("place") - 1, "revised_at")
    return versions.join(
        next_revisions.toDF("record_id", "place", "valid_to"),
        ["record_id", "place"],
        "left",
    ).select(
        "record_id",
        F.col("version").cast("int"),
        "revision_id",
        "withdrawn",
        F.col("revised_at").alias("valid_from"),
        "valid_to",
        *[F.when(~F.col("withdrawn"), F.col(name)).alias(name) for name in FIELDS],
    )


def get_snapshot_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the active records as of the given UTC timestamp."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    return get_active_records(
        versions.filter(
            has_started & (F.isnull("valid_to") | (as_of_ts < F.col("valid_to")))
        )
    )
