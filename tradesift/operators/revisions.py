"""Apply revisions (updates, inserts and soft deletes) to records.

The latest revision of a record has the highest ``revised_at``, with ties broken by the highest
``revision_id``. Any revision supersedes the originally loaded record. State tables track the source
revision of each row and keep withdrawn records as tombstones, so late, duplicate and out-of-order
revisions are safe to apply.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradesift.operators.filters import require
from tradesift.operators.ranking import top_n_per_group
from tradesift.schema import FIELDS

STATE_COLUMNS = ("record_id", *FIELDS, "revision_id", "revised_at", "withdrawn")


def build_initial_state(records: DataFrame) -> DataFrame:
    """Convert loaded records to the state table schema. Every record must have a ``record_id``."""
    error_message = "records without a record_id cannot take revisions"
    if "record_id" not in records.columns:
        raise ValueError(error_message)
    return records.select(
        F.coalesce("record_id", F.raise_error(F.lit(error_message))).alias("record_id"),
        *FIELDS,
        F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(None).cast("timestamp_ntz").alias("revised_at"),
        F.lit(False).alias("withdrawn"),
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each record. Each task shuffles only its local latest per record."""
    newest_first = [F.desc("revised_at"), F.desc("revision_id")]
    return top_n_per_group(revisions, ["record_id"], newest_first, 1, "place").drop(
        "place"
    )


def get_newer_revisions(revisions: DataFrame, state: DataFrame) -> DataFrame:
    """Return the latest revision of each record, unless ``state`` has the same or a newer version."""
    current_versions = _select_version_keys(require(state, "revision_id"))
    same_record = F.col("record_id") == F.col("other_record_id")
    return get_latest_revisions(revisions).join(
        current_versions, same_record & ~_supersedes("", "other_"), "anti"
    )


def merge_revisions(
    state: DataFrame, revisions: DataFrame, observation: Observation
) -> DataFrame:
    """Upsert revisions into ``state`` using one full outer join with a row per record on each side.

    ``observation`` collects the ``inserted``, ``updated`` and ``removed`` record counts.
    """
    current = state.select(
        [F.col(name).alias(f"other_{name}") for name in STATE_COLUMNS]
    )
    should_apply = F.col("revision_id").isNotNull() & _supersedes("", "other_")
    merged_columns = [
        F.when(should_apply, F.col(c)).otherwise(F.col(f"other_{c}"))
        for c in STATE_COLUMNS
    ]
    return (
        get_latest_revisions(revisions)
        .join(current, F.col("record_id") == F.col("other_record_id"), "full")
        .observe(observation, *_change_count_aggs(should_apply))
        .select(merged_columns)
        .toDF(*STATE_COLUMNS)
    )


def overlay_revisions(state: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge a small set of pending revisions on read, returning the same rows as ``merge_revisions``.

    If Spark can broadcast the revisions, ``state`` is not shuffled and filters are pushed down to it.
    """
    same_record = F.col("record_id") == F.col("other_record_id")
    pending_versions = _select_version_keys(get_latest_revisions(revisions))
    unchanged = state.join(
        pending_versions, same_record & _supersedes("other_", ""), "anti"
    )
    return unchanged.unionByName(
        get_newer_revisions(revisions, state).select(*STATE_COLUMNS)
    )


def get_active_records(state: DataFrame) -> DataFrame:
    """Return the records in ``state`` that are not withdrawn, with their source ``revision_id``."""
    return state.filter(~F.col("withdrawn")).select("record_id", *FIELDS, "revision_id")


def _select_version_keys(df: DataFrame) -> DataFrame:
    """Select the version columns, prefixed with ``other_`` to avoid name collisions in a join."""
    columns = ("record_id", "revised_at", "revision_id", "withdrawn")
    return df.select([F.col(name).alias(f"other_{name}") for name in columns])


def _supersedes(left_prefix: str, right_prefix: str) -> Column:
    """Return whether the version in the ``left_prefix`` columns supersedes the ``right_prefix`` one."""
    versions = [
        F.struct(f"{prefix}revised_at", f"{prefix}revision_id")
        for prefix in (left_prefix, right_prefix)
    ]
    return F.col(f"{right_prefix}revision_id").isNull() | (versions[0] > versions[1])


def _change_count_aggs(should_apply: Column) -> list[Column]:
    was_active = F.col("other_withdrawn").eqNullSafe(False)
    is_delete = F.col("withdrawn")
    return [
        F.count_if(should_apply & ~was_active & ~is_delete).alias("inserted"),
        F.count_if(should_apply & was_active & ~is_delete).alias("updated"),
        F.count_if(should_apply & was_active & is_delete).alias("removed"),
    ]
