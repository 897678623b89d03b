"""Jobs that apply revisions (inserts, updates and deletes) to stored tables.

``source`` is either a data directory containing both records and revisions, or just the records,
in which case ``revisions`` is the path to the revisions table.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradesift.operators import history, price_summary
from tradesift.operators.price_summary import BUCKET_COLUMN
from tradesift.operators.revisions import (
    get_active_records,
    merge_revisions,
    build_initial_state,
)
from tradesift.sources.folders import join_path, exists, require_absent
from tradesift.sources.inputs import read_named_table, read_records
from tradesift.sources.record_table import read_state, write_state
from tradesift.sources.scratch import new_scratch_path
from tradesift.sources.tables import (
    create_table,
    rebalance_for_write,
    read_table,
    write_table_version,
)
from tradesift.sources.versions import (
    resolve_current_path,
    get_current_version,
    new_version,
)

# State stored with a price summary: the base prices, plus the latest revisions in each version.
_PRICES_FOLDER = "_prices"
_LATEST_FOLDER = "_latest"


def upsert_revisions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    revisions: str | None = None,
) -> DataFrame:
    """Merge revisions into the stored record table and return the active records.

    ``output`` is the target table. If it does not exist, it is initialised from ``source``. The
    previous version stays readable until the new one is complete. Insert, update and delete counts
    are logged and stored with the new version.
    """
    changes = read_named_table(spark, revisions or source, "trade_revisions")
    output = output or new_scratch_path(spark)
    if get_current_version(spark, output):
        state = read_state(spark, output)
    else:
        state = build_initial_state(read_records(spark, source))
    counters = Observation()
    write_state(merge_revisions(state, changes, counters), output, counters)
    return get_active_records(read_state(spark, output))


def refresh_price_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    revisions: str | None = None,
) -> DataFrame:
    """Incrementally refresh counts, mean prices and price ranges per country and year.

    The first run stores the initial summary and base prices; later runs do not read the records.
    Revisions are applied in batches by calendar month, updating only the affected groups. Applied
    batches are tracked with the summary, so a later run resumes from the first month that is
    unfinished or has changed. The input may contain all revisions or only the new ones.
    """
    change_log = price_summary.prepare_price_revisions(
        read_named_table(spark, revisions or source, "trade_revisions")
    )
    output = output or new_scratch_path(spark)
    base_prices = _load_base_prices(spark, source, join_path(output, _PRICES_FOLDER))
    if get_current_version(spark, output) is None:
        _store_summary(
            price_summary.summarise_prices(base_prices), change_log.limit(0), output, {}
        )
    applied_batches = get_current_version(spark, output).notes["batches"]
    checksum_agg = F.sum(F.xxhash64("revision_id").cast("decimal(28)")).cast("string")
    for month, batch_checksum in sorted(
        change_log.groupBy("month").agg(checksum_agg).collect()
    ):
        if applied_batches.get(month) != batch_checksum:
            applied_batches[month] = batch_checksum
            version_path = resolve_current_path(spark, output)
            stored_revisions = spark.read.schema(change_log.schema).parquet(
                join_path(version_path, _LATEST_FOLDER)
            )
            summary, latest_revisions = price_summary.apply_batch(
                read_table(spark, output),
                base_prices,
                stored_revisions,
                change_log.filter(F.col("month") == month),
            )
            _store_summary(summary, latest_revisions, output, applied_batches)
    return read_table(spark, output)


def record_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    revisions: str | None = None,
) -> DataFrame:
    """Write every version of each record with its validity period (SCD Type 2)."""
    changes = read_named_table(spark, revisions or source, "trade_revisions")
    output = output or new_scratch_path(spark)
    require_absent(spark, output)
    return create_table(
        history.build_record_history(read_records(spark, source), changes), output
    )


def records_as_of(spark: SparkSession, source: str, *, moment: str) -> DataFrame:
    """Return a point-in-time snapshot from a table written by ``record_history``.

    ``moment`` is an ISO timestamp such as ``2017-05-01 12:00``, in UTC unless it has an offset.
    """
    as_of = datetime.fromisoformat(moment)
    if as_of.tzinfo:
        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return history.get_snapshot_as_of(
        read_named_table(spark, source, "record_history"), as_of
    )


def revision_impact(
    spark: SparkSession, source: str, *, revisions: str | None = None
) -> DataFrame:
    """Dry-run the revisions and report the change in count and value per country and year."""
    change_log = price_summary.prepare_price_revisions(
        read_named_table(spark, revisions or source, "trade_revisions")
    )
    return price_summary.compute_revision_impact(
        read_records(spark, source), change_log
    )


def _load_base_prices(spark: SparkSession, source: str, path: str) -> DataFrame:
    if not exists(spark, path):
        prices = rebalance_for_write(
            price_summary.extract_base_prices(read_records(spark, source)),
            BUCKET_COLUMN,
        )
        create_table(
            prices.sortWithinPartitions(BUCKET_COLUMN, "record_id"),
            path,
            [BUCKET_COLUMN],
        )
    schema = (
        f"record_id bigint, country string, year int, price double, {BUCKET_COLUMN} int"
    )
    return spark.read.schema(schema).parquet(path)


def _store_summary(
    summary: DataFrame, latest: DataFrame, root: str, batches: dict
) -> None:
    with new_version(summary.sparkSession, root) as version:
        write_table_version(version, rebalance_for_write(summary))
        latest.write.parquet(join_path(version.path, _LATEST_FOLDER))
        version.notes = {"batches": batches}
