"""Curate raw deliveries into one record per trade key, tracking each input line's disposition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.functions.text import trim_to_null
from tradesift.operators.cleaning import (
    EMITTED,
    REJECTED_STATUSES,
    classify_lines,
    clean_fields,
)
from tradesift.operators.counts import get_canonical_names
from tradesift.operators.filters import require
from tradesift.operators.line_checks import validate_deliveries
from tradesift.operators.lookup import Lookup, salted_join
from tradesift.schema import FIELDS, NUMBER_FIELDS, SUBTOTAL_CODE
from tradesift.sources.scratch import stage_as_parquet

DISPOSITION_COLUMN = "fate"

_TRADE_KEY = ["country", "year", "commodity_code", "flow"]


def curate(
    lines: DataFrame, aliases: DataFrame, max_rejected_share: float = 0.05
) -> DataFrame:
    """Deduplicate by trade key and return every line with its disposition in ``fate``.

    A line is ``skipped`` if it is empty or a header, ``rejected`` if it fails cleaning, ``held``
    if its file has too many rejects, and ``incomplete`` if it lacks a country, code or flow.

    Of the remaining lines, the latest per country, year, code and flow is marked ``published`` or
    ``subtotal``; only these keep their field values. Duplicates reference the latest line in
    ``winner_line_id`` and are ``repeated`` if their numeric fields match it, else ``superseded``.
    """
    records = stage_as_parquet(_parse_records(lines, aliases))
    marked = _mark_excluded_records(records, max_rejected_share)
    is_candidate = F.isnull(DISPOSITION_COLUMN)
    candidates = marked.filter(is_candidate)
    latest = F.max(F.struct("sent_at", "line_id", *NUMBER_FIELDS)).alias("winner")
    latest_by_key = stage_as_parquet(
        candidates.groupBy(*_TRADE_KEY)
        .agg(latest, F.count("*").alias("n"))
        .filter("n > 1")
    )

    latest_line_id = F.when(is_candidate, F.coalesce("winner.line_id", "line_id"))
    is_latest = latest_line_id == F.col("line_id")
    latest_values = F.struct(
        *[F.col("winner")[name].alias(name) for name in NUMBER_FIELDS]
    )
    matches_latest = F.isnotnull("winner") & (F.struct(*NUMBER_FIELDS) == latest_values)
    disposition = (
        F.when(~is_candidate, F.col(DISPOSITION_COLUMN))
        .when(is_latest & (F.col("commodity_code") == SUBTOTAL_CODE), "subtotal")
        .when(is_latest, "published")
        .when(matches_latest, "repeated")
        .otherwise("superseded")
    )
    return salted_join(
        marked, latest_by_key, _TRADE_KEY, "left", "n", "line_id"
    ).select(
        "line_id",
        "file_name",
        disposition.alias(DISPOSITION_COLUMN),
        latest_line_id.alias("winner_line_id"),
        *[F.when(is_latest, F.col(name)).alias(name) for name in FIELDS],
    )


def _parse_records(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Parse lines into records with canonical country names and a cleaning status."""
    records = clean_fields(classify_lines(require(lines, "file_name")))
    country = trim_to_null(F.col("country"))
    joined = Lookup(get_canonical_names(aliases), ["spelling"]).join(
        records.withColumn("spelling", F.lower(country)), "left"
    )
    column_updates = {"country": F.coalesce("usual", country), "flow": F.lower("flow")}
    if "sent_at" not in lines.columns:
        column_updates["sent_at"] = F.lit(None).cast("timestamp_ntz")
    return joined.withColumns(column_updates).select(
        "line_id", "file_name", "sent_at", "status", *FIELDS
    )


def _mark_excluded_records(records: DataFrame, max_rejected_share: float) -> DataFrame:
    """Assign a disposition to records excluded from deduplication and null out their fields.

    Their null trade keys never match, so the salted join distributes them evenly across tasks.
    """
    # Hash the key: a string-keyed broadcast table allocates a full memory page even for a few rows.
    file_key = F.xxhash64("file_name").alias("file_key")
    failed_files = (
        validate_deliveries(records, max_rejected_share)
        .filter(~F.col("passed"))
        .groupBy(file_key)
        .agg(F.collect_list("file_name").alias("failed_files"))
    )
    joined = Lookup(failed_files, ["file_key"]).join(
        records.select("*", file_key), "left"
    )
    disposition = (
        F.when(F.col("status").isin(*REJECTED_STATUSES), "rejected")
        .when(~F.col("status").eqNullSafe(EMITTED), "skipped")
        .when(F.array_contains("failed_files", F.col("file_name")), "held")
        .when(
            F.isnull("country") | F.isnull("commodity_code") | F.isnull("flow"),
            "incomplete",
        )
    )
    fields = [
        F.when(F.isnull(DISPOSITION_COLUMN), F.col(name)).alias(name) for name in FIELDS
    ]
    return joined.withColumn(DISPOSITION_COLUMN, disposition).select(
        "line_id", "file_name", "sent_at", DISPOSITION_COLUMN, *fields
    )
