"""Route lines to valid records or quarantine in a single pass.

Both outputs go into one table partitioned by ``area``, so the input is parsed once and the two
partitions are published atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.functions.text import trim
from tradesift.operators.cleaning import (
    BAD_YEAR,
    EMITTED,
    PARSE_ERROR,
    REJECTED_STATUSES,
    classify_lines,
    clean_fields,
)
from tradesift.operators.filters import is_valid_year
from tradesift.operators.ingest import compute_once, split_plain, type_fields
from tradesift.schema import (
    FIELDS,
    NUMBER_FIELDS,
    NUMBER_FILL,
    TEXT_FIELDS,
    TEXT_FILL,
    FIELD_COUNT,
)

AREA_COLUMN = "area"
RECORDS = "records"
QUARANTINE = "quarantine"

# Cleaned lines always have all three numeric fields, so a missing one indicates storage corruption.
BAD_NUMBER = "BAD_NUMBER"


def route_raw_lines(lines: DataFrame) -> DataFrame:
    """Clean raw lines and quarantine the rejected ones. Headers and empty lines are dropped."""
    classified = classify_lines(lines).filter(
        F.col("status").isin(EMITTED, *REJECTED_STATUSES)
    )
    return _route_rows(clean_fields(classified))


def route_cleaned_lines(lines: DataFrame) -> DataFrame:
    """Parse previously cleaned lines into typed records and quarantine the invalid ones.

    Fill values are converted back to null. Only ``-1`` is a fill value; ``-1.0`` is source data.
    """
    typed = type_fields(split_plain(lines), decimal_comma=False)
    numeric_sum = F.col("price") + F.col("weight") + F.col("amount")
    status = (
        F.when(F.size("fields") != FIELD_COUNT, PARSE_ERROR)
        .when(~is_valid_year(F.col("year")) | F.col("year").isNull(), BAD_YEAR)
        .when(numeric_sum.isNull(), BAD_NUMBER)
        .otherwise(EMITTED)
    )
    fill_to_null = {name: F.nullif(name, F.lit(TEXT_FILL)) for name in TEXT_FIELDS}
    for name in NUMBER_FIELDS:
        raw_value = trim(F.get("fields", FIELDS.index(name)))
        fill_to_null[name] = F.when(raw_value != str(NUMBER_FILL), F.col(name))
    return _route_rows(compute_once(typed, status=status).withColumns(fill_to_null))


def get_valid_records(routed: DataFrame) -> DataFrame:
    """Return the valid records of a routed table with their lineage columns."""
    return routed.filter(F.col(AREA_COLUMN) == RECORDS).select(
        "line_id", "file_name", *FIELDS
    )


def get_quarantined_lines(routed: DataFrame) -> DataFrame:
    """Return the raw quarantined lines with their lineage columns and rejection reason."""
    return routed.filter(F.col(AREA_COLUMN) == QUARANTINE).select(
        "line_id", "file_name", "status", "line"
    )


def _route_rows(rows: DataFrame) -> DataFrame:
    """Add ``area``; null out ``line`` for records and ``year`` (a possible partition key) for rejects."""
    is_valid = F.col("status") == EMITTED
    routing_columns = {
        AREA_COLUMN: F.when(is_valid, RECORDS).otherwise(QUARANTINE),
        "line": F.when(~is_valid, F.col("line")),
        "year": F.when(is_valid, F.col("year")),
    }
    return rows.withColumns(routing_columns).select(
        "line_id", "file_name", AREA_COLUMN, "status", "line", *FIELDS
    )
