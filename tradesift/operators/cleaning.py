"""Record cleaning: line validation, field parsing and output formatting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradesift.functions.fields import is_header
from tradesift.functions.numbers import finite_or_null, format_number, parse_number
from tradesift.functions.text import replace, trim_to_null
from tradesift.operators.filters import is_valid_year
from tradesift.operators.ingest import (
    compute_once,
    name_fields,
    split_plain,
    split_quoted,
    type_fields,
)
from tradesift.schema import (
    FIELDS,
    FIELD_TYPES,
    NUMBER_FIELDS,
    NUMBER_FILL,
    SEPARATOR,
    TEXT_FIELDS,
    TEXT_FILL,
    FIELD_COUNT,
)

# Line validation statuses, in evaluation order.
SKIPPED_HEADER = "SKIPPED_HEADER"
PARSE_ERROR = "PARSE_ERROR"
BAD_YEAR = "BAD_YEAR"
EMITTED = "EMITTED"
STATUSES = (SKIPPED_HEADER, PARSE_ERROR, BAD_YEAR, EMITTED)
REJECTED_STATUSES = (PARSE_ERROR, BAD_YEAR)


def classify_lines(lines: DataFrame, exact: bool = False) -> DataFrame:
    """Add each line's validation ``status``, plus the ``fields`` and ``year`` it is derived from.

    Empty lines get a null status. Fields after the tenth are allowed unless ``exact`` is set.
    """
    line, n_fields = F.col("line"), F.size("fields")
    status = (
        F.when(is_header(line), SKIPPED_HEADER)
        .when(line == "", None)
        .when(n_fields != FIELD_COUNT if exact else n_fields < FIELD_COUNT, PARSE_ERROR)
        .when(is_valid_year(F.col("year")), EMITTED)
        .otherwise(BAD_YEAR)
    )
    return compute_once(type_fields(split_quoted(lines), ["year"]), status=status)


def observe_statuses(classified_df: DataFrame, counters: Observation) -> DataFrame:
    """Record per-status line counts in ``counters`` as the rows are written."""
    counts = [
        F.count_if(F.col("status") == status).alias(status) for status in STATUSES
    ]
    return classified_df.observe(counters, *counts)


def filter_accepted(classified_df: DataFrame) -> DataFrame:
    """Keep the lines that passed validation."""
    return classified_df.filter(F.col("status") == EMITTED).drop("status")


def clean_text_columns(
    table: DataFrame, columns: Sequence[str] = TEXT_FIELDS, fill: str | None = TEXT_FILL
) -> DataFrame:
    """Trim text, fill blanks and replace separators with spaces, so no value needs quoting."""

    def clean_text(text: Column) -> Column:
        return F.coalesce(replace(trim_to_null(text), SEPARATOR, " "), F.lit(fill))

    return table.withColumns({name: clean_text(F.col(name)) for name in columns})


def clean_numeric_columns(
    table: DataFrame,
    columns: Sequence[str] = NUMBER_FIELDS,
    fill: float | None = NUMBER_FILL,
) -> DataFrame:
    """Parse strings as numbers, accepting decimal commas, and fill invalid or non-finite values."""
    return table.withColumns(
        {name: F.coalesce(parse_number(F.col(name)), F.lit(fill)) for name in columns}
    )


def clean_fields(classified_df: DataFrame, fill: bool = False) -> DataFrame:
    """Expand ``fields`` into cleaned columns. Missing values are null unless ``fill`` is set."""
    field_cols = {
        name: F.get("fields", index)
        for index, name in enumerate(FIELDS)
        if name != "year"
    }
    return (
        classified_df.withColumns(field_cols)
        .transform(clean_text_columns, fill=TEXT_FILL if fill else None)
        .transform(clean_numeric_columns, fill=NUMBER_FILL if fill else None)
        .drop("fields")
    )


def clean_lines(
    lines: DataFrame,
    fill: bool = False,
    counters: Observation | None = None,
    exact: bool = False,
) -> DataFrame:
    """Validate and clean lines into one typed record per accepted line, without a shuffle.

    Missing values are null unless ``fill`` is set, since fill values would distort averages.
    """
    classified_df = classify_lines(lines, exact)
    if counters is not None:
        classified_df = observe_statuses(classified_df, counters)
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return clean_fields(filter_accepted(classified_df), fill).select(
        *passthrough_cols, *FIELDS
    )


def fill_missing(records: DataFrame) -> DataFrame:
    """Replace nulls in cleaned records with the default fill values."""
    return records.fillna(TEXT_FILL, TEXT_FIELDS).fillna(NUMBER_FILL, NUMBER_FIELDS)


def sanitize_records(records: DataFrame) -> DataFrame:
    """Clean already typed records, whose text may also contain quotes and line breaks."""

    def strip_quotes_and_newlines(text: Column) -> Column:
        return replace(replace(replace(text, '"'), "\r", " "), "\n", " ")

    return (
        records.withColumns(
            {name: strip_quotes_and_newlines(F.col(name)) for name in TEXT_FIELDS}
        )
        .withColumns({name: finite_or_null(F.col(name)) for name in NUMBER_FIELDS})
        .transform(clean_text_columns, fill=None)
    )


def record_as_line() -> Column:
    """Serialize a cleaned record as a delimited line, replacing nulls with the fill values."""

    def format_field(name: str) -> Column:
        if name in NUMBER_FIELDS:
            return F.coalesce(format_number(F.col(name)), F.lit(str(NUMBER_FILL)))
        return F.coalesce(F.col(name).cast("string"), F.lit(TEXT_FILL))

    return F.concat_ws(SEPARATOR, *map(format_field, FIELDS)).alias("line")


def parse_clean_lines(lines: DataFrame) -> DataFrame:
    """Parse already cleaned lines into typed columns as is, preserving fill values."""
    fields_df = name_fields(split_plain(lines))
    return fields_df.select(
        [F.col(name).cast(dtype) for name, dtype in FIELD_TYPES.items()]
    )
