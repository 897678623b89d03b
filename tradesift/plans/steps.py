"""Individual cleaning and report steps exposed as jobs, for inspecting each step's output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradesift.operators import cleaning, filters, ingest, reports
from tradesift.operators.aggregates import sort_by_keys
from tradesift.operators.tidying import normalize_columns
from tradesift.plans.cleaning import write_cleaned_text
from tradesift.plans.files import compact_files
from tradesift.schema import (
    EXPORT,
    FIELDS,
    MIN_VALID_YEAR,
    HEADER_WORD,
    DEFAULT_COUNTRY_SPELLINGS,
    MAX_VALID_YEAR,
    NUMBER_FIELDS,
    NUMBER_FILL,
    REPORT_YEAR,
    TEXT_FIELDS,
    TEXT_FILL,
    FIELD_COUNT,
)
from tradesift.sources.figures import report_figures
from tradesift.sources.inputs import read_lines, read_records
from tradesift.sources.scratch import new_scratch_path
from tradesift.sources.text import read_text
from tradesift.sources.versions import new_text_version


def filter_width(
    spark: SparkSession, source: str, *, width: int = FIELD_COUNT, exact: bool = True
) -> DataFrame:
    """Return the raw lines that have the expected field count when split on every semicolon."""
    rows = ingest.filter_width(
        ingest.split_plain(read_lines(spark, source)), width, exact
    )
    return rows.select("line_id", "file_name", "line")


def drop_headers(
    spark: SparkSession, source: str, *, position: int = 0, word: str = HEADER_WORD
) -> DataFrame:
    """Return the raw lines, excluding headers."""
    lines = ingest.drop_headers(read_lines(spark, source), position, word)
    return lines.select("line_id", "file_name", "line")


def project_required(
    spark: SparkSession,
    source: str,
    *,
    columns: Sequence[str] = ("country", "year", "price")
) -> DataFrame:
    """Select and cast ``columns`` from the raw lines, keeping rows where all of them are valid."""
    rows = ingest.filter_width(ingest.split_plain(read_lines(spark, source)))
    return ingest.project_required(rows, columns).select("line_id", *columns)


def clean_text_columns(
    spark: SparkSession, source: str, *, fill: str = TEXT_FILL
) -> DataFrame:
    """Return the six cleaned text columns of the raw lines, without filtering by year."""
    cleaned = cleaning.clean_text_columns(_read_staged_rows(spark, source), fill=fill)
    return cleaned.select("line_id", *TEXT_FIELDS)


def clean_numeric_columns(
    spark: SparkSession, source: str, *, fill: float = NUMBER_FILL
) -> DataFrame:
    """Return the three cleaned numeric columns of the raw lines, without filtering by year."""
    cleaned = cleaning.clean_numeric_columns(
        _read_staged_rows(spark, source), fill=fill
    )
    return cleaned.select("line_id", *NUMBER_FIELDS)


def filter_country(
    spark: SparkSession,
    source: str,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS
) -> DataFrame:
    """Return the normalized records for one country."""
    return filters.filter_country(_read_normalized_records(spark, source), spellings)


def filter_flow(spark: SparkSession, source: str, *, flow: str = EXPORT) -> DataFrame:
    """Return the normalized records for one trade flow."""
    return filters.filter_flow(_read_normalized_records(spark, source), flow)


def filter_year(
    spark: SparkSession, source: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the normalized records for one year."""
    return filters.filter_year(_read_normalized_records(spark, source), year)


def filter_valid_year(
    spark: SparkSession,
    source: str,
    *,
    low: int = MIN_VALID_YEAR,
    high: int = MAX_VALID_YEAR
) -> DataFrame:
    """Return the normalized records whose year is in the valid range."""
    return filters.filter_valid_year(_read_normalized_records(spark, source), low, high)


def ordered_result(
    spark: SparkSession, source: str, *, limit: int | None = None
) -> DataFrame:
    """Return the amount report in output order (year, then country), with an optional row limit."""
    ranges = reports.amount_range_by_year_country(read_lines(spark, source))
    return sort_by_keys(ranges, ["year", "country"], limit)


def write_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean raw text into part files in the output's ``current`` folder and return the lines."""
    lines = read_lines(spark, source)
    output = output or new_scratch_path(spark)
    with new_text_version(spark, output) as version:
        report_figures(spark, version.path, write_cleaned_text(lines, version.path))
    return read_text(spark, output).select("line")


def compact_parts(
    spark: SparkSession, source: str, output: str | None = None, *, files: int = 1
) -> DataFrame:
    """Clean raw text, compact the part files without an audit, and return the lines."""
    parts_path = new_scratch_path(spark)
    write_cleaned_text(read_lines(spark, source), parts_path)
    return compact_files(spark, parts_path, output, files=files)


def _read_staged_rows(spark: SparkSession, source: str) -> DataFrame:
    rows = ingest.split_quoted(ingest.drop_headers(read_lines(spark, source)))
    return ingest.name_fields(ingest.filter_width(rows, exact=False))


def _read_normalized_records(spark: SparkSession, source: str) -> DataFrame:
    return normalize_columns(read_records(spark, source), "record_id", *FIELDS)
