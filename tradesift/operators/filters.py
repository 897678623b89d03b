"""Row filters for typed records. Strings must already be trimmed and missing values null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.functions.text import is_in_ignore_case
from tradesift.schema import (
    EXPORT,
    MIN_VALID_YEAR,
    DEFAULT_COUNTRY_SPELLINGS,
    MAX_VALID_YEAR,
    REPORT_YEAR,
    SUBTOTAL_CODE,
)


def is_valid_year(
    year: Column, min_year: int = MIN_VALID_YEAR, max_year: int = MAX_VALID_YEAR
) -> Column:
    """Return whether the year is within the inclusive range, or null if the year is null."""
    return year.between(min_year, max_year)


def filter_country(
    table: DataFrame, spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS
) -> DataFrame:
    """Keep records whose country matches any of ``spellings``, ignoring case."""
    return table.filter(is_in_ignore_case(F.col("country"), spellings))


def filter_flow(table: DataFrame, flow: str | Sequence[str] = EXPORT) -> DataFrame:
    """Keep records matching the given flow(s), ignoring case. Exports exclude re-exports."""
    return table.filter(is_in_ignore_case(F.col("flow"), flow))


def filter_year(table: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Keep records for the given year."""
    return table.filter(F.col("year") == year)


def filter_valid_year(
    table: DataFrame, min_year: int = MIN_VALID_YEAR, max_year: int = MAX_VALID_YEAR
) -> DataFrame:
    """Keep records whose year is within the inclusive range."""
    return table.filter(is_valid_year(F.col("year"), min_year, max_year))


def drop_subtotals(table: DataFrame) -> DataFrame:
    """Drop subtotal records. Records with a null commodity code are kept."""
    return table.filter(~F.col("commodity_code").eqNullSafe(SUBTOTAL_CODE))


def filter_has_code(table: DataFrame) -> DataFrame:
    """Keep detail records with a non-null commodity code."""
    return table.filter(F.col("commodity_code") != SUBTOTAL_CODE)


def require(table: DataFrame, *columns: str) -> DataFrame:
    """Keep records where all of the given columns are non-null."""
    for name in columns:
        table = table.filter(F.col(name).isNotNull())
    return table


def filter_positive(table: DataFrame, *columns: str) -> DataFrame:
    """Keep records where all of the given columns are greater than zero."""
    for name in columns:
        table = table.filter(F.col(name) > 0)
    return table
