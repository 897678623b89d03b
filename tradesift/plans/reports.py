"""The eight standard reports over raw text.

``source`` is a text file or directory, a stored table of lines or a data directory. Each job
returns a DataFrame. If ``output`` is set, it also writes a text report to that directory, which
must not already exist.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradesift.operators import reports
from tradesift.schema import (
    EXPORT,
    DEFAULT_COUNTRY_LABEL,
    DEFAULT_COUNTRY_SPELLINGS,
    MAX_LABEL,
    MIN_LABEL,
    REPORT_YEAR,
)
from tradesift.sources import layouts
from tradesift.sources.inputs import read_lines
from tradesift.sources.layouts import publish_report


def count_for_country(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    label: str = DEFAULT_COUNTRY_LABEL,
) -> DataFrame:
    """Report 1: count transactions for one country, matching any of its spellings."""
    count = reports.count_for_country(read_lines(spark, source), spellings, label)
    return publish_report(count, layouts.counts("label"), output)


def count_by_year(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report 2: count transactions per year, including invalid years."""
    counts = reports.count_by_field(read_lines(spark, source), "year")
    return publish_report(counts, layouts.counts("year"), output)


def count_by_category(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report 3: count transactions per raw category value."""
    counts = reports.count_by_field(read_lines(spark, source), "category")
    return publish_report(counts, layouts.counts("category"), output)


def count_by_flow(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report 4: count transactions per raw flow value."""
    counts = reports.count_by_field(read_lines(spark, source), "flow")
    return publish_report(counts, layouts.counts("flow"), output)


def avg_price_by_year(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
) -> DataFrame:
    """Report 5: compute one country's mean transaction price per year."""
    avg_prices = reports.avg_price_by_year(read_lines(spark, source), spellings)
    return publish_report(avg_prices, layouts.mean_price_layout(), output)


def price_extremes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    year: int = REPORT_YEAR,
    min_label: str = MIN_LABEL,
    max_label: str = MAX_LABEL,
) -> DataFrame:
    """Report 6: find the lowest- and highest-priced transactions for one country and year."""
    extremes = reports.price_extremes(read_lines(spark, source), spellings, year)
    return publish_report(
        extremes, layouts.price_extremes(min_label, max_label), output
    )


def avg_export_price_by_year(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    flow: str = EXPORT,
) -> DataFrame:
    """Report 7: compute one country's mean export price per year."""
    avg_prices = reports.avg_price_by_year(read_lines(spark, source), spellings, flow)
    return publish_report(avg_prices, layouts.mean_export_price_layout(), output)


def amount_range_by_year_country(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report 8: compute the minimum and maximum amount per year and country."""
    ranges = reports.amount_range_by_year_country(read_lines(spark, source))
    return publish_report(ranges, layouts.amount_range_layout(), output)
