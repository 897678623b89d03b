"""Read-only data quality checks for delivered files and records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradesift.operators import line_checks, record_checks, resent
from tradesift.schema import DEFAULT_COUNTRY_SPELLINGS
from tradesift.sources.inputs import read_lines, read_records, ensure_parallelism


def find_resent_files(
    spark: SparkSession, source: str, *, min_share: float = 0.9
) -> DataFrame:
    """Find files that are exact, reordered or truncated duplicates of another file."""
    return resent.find_resent_files(read_lines(spark, source), min_share)


def profile_fields(spark: SparkSession, source: str) -> DataFrame:
    """Count the blank, invalid and distinct values of each raw field, and find the longest."""
    return line_checks.profile_fields(ensure_parallelism(read_lines(spark, source)))


def compare_parsers(spark: SparkSession, source: str) -> DataFrame:
    """List the lines that cause yearly counts to differ before and after cleaning."""
    return line_checks.compare_parsers(read_lines(spark, source))


def reconcile_report_totals(
    spark: SparkSession,
    source: str,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS
) -> DataFrame:
    """Check that each file's line counts match across reports."""
    return line_checks.reconcile_report_totals(read_lines(spark, source), spellings)


def fill_value_bias(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much the fill value -1 lowers mean prices computed from cleaned text."""
    return line_checks.fill_value_bias(read_lines(spark, source, "archive_lines"))


def reconcile_subtotals(
    spark: SparkSession, source: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Compare subtotal rows with the sums of their detail rows."""
    return record_checks.reconcile_subtotals(read_records(spark, source), tolerance)


def conflicting_records(spark: SparkSession, source: str) -> DataFrame:
    """Find records that share a business key but have conflicting values."""
    return record_checks.conflicting_records(read_records(spark, source))


def reporting_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find missing years within the time series of each country, commodity and flow."""
    return record_checks.find_reporting_gaps(read_records(spark, source))


def unit_value_outliers(
    spark: SparkSession, source: str, *, factor: float = 10.0
) -> DataFrame:
    """Flag records whose price per kilogram is far from the exact median of their commodity."""
    return record_checks.find_unit_value_outliers(read_records(spark, source), factor)
