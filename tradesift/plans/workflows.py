"""Jobs that produce all eight standard reports in one run, each in its own folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from tradesift.operators import line_checks, reports
from tradesift.operators.aggregates import get_min_max_rows
from tradesift.operators.cleaning import sanitize_records, record_as_line
from tradesift.operators.filters import filter_country, filter_year
from tradesift.operators.report_set import (
    reports_from_summary,
    union_reports,
    summarise_records,
)
from tradesift.operators.tidying import normalize_columns
from tradesift.plans.cleaning import clean_transactions
from tradesift.plans.files import enforce_audit
from tradesift.schema import (
    EXPORT,
    FIELDS,
    DEFAULT_COUNTRY_LABEL,
    DEFAULT_COUNTRY_SPELLINGS,
    REPORT_YEAR,
)
from tradesift.session import run_concurrently
from tradesift.sources.folders import join_path, exists, publish, read_json, write_json
from tradesift.sources.inputs import fingerprint_input, read_lines, read_records
from tradesift.sources.layouts import read_reports, standard_layouts, write_report
from tradesift.sources.scratch import checkpoint, new_scratch_path
from tradesift.sources.text import read_text

_SUMMARY_FIELDS = ["year", "country", "flow", "category", "price", "amount"]


def clean_then_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    flow: str = EXPORT,
    year: int = REPORT_YEAR,
    label: str = DEFAULT_COUNTRY_LABEL,
) -> DataFrame:
    """Clean raw text, audit the cleaned text and write all eight reports from it.

    The reports treat fill values as regular data. No report is written if the audit fails. Each
    output subfolder is published only when complete, and a rerun writes only the missing ones.
    A rerun fails if the arguments or input files have changed. Returns the rows of all reports.
    """
    fingerprint = fingerprint_input(spark, source)
    output = output or new_scratch_path(spark)
    options = {"spellings": list(spellings), "flow": flow, "year": year, "label": label}
    _register_output_inputs(
        spark, output, {"source": source, "input": fingerprint, **options}
    )
    cleaned_path = join_path(output, "cleaned")
    if not exists(spark, cleaned_path):
        clean_transactions(spark, source, cleaned_path)
    cleaned = read_text(spark, cleaned_path).select("line")
    plans = _build_reports_from_lines(cleaned, spellings, flow, year, label, audit=True)
    results = dict(
        zip(plans, run_concurrently(spark, _materialize_report, plans.values()))
    )
    _write_missing_reports(spark, results, output)
    return union_reports(results)


def write_raw_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    flow: str = EXPORT,
    year: int = REPORT_YEAR,
    label: str = DEFAULT_COUNTRY_LABEL,
) -> DataFrame:
    """Write all eight reports directly from raw text, in three scans instead of eight.

    The output folder must not exist. Returns the lines of each report, read back from the output.
    """
    lines = read_lines(spark, source).select("line")
    output = output or new_scratch_path(spark)
    with publish(spark, output) as staging_path:
        results = _build_reports_from_lines(lines, spellings, flow, year, label)
        # Unlike the other reports, this one includes lines with extra fields.
        amount_ranges = checkpoint(reports.amount_range_by_year_country(lines))
        results["amount_range_by_year_country"] = amount_ranges
        _write_missing_reports(spark, results, staging_path)
    return read_reports(spark, output)


def all_reports_from_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    flow: str = EXPORT,
    year: int = REPORT_YEAR,
    label: str = DEFAULT_COUNTRY_LABEL,
) -> DataFrame:
    """Write all eight reports from typed records, excluding missing values.

    The output folder must not exist. Returns the rows of all reports.
    """
    records = normalize_columns(read_records(spark, source), *FIELDS)
    filtered = sanitize_records(filter_year(filter_country(records, spellings), year))
    extremes = get_min_max_rows(
        filtered.select(record_as_line(), "price"), [], "price", ["line"]
    )
    with publish(spark, output or new_scratch_path(spark)) as staging_path:
        summary, extremes = run_concurrently(
            spark, checkpoint, [summarise_records(records), extremes]
        )
        results = reports_from_summary(summary, extremes, spellings, flow, label)
        _write_missing_reports(spark, results, staging_path)
    return union_reports(results)


def _register_output_inputs(spark: SparkSession, output: str, arguments: dict) -> None:
    """Record a run's arguments in a manifest so that it cannot be resumed with different input."""
    manifest_path = join_path(output, "_arguments.json")
    if not exists(spark, manifest_path):
        with publish(spark, manifest_path) as staging_path:
            write_json(spark, staging_path, arguments)
    elif read_json(spark, manifest_path) != arguments:
        raise FileExistsError(
            f"output was begun with other arguments or input files: {output}"
        )


def _build_reports_from_lines(
    lines: DataFrame,
    spellings: Sequence[str],
    flow: str,
    year: int,
    label: str,
    audit: bool = False,
) -> dict[str, DataFrame]:
    """Build the eight reports from the lines that have exactly ten fields.

    With ``audit``, any other line fails the run before a report is computed.
    """
    spark = lines.sparkSession
    extremes = reports.price_extremes(lines, spellings, year)
    if audit:
        summary = _summarise_and_audit(lines)
    else:
        summary, extremes = run_concurrently(
            spark, checkpoint, [_summarise_lines(lines), extremes]
        )
    return reports_from_summary(summary, extremes, spellings, flow, label)


def _summarise_lines(lines: DataFrame) -> DataFrame:
    return summarise_records(reports.parse_report_rows(lines, _SUMMARY_FIELDS))


def _summarise_and_audit(lines: DataFrame) -> DataFrame:
    """Compute the summary and audit the lines in the same scan."""
    observation = Observation()
    summary = checkpoint(
        _summarise_lines(line_checks.observe_widths(lines, observation))
    )
    # Spark prunes an empty stage from the plan, which also discards its observed metrics.
    enforce_audit(
        line_checks.audit_width(
            lines, observed=None if summary.isEmpty() else observation
        )
    )
    return summary


def _materialize_report(report: DataFrame) -> DataFrame:
    """Checkpoint a report so that it can be written and returned without recomputation.

    If the result has a single partition, an explicit ``coalesce(1)`` avoids a shuffle when sorting.
    """
    checkpointed = checkpoint(report)
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def _write_missing_reports(
    spark: SparkSession, results: Mapping[str, DataFrame], folder: str
) -> None:
    layouts = standard_layouts()

    def write_if_missing(name: str) -> None:
        if not exists(spark, join_path(folder, name)):
            write_report(results[name], layouts[name], join_path(folder, name))

    run_concurrently(spark, write_if_missing, results)
