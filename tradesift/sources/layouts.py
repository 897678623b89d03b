"""Text layouts for reports: each line is a key, a tab and the formatted values, sorted by key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.functions.numbers import format_number
from tradesift.functions.text import replace
from tradesift.schema import MAX_LABEL, MIN_LABEL
from tradesift.sources.folders import publish, require_absent
from tradesift.sources.scratch import checkpoint
from tradesift.sources.text import write_text


class ReportLayout(NamedTuple):
    """A report's sort order and the expression that formats each row as a line."""

    order: Sequence[Column | str]
    line: Column


def counts(key: str) -> ReportLayout:
    """Return the layout for ``2016<tab>42``."""
    return ReportLayout([key], F.format_string("%s\t%d", key, "n"))


def mean_price_layout() -> ReportLayout:
    """Return the layout for ``2016<tab>12.50<tab>count=4``."""
    return ReportLayout(
        ["year"], F.format_string("%d\t%.2f\tcount=%d", "year", "avg_price", "n")
    )


def mean_export_price_layout() -> ReportLayout:
    """Return the layout for ``2016<tab>12.50 (count=4)``."""
    return ReportLayout(
        ["year"], F.format_string("%d\t%.2f (count=%d)", "year", "avg_price", "n")
    )


def price_extremes(
    min_label: str = MIN_LABEL, max_label: str = MAX_LABEL
) -> ReportLayout:
    """Return the layout for ``label<tab>full line<tab>price=12.50``, lowest price first."""
    label = F.when(F.col("extreme") == "min", min_label).otherwise(max_label)
    line = F.format_string("%s\t%s\tprice=%.2f", label, "line", "price")
    return ReportLayout([F.desc("extreme")], line)


def amount_range_layout() -> ReportLayout:
    """Return the layout for ``2016,Chile<tab>Min: 4.0 | Max: 2.0E7``."""
    min_text = format_number(F.col("min_amount"))
    max_text = format_number(F.col("max_amount"))
    line = F.format_string(
        "%d,%s\tMin: %s | Max: %s", "year", "country", min_text, max_text
    )
    return ReportLayout(["year", "country"], line)


def standard_layouts() -> dict[str, ReportLayout]:
    """Return the layouts of the eight standard reports, keyed by report name."""
    return {
        "count_for_country": counts("label"),
        "count_by_year": counts("year"),
        "count_by_category": counts("category"),
        "count_by_flow": counts("flow"),
        "avg_price_by_year": mean_price_layout(),
        "price_extremes": price_extremes(),
        "avg_export_price_by_year": mean_export_price_layout(),
        "amount_range_by_year_country": amount_range_layout(),
    }


def write_report(report: DataFrame, layout: ReportLayout, path: str) -> None:
    """Write a report to a folder that must not exist. File name order matches key order.

    Line breaks in keys are replaced with spaces so that each row stays on one line.
    """
    line = replace(replace(layout.line, "\r", " "), "\n", " ")
    with publish(report.sparkSession, path) as staging_path:
        write_text(
            report.orderBy(*layout.order).select(line.alias("line")), staging_path
        )


def publish_report(
    report: DataFrame, layout: ReportLayout, output: str | None
) -> DataFrame:
    """Write a report if an output path is given, and return its rows without a second scan."""
    if output is None:
        return report
    require_absent(report.sparkSession, output)
    report = checkpoint(report)
    write_report(report, layout, output)
    return report


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all reports under a folder, with the report name in a ``report`` column."""
    report_name = F.element_at(F.split("_metadata.file_path", "/"), -2)
    lines = spark.read.text(folder, recursiveFileLookup=True)
    return lines.select(report_name.alias("report"), F.col("value").alias("line"))
