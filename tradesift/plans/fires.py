"""Jobs that process forest fire CSV records."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradesift.functions.numbers import format_number
from tradesift.operators import fires
from tradesift.sources.inputs import read_lines
from tradesift.sources.layouts import ReportLayout, publish_report
from tradesift.sources.scratch import new_scratch_path
from tradesift.sources.tables import create_table


def fire_load_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load cleaned fire records into a typed table and report the number of rejected lines."""
    counters = Observation()
    records = fires.parse_fires(
        read_lines(spark, source, "fire_lines"), counters=counters
    )
    return create_table(records, output or new_scratch_path(spark), figures=counters)


def fire_avg_temperature(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute monthly and overall mean temperatures, writing a report if ``output`` is set."""
    records = fires.parse_fires(
        read_lines(spark, source, "fire_lines"), ("month", "temperature")
    )
    line = F.format_string("%s\t%.2f\tcount=%d", "month", "avg_temperature", "n")
    return publish_report(
        fires.avg_temperature(records), ReportLayout(["month"], line), output
    )


def fire_monthly_ranges(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute monthly temperature, wind and burnt area ranges, optionally writing a report."""
    lines = read_lines(spark, source, "fire_lines")
    records = fires.parse_fires(lines, ("month", *fires.RANGE_MEASURES))
    ranges = map(_format_range, fires.RANGE_MEASURES)
    line = F.concat_ws("\t", "month", *ranges, F.format_string("count=%d", "n"))
    return publish_report(
        fires.monthly_ranges(records), ReportLayout(["month"], line), output
    )


def _format_range(measure: str) -> Column:
    """Format a measure's range, e.g. ``wind=0.4..9.4``, or ``wind=`` for a month with no values."""
    bounds = [format_number(F.col(f"{bound}_{measure}")) for bound in ("min", "max")]
    return F.concat(F.lit(f"{measure}="), F.concat_ws("..", *bounds))
