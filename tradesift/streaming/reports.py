"""Standard reports and cleaning metrics, updated incrementally as raw lines arrive.

These jobs apply the batch transformations to a stream. Each writes a snapshot to the versioned
table ``output`` after every micro-batch and returns the latest one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.operators import reports
from tradesift.operators.aggregates import count_by
from tradesift.operators.cleaning import classify_lines
from tradesift.schema import DEFAULT_COUNTRY_LABEL, DEFAULT_COUNTRY_SPELLINGS
from tradesift.sources.scratch import new_scratch_path
from tradesift.streaming.runner import Pace, write_aggregate_snapshots, read_line_stream


def stream_cleaning_metrics(
    spark: SparkSession, source: str, output: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Count lines by sent date and cleaning status to help detect bad deliveries."""
    classified_df = classify_lines(read_line_stream(spark, source, pace))
    counts = count_by(
        classified_df.withColumn("sent_day", F.to_date("sent_at")), "sent_day", "status"
    )
    return write_aggregate_snapshots(counts, output or new_scratch_path(spark), pace)


def stream_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    label: str = DEFAULT_COUNTRY_LABEL,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update reports 1 to 4: counts for one country and by year, category and flow."""
    counts = reports.all_counts(read_line_stream(spark, source, pace), spellings, label)
    return write_aggregate_snapshots(counts, output or new_scratch_path(spark), pace)


def stream_avg_price_by_year(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update reports 5 and 7: one country's average overall and export prices by year."""
    avg_prices = reports.avg_overall_and_export_prices(
        read_line_stream(spark, source, pace), spellings
    )
    return write_aggregate_snapshots(
        avg_prices, output or new_scratch_path(spark), pace
    )


def stream_price_extremes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update report 6: one country's lowest- and highest-priced line for every year."""
    extremes = reports.price_extremes_by_year(
        read_line_stream(spark, source, pace), spellings
    )
    return write_aggregate_snapshots(extremes, output or new_scratch_path(spark), pace)


def stream_amount_range(
    spark: SparkSession, source: str, output: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update report 8: the minimum and maximum amount by year and country."""
    ranges = reports.amount_range_by_year_country(read_line_stream(spark, source, pace))
    return write_aggregate_snapshots(ranges, output or new_scratch_path(spark), pace)
