"""Data quality checks on text lines: malformed input, rejected lines and report discrepancies."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradesift.functions.fields import count_fields, split_plain_fields
from tradesift.functions.numbers import parse_integer, parse_number
from tradesift.functions.text import is_in_ignore_case, trim
from tradesift.operators.aggregates import count_by
from tradesift.operators.cleaning import EMITTED, REJECTED_STATUSES, classify_lines
from tradesift.operators.filters import is_valid_year, require
from tradesift.operators.ingest import (
    compute_once,
    drop_headers,
    filter_width,
    split_plain,
)
from tradesift.operators.ranking import with_line_numbers, top_n_per_group
from tradesift.operators.reports import cast_report_fields, parse_report_rows
from tradesift.schema import (
    FIELDS,
    DEFAULT_COUNTRY_SPELLINGS,
    NUMBER_FIELDS,
    NUMBER_FILL,
    FIELD_COUNT,
)


def count_statuses(lines: DataFrame) -> DataFrame:
    """Count non-empty lines by cleaning status."""
    return count_by(classify_lines(lines), "status")


def audit_width(
    lines: DataFrame, width: int = FIELD_COUNT, observed: Observation | None = None
) -> DataFrame:
    """Return one row with the total and malformed line counts and an ``ok`` flag.

    A line is malformed unless a plain split yields exactly ``width`` fields. If ``observed`` is
    given, its metrics from ``observe_widths`` are reused instead of rescanning the lines.
    """
    if observed is None:
        counts = lines.agg(*_width_count_aggs(width))
    else:
        observed_counts = [
            F.lit(n).cast("bigint").alias(name) for name, n in observed.get.items()
        ]
        counts = lines.sparkSession.range(1, numPartitions=1).select(observed_counts)
    return counts.withColumn("ok", F.col("n_bad") == 0)


def observe_widths(
    lines: DataFrame, observation: Observation, width: int = FIELD_COUNT
) -> DataFrame:
    """Attach an observation that collects the ``audit_width`` counts without an extra scan."""
    return lines.observe(observation, *_width_count_aggs(width))


def _width_count_aggs(width: int) -> list[Column]:
    is_malformed = count_fields(F.col("line")) != width
    return [F.count("*").alias("n_lines"), F.count_if(is_malformed).alias("n_bad")]


def list_malformed(lines: DataFrame, width: int = FIELD_COUNT) -> DataFrame:
    """Return the file name, line number and field count of lines without ``width`` fields."""
    field_counts = lines.withColumn("n_fields", count_fields(F.col("line")))
    malformed = field_counts.filter(F.col("n_fields") != width)
    numbered = (
        malformed
        if "line_number" in lines.columns
        else with_line_numbers(lines, malformed)
    )
    return numbered.select("file_name", "line_number", "n_fields")


def preview_files(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` lines of each file, split on every separator."""
    first_lines = top_n_per_group(
        lines, ["file_name"], ["line_id"], limit, "line_number"
    )
    return first_lines.select(
        "file_name", "line_number", split_plain_fields(F.col("line")).alias("fields")
    )


def validate_deliveries(
    lines: DataFrame, max_rejected_share: float = 0.05
) -> DataFrame:
    """Return line counts and a ``passed`` flag for each file.

    A file passes if it has emitted records and its rejected share is within the threshold. The
    comparison uses decimal arithmetic so that a file exactly at the threshold passes. Previously
    classified input may provide ``status`` instead of ``line``.
    """
    classified = classify_lines(lines) if "line" in lines.columns else lines
    n_emitted = F.col("n_emitted")
    n_rejected = F.col("n_rejected")
    max_rejected = (n_emitted + n_rejected) * F.lit(Decimal(str(max_rejected_share)))
    return (
        classified.groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("status") == EMITTED).alias("n_emitted"),
            F.count_if(F.col("status").isin(*REJECTED_STATUSES)).alias("n_rejected"),
        )
        .withColumn("passed", (n_emitted > 0) & (n_rejected <= max_rejected))
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute total, blank, invalid and distinct value counts and the maximum length per field.

    Values are pre-aggregated so that each distinct value is parsed and measured only once.
    """
    rows = filter_width(split_plain(drop_headers(lines, unquote=False)))
    value, n = F.col("value"), F.col("n")
    value_counts = (
        rows.select(F.posexplode("fields").alias("position", "value"))
        .groupBy("position", trim(value).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    placeholder_rows = lines.sparkSession.range(0, FIELD_COUNT, 1, 1).select(
        F.col("id").cast("int").alias("position"),
        F.lit("").alias("value"),
        F.lit(0).alias("n"),
    )
    field_name = F.get(F.lit(list(FIELDS)), F.col("position"))
    is_valid = (
        F.when(
            field_name == "year",
            F.coalesce(is_valid_year(parse_integer(value)), F.lit(False)),
        )
        .when(field_name.isin(*NUMBER_FIELDS), parse_number(value).isNotNull())
        .otherwise(True)
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    return (
        value_counts.unionByName(placeholder_rows)
        .groupBy(field_name.alias("field_name"))
        .agg(
            F.sum(n).alias("n_values"),
            count_where(value == "").alias("n_blank"),
            count_where((value != "") & ~is_valid).alias("n_invalid"),
            F.count_if(value != "").alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def compare_parsers(lines: DataFrame) -> DataFrame:
    """Return lines accepted by only the cleaner or only the yearly report, with the parsed year."""
    line = F.col("line")
    plain_fields = F.when(line.contains('"'), split_plain_fields(line)).otherwise(
        F.col("fields")
    )
    raw_year = F.get("plain", FIELDS.index("year"))
    report_year = F.when(F.size("plain") == FIELD_COUNT, parse_integer(raw_year))
    is_emitted = F.col("status").eqNullSafe(EMITTED)
    return (
        classify_lines(lines)
        .transform(compute_once, plain=plain_fields)
        .transform(compute_once, report_year=report_year)
        .filter(is_emitted != F.col("report_year").isNotNull())
        .select(
            "line_id",
            "file_name",
            F.when(is_emitted, "cleaner").otherwise("report").alias("accepted_by"),
            F.when(is_emitted, F.col("year"))
            .otherwise(F.col("report_year"))
            .alias("year"),
        )
    )


def reconcile_report_totals(
    lines: DataFrame, spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS
) -> DataFrame:
    """Count the lines each report includes per file and check that the totals agree."""
    rows = cast_report_fields(
        split_plain(lines), ["country", "year", "category", "flow"]
    )
    is_target_country = is_in_ignore_case(F.col("country"), spellings)
    has_year = F.col("year").isNotNull()
    has_price = parse_number(F.get("fields", FIELDS.index("price"))).isNotNull()
    count_conditions = {
        "n_year": has_year,
        "n_category": F.col("category").isNotNull(),
        "n_flow": F.col("flow").isNotNull(),
        "n_country": is_target_country,
        "n_priced": is_target_country & has_year & has_price,
    }
    has_expected_width = F.size("fields") == FIELD_COUNT
    totals = rows.groupBy("file_name").agg(
        *[
            F.count_if(has_expected_width & condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    return totals.withColumn(
        "agree",
        (totals.n_year == totals.n_category)
        & (totals.n_year == totals.n_flow)
        & (totals.n_priced == totals.n_country),
    )


def fill_value_bias(cleaned_lines: DataFrame) -> DataFrame:
    """Compute the mean cleaned price per country and year, with and without fill values."""
    rows = require(
        parse_report_rows(cleaned_lines, ["country", "year", "price"]),
        "country",
        "year",
        "price",
    )
    is_filled = trim(F.get("fields", FIELDS.index("price"))) == str(NUMBER_FILL)
    return rows.groupBy("country", "year").agg(
        F.count("*").alias("n"),
        F.count_if(is_filled).alias("n_filled"),
        F.avg("price").alias("avg_with_fill"),
        F.avg(F.when(~is_filled, F.col("price"))).alias("avg_without_fill"),
    )
