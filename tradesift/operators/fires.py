"""Parse and aggregate comma-separated forest-fire records using the shared ingest steps."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradesift.functions.text import trim
from tradesift.operators.aggregates import min_max_aggs
from tradesift.operators.filters import require
from tradesift.operators.ingest import compute_once, split_plain, type_fields

FIRE_TYPES = {
    "x": "int",
    "y": "int",
    "month": "string",
    "day": "string",
    "ffmc": "double",
    "dmc": "double",
    "dc": "double",
    "isi": "double",
    "temperature": "double",
    "humidity": "double",
    "wind": "double",
    "rain": "double",
    "area": "double",
}
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
ALL_MONTHS = "all"
RANGE_MEASURES = ("temperature", "wind", "area")


def parse_fires(
    lines: DataFrame, columns: tuple[str, ...] = (), counters: Observation | None = None
) -> DataFrame:
    """Parse lines with 13 fields and a valid month into typed ``columns`` (all by default).

    Invalid values in other fields become null. ``counters`` records the number of ``loaded`` lines
    and of non-empty ``rejected`` lines.
    """
    columns = columns or tuple(FIRE_TYPES)
    is_fire = F.col("is_fire")
    rows = compute_once(split_plain(lines, ","), is_fire=_is_fire_record())
    if counters is not None:
        rejected_count = F.count_if(~is_fire & (F.col("line") != "")).alias("rejected")
        rows = rows.observe(
            counters, F.count_if(is_fire).alias("loaded"), rejected_count
        )
    typed_rows = type_fields(
        rows.filter(is_fire), columns, FIRE_TYPES, decimal_comma=False
    )
    lowercase_columns = {
        name: F.lower(name) for name in columns if FIRE_TYPES[name] == "string"
    }
    return typed_rows.withColumns(lowercase_columns).select("line_id", *columns)


def avg_temperature(fires: DataFrame) -> DataFrame:
    """Compute the fire count and mean temperature per month and overall."""
    return (
        require(fires, "temperature")
        .rollup("month")
        .agg(F.count("*").alias("n"), F.avg("temperature").alias("avg_temperature"))
        .fillna({"month": ALL_MONTHS})
    )


def monthly_ranges(fires: DataFrame) -> DataFrame:
    """Compute the fire count and the min/max temperature, wind and burnt area per month."""
    range_aggs = [agg for measure in RANGE_MEASURES for agg in min_max_aggs(measure)]
    return fires.groupBy("month").agg(F.count("*").alias("n"), *range_aggs)


def _is_fire_record() -> Column:
    month = F.lower(trim(F.get("fields", list(FIRE_TYPES).index("month"))))
    return (F.size("fields") == len(FIRE_TYPES)) & month.isin(*MONTHS)
