"""The eight standard reports over text lines, for both batch and streaming input.

Report parsing is simpler than the cleaner's: it splits on every semicolon, treats quotes as
ordinary characters and does not validate the year range. An invalid value causes a line to be
skipped only if the report needs that field.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.functions.fields import get_plain_field
from tradesift.functions.text import is_in_ignore_case, trim
from tradesift.operators.aggregates import (
    count_by,
    get_min_max_rows,
    mean_by,
    min_max_by,
)
from tradesift.operators.filters import (
    filter_country,
    filter_flow,
    filter_year,
    require,
)
from tradesift.operators.ingest import (
    compute_once,
    filter_width,
    split_plain,
    type_fields,
)
from tradesift.schema import (
    EXPORT,
    DEFAULT_COUNTRY_LABEL,
    DEFAULT_COUNTRY_SPELLINGS,
    REPORT_YEAR,
)

# The only header the amount report filters explicitly; others are dropped as their year won't parse.
_AMOUNT_REPORT_HEADER = "Country;"


def cast_report_fields(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the split fields. A flow or category equal to its column header becomes null."""
    rows = type_fields(rows, columns)
    for name in sorted({"flow", "category"}.intersection(columns)):
        rows = rows.withColumn(
            name, F.when(~is_in_ignore_case(F.col(name), name), F.col(name))
        )
    return compute_once(rows, *columns)


def parse_report_rows(
    lines: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Parse the lines that have ten fields and cast the requested columns."""
    return cast_report_fields(filter_width(split_plain(lines), exact=exact), columns)


def filter_country_lines(
    lines: DataFrame, spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS
) -> DataFrame:
    """Filter lines to one country by their first field, to avoid splitting the other lines."""
    with_country = compute_once(lines, country=trim(get_plain_field(F.col("line"), 0)))
    return filter_country(with_country, spellings).drop("country")


def count_for_country(
    lines: DataFrame,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    label: str = DEFAULT_COUNTRY_LABEL,
) -> DataFrame:
    """Count one country's lines regardless of other field values. Return no row if the count is 0."""
    rows = filter_width(split_plain(filter_country_lines(lines, spellings)))
    return rows.agg(F.lit(label).alias("label"), F.count("*").alias("n")).filter(
        F.col("n") > 0
    )


def count_by_field(lines: DataFrame, field: str) -> DataFrame:
    """Count lines grouped by a field, such as year, category or flow."""
    return count_by(parse_report_rows(lines, [field]), field)


def all_counts(
    lines: DataFrame,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    label: str = DEFAULT_COUNTRY_LABEL,
) -> DataFrame:
    """Compute the four count reports in one aggregation, as ``report``, ``report_key`` and ``n``."""
    report_keys = {
        "count_for_country": F.when(
            is_in_ignore_case(F.col("country"), spellings), label
        ),
        "count_by_year": F.col("year").cast("string"),
        "count_by_category": F.col("category"),
        "count_by_flow": F.col("flow"),
    }
    unpivoted = (
        parse_report_rows(lines, ["country", "year", "category", "flow"])
        .withColumns(report_keys)
        .unpivot([], list(report_keys), "report", "report_key")
    )
    return count_by(unpivoted, "report", "report_key")


def avg_price_by_year(
    lines: DataFrame,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    flow: str | None = None,
) -> DataFrame:
    """Return one country's average price per year, optionally filtered by flow."""
    rows = parse_report_rows(
        filter_country_lines(lines, spellings), ["flow", "year", "price"]
    )
    return mean_by(filter_flow(rows, flow) if flow else rows, ["year"], "price")


def avg_overall_and_export_prices(
    lines: DataFrame,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    flow: str = EXPORT,
) -> DataFrame:
    """Return one country's average price and average export price, with one row per year."""
    rows = parse_report_rows(
        filter_country_lines(lines, spellings), ["flow", "year", "price"]
    )
    export_price = F.when(is_in_ignore_case(F.col("flow"), flow), F.col("price"))
    return (
        require(rows, "year", "price")
        .groupBy("year")
        .agg(
            F.count("*").alias("n"),
            F.avg("price").alias("avg_price"),
            F.count(export_price).alias("n_export"),
            F.avg(export_price).alias("avg_export_price"),
        )
    )


def price_extremes(
    lines: DataFrame,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return the lowest- and highest-priced lines for one country and year, including subtotals."""
    rows = parse_report_rows(filter_country_lines(lines, spellings), ["year", "price"])
    return get_min_max_rows(filter_year(rows, year), [], "price", ["line"])


def price_extremes_by_year(
    lines: DataFrame, spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS
) -> DataFrame:
    """Return one country's lowest- and highest-priced lines for each year."""
    rows = parse_report_rows(filter_country_lines(lines, spellings), ["year", "price"])
    return get_min_max_rows(rows, ["year"], "price", ["line"])


def amount_range_by_year_country(lines: DataFrame) -> DataFrame:
    """Return the minimum and maximum amount per year and country. Extra fields are allowed."""
    lines = lines.filter(~F.col("line").startswith(_AMOUNT_REPORT_HEADER))
    rows = parse_report_rows(lines, ["year", "country", "amount"], exact=False)
    return min_max_by(rows, ["year", "country"], "amount")
