"""Build all eight standard reports from typed records without a separate scan for each."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.operators.aggregates import min_max_aggs
from tradesift.operators.filters import filter_country, filter_flow, require
from tradesift.schema import EXPORT, DEFAULT_COUNTRY_LABEL, DEFAULT_COUNTRY_SPELLINGS

REPORT_KEYS = {
    "count_for_country": ["label"],
    "count_by_year": ["year"],
    "count_by_category": ["category"],
    "count_by_flow": ["flow"],
    "avg_price_by_year": ["year"],
    "price_extremes": ["extreme"],
    "avg_export_price_by_year": ["year"],
    "amount_range_by_year_country": ["year", "country"],
}


def summarise_records(records: DataFrame) -> DataFrame:
    """Aggregate records by (year, country, flow) and by category in a single scan.

    A key is null if its value is missing or the row belongs to the other grouping set. The reports
    drop null keys, so the two cases do not need to be distinguished.
    """
    grouping_sets = [["year", "country", "flow"], ["category"]]
    return records.groupingSets(
        grouping_sets, "year", "country", "flow", "category"
    ).agg(
        F.count("*").alias("n"),
        F.count("price").alias("n_priced"),
        F.sum("price").alias("total_price"),
        *min_max_aggs("amount"),
    )


def reports_from_summary(
    summary: DataFrame,
    extremes: DataFrame,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS,
    flow: str = EXPORT,
    label: str = DEFAULT_COUNTRY_LABEL,
) -> dict[str, DataFrame]:
    """Return the eight reports by name. ``extremes`` supplies the full lines that the summary lacks."""
    country_summary = filter_country(summary, spellings)
    grouped_amounts = require(summary, "year", "country", "min_amount").groupBy(
        "year", "country"
    )
    return {
        "count_for_country": _rollup_counts(
            country_summary.withColumn("label", F.lit(label)), "label"
        ),
        "count_by_year": _rollup_counts(summary, "year"),
        "count_by_category": _rollup_counts(summary, "category"),
        "count_by_flow": _rollup_counts(summary, "flow"),
        "avg_price_by_year": _rollup_mean_prices(country_summary),
        "price_extremes": extremes,
        "avg_export_price_by_year": _rollup_mean_prices(
            filter_flow(country_summary, flow)
        ),
        "amount_range_by_year_country": grouped_amounts.agg(
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
        ),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports under a common schema, filling missing columns with null."""

    def align_schema(name: str, report: DataFrame) -> DataFrame:
        def resolve_column(data_type: str, *candidates: str) -> Column:
            matches = [
                F.col(column) for column in candidates if column in report.columns
            ]
            return matches[0] if matches else F.lit(None).cast(data_type)

        return report.select(
            F.lit(name).alias("report"),
            F.concat_ws(",", *REPORT_KEYS[name]).alias("report_key"),
            resolve_column("bigint", "n").alias("n"),
            resolve_column("double", "avg_price").alias("avg_price"),
            resolve_column("double", "min_amount", "price").alias("low"),
            resolve_column("double", "max_amount", "price").alias("high"),
        )

    return reduce(
        DataFrame.unionByName, [align_schema(*item) for item in reports.items()]
    )


def _rollup_counts(summary: DataFrame, key: str) -> DataFrame:
    return require(summary, key).groupBy(key).agg(F.sum("n").alias("n"))


def _rollup_mean_prices(summary: DataFrame) -> DataFrame:
    n_priced = F.sum("n_priced")
    return (
        require(summary, "year", "total_price")
        .groupBy("year")
        .agg((F.sum("total_price") / n_priced).alias("avg_price"), n_priced.alias("n"))
    )
