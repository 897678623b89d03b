"""Data quality checks on typed records, for issues that cleaning does not catch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesift.operators.aggregates import most_frequent, min_max_aggs
from tradesift.operators.filters import (
    filter_valid_year,
    is_valid_year,
    require,
    filter_has_code,
    filter_positive,
)
from tradesift.operators.lookup import Lookup
from tradesift.operators.quantiles import exact_quantiles
from tradesift.operators.tidying import normalize_columns
from tradesift.schema import FIELDS, NUMBER_FIELDS, SUBTOTAL_CODE


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate on the normalized fields, keeping the first loaded record and adding ``n_copies``.

    The aggregation is sort-based. Prefixing the key with a hash short-circuits most comparisons.
    """
    load_order = [
        name for name in ("loaded_at", "record_id") if name in records.columns
    ]
    return (
        normalize_columns(records, *load_order, *FIELDS)
        .groupBy(F.xxhash64(*FIELDS), *FIELDS)
        .agg(
            F.min(F.struct(*load_order))["record_id"].alias("record_id"),
            F.count("*").alias("n_copies"),
        )
        .select("record_id", *FIELDS, "n_copies")
    )


def reconcile_subtotals(records: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Reconcile subtotal rows against the sum of the detail rows per country, year and flow."""
    keys = ["country", "year", "flow"]
    priced = require(
        normalize_columns(records, *keys, "commodity_code", "price"), *keys, "price"
    )
    is_subtotal = F.col("commodity_code").eqNullSafe(SUBTOTAL_CODE)
    totals = priced.groupBy(*keys).agg(
        F.count_if(is_subtotal).alias("n_subtotals"),
        F.count_if(~is_subtotal).alias("n_details"),
        F.sum(F.when(is_subtotal, F.col("price"))).alias("subtotal_price"),
        F.sum(F.when(~is_subtotal, F.col("price"))).alias("detail_price"),
    )
    difference = F.abs(totals.subtotal_price - totals.detail_price)
    status = (
        F.when(totals.n_subtotals == 0, "no_subtotal")
        .when(totals.n_details == 0, "no_details")
        .when(difference <= tolerance * F.abs(totals.subtotal_price), "match")
        .otherwise("mismatch")
    )
    return totals.withColumn("status", status)


def conflicting_records(records: DataFrame) -> DataFrame:
    """Find (country, year, code, flow) keys that were reported with conflicting numeric values."""
    keys = ["country", "year", "commodity_code", "flow"]
    details = filter_has_code(
        require(
            normalize_columns(records, *keys, *NUMBER_FIELDS), "country", "year", "flow"
        )
    )
    versions = details.groupBy(*keys, *NUMBER_FIELDS).count()
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("count").alias("n_records"),
            F.count("*").alias("n_versions"),
            *min_max_aggs("price"),
        )
        .filter(F.col("n_versions") > 1)
    )


def find_reporting_gaps(records: DataFrame) -> DataFrame:
    """Find ranges of missing years within each (country, code, flow) time series.

    Each window partition contains only the distinct valid years of one series.
    """
    series_keys = ["country", "commodity_code", "flow"]
    details = filter_has_code(
        require(normalize_columns(records, *series_keys, "year"), "country", "flow")
    )
    previous_year = F.lag("year").over(Window.partitionBy(*series_keys).orderBy("year"))
    return (
        filter_valid_year(details)
        .distinct()
        .select(
            *series_keys,
            (previous_year + 1).alias("first_missing"),
            (F.col("year") - 1).alias("last_missing"),
        )
        .withColumn("n_years", F.col("last_missing") - F.col("first_missing") + 1)
        .filter(F.col("n_years") > 0)
    )


def find_unit_value_outliers(records: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find records whose price per kilogram is over ``factor`` times above or below their code's median."""
    normalized = normalize_columns(
        records, "record_id", "commodity_code", "price", "weight"
    )
    unit_values = filter_has_code(
        filter_positive(normalized, "price", "weight")
    ).select(
        "record_id",
        "commodity_code",
        F.try_divide("price", "weight").alias("unit_value"),
    )
    medians = exact_quantiles(
        unit_values, ["commodity_code"], "unit_value", {"median_unit_value": 0.5}
    )
    ratio = F.try_divide("unit_value", "median_unit_value")
    return (
        Lookup(medians, ["commodity_code"])
        .join(unit_values)
        .filter((ratio > factor) | (ratio < 1 / factor))
        .select("record_id", "commodity_code", "unit_value", "median_unit_value")
    )


def commodity_catalog(records: DataFrame) -> DataFrame:
    """Build a catalog with one row per commodity code.

    Each row has the most frequent description and category, the number of distinct descriptions,
    the year range and the record count.
    """
    code_column = "commodity_code"
    details = filter_has_code(
        normalize_columns(records, code_column, "commodity", "category", "year")
    )
    valid_year = F.when(is_valid_year(F.col("year")), F.col("year"))
    grouping_sets = [[code_column, "commodity"], [code_column, "category"]]
    counts = details.groupingSets(
        grouping_sets, code_column, "commodity", "category"
    ).agg(
        (F.grouping("category") == 0).alias("by_category"),
        F.count("*").alias("n"),
        F.min(valid_year).alias("first_year"),
        F.max(valid_year).alias("last_year"),
    )
    return counts.groupBy(code_column).agg(
        most_frequent("commodity", "n").alias("commodity"),
        most_frequent("category", "n").alias("category"),
        F.count("commodity").alias("n_wordings"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.sum(F.when(F.col("by_category"), F.col("n"))).alias("n_records"),
    )
