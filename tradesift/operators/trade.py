"""Trade volume and value aggregations over typed records. All exclude subtotal rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.functions.text import is_in_ignore_case
from tradesift.operators.aggregates import min_max_aggs
from tradesift.operators.filters import filter_flow, filter_positive
from tradesift.operators.lookup import Lookup
from tradesift.operators.ranking import top_n_per_group
from tradesift.operators.tidying import get_complete_details
from tradesift.schema import EXPORT, IMPORT
from tradesift.sources.scratch import checkpoint


def amount_range_by_unit(records: DataFrame) -> DataFrame:
    """Compute the count, min, max and sum of amounts per year, country and lowercased unit."""
    return (
        get_complete_details(records, "year", "country", "unit", "amount")
        .groupBy("year", "country", F.lower("unit").alias("unit"))
        .agg(
            F.count("*").alias("n"),
            *min_max_aggs("amount"),
            F.sum("amount").alias("total_amount"),
        )
    )


def trade_balance(records: DataFrame) -> DataFrame:
    """Compute exports, imports and the trade balance per country and year, ignoring other flows."""

    def sum_price_for_flow(flow: str) -> Column:
        return F.sum(
            F.when(is_in_ignore_case(F.col("flow"), flow), F.col("price")).otherwise(
                0.0
            )
        )

    return (
        filter_flow(
            get_complete_details(records, "country", "year", "flow", "price"),
            [EXPORT, IMPORT],
        )
        .groupBy("country", "year")
        .agg(
            sum_price_for_flow(EXPORT).alias("exports"),
            sum_price_for_flow(IMPORT).alias("imports"),
        )
        .withColumn("balance", F.col("exports") - F.col("imports"))
    )


def top_export_commodities(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top commodity codes by export value per country and year, with export shares."""
    keys = ["country", "year"]
    exports_by_code = _exports_by(records, *keys, "commodity_code")
    totals = exports_by_code.groupBy(*keys).agg(F.sum("exports").alias("all_exports"))
    return (
        top_n_per_group(
            exports_by_code, keys, [F.desc("exports"), "commodity_code"], limit, "place"
        )
        .join(totals, keys)
        .select(
            *keys,
            "place",
            "commodity_code",
            F.col("exports").alias("total_price"),
            (F.col("exports") / F.col("all_exports")).alias("share"),
        )
    )


def export_market_shares(records: DataFrame) -> DataFrame:
    """Compute each country's share of world exports and Balassa index per year and category.

    ``specialisation`` is above 1 when the country's share of a category exceeds its overall share.
    """
    exports = checkpoint(_exports_by(records, "year", "category", "country"))
    grouping_sets = {
        "of_category": ["year", "category"],
        "of_country": ["year", "country"],
        "of_year": ["year"],
    }
    joined = exports
    for total_column, keys in grouping_sets.items():
        joined = Lookup(
            exports.groupBy(*keys).agg(F.sum("exports").alias(total_column)), keys
        ).join(joined)
    market_share = F.col("exports") / F.col("of_category")
    return joined.select(
        *exports.columns,
        market_share.alias("market_share"),
        F.try_divide(market_share, F.col("of_country") / F.col("of_year")).alias(
            "specialisation"
        ),
    )


def _exports_by(records: DataFrame, *keys: str) -> DataFrame:
    """Sum positive export prices into an ``exports`` column, grouped by ``keys``."""
    exports = filter_positive(
        filter_flow(get_complete_details(records, "flow", *keys, "price")), "price"
    )
    return exports.groupBy(*keys).agg(F.sum("price").alias("exports"))
