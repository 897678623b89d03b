"""Price statistics over typed records, excluding subtotal rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.operators.aggregates import get_min_max_rows, mean_by
from tradesift.operators.filters import (
    drop_subtotals,
    filter_country,
    filter_flow,
    filter_valid_year,
    filter_positive,
)
from tradesift.operators.lookup import Lookup
from tradesift.operators.quantiles import exact_quantiles
from tradesift.operators.tidying import get_complete_details, normalize_columns
from tradesift.schema import FIELDS, DEFAULT_COUNTRY_SPELLINGS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
INDEX_BASE = 100.0


def avg_price_all_countries(records: DataFrame) -> DataFrame:
    """Compute the mean price and its year-over-year ``growth`` per country, flow and year."""
    means = mean_by(
        _prepare_price_series(records), ["country", "flow", "year"], "price"
    )
    previous_avg = _previous_year_value("avg_price", "country", "flow")
    growth = F.when(previous_avg > 0, F.col("avg_price") / previous_avg)
    return means.select(
        "country", "flow", "year", "n", "avg_price", growth.alias("growth")
    )


def median_price_by_year(
    records: DataFrame, spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS
) -> DataFrame:
    """Compute exact price quartiles per year for one country."""
    prices = filter_country(
        get_complete_details(records, "country", "year", "price"), spellings
    )
    return exact_quantiles(prices, ["year"], "price", QUARTILES)


def price_extremes_all_countries(records: DataFrame) -> DataFrame:
    """Return the min- and max-price records per country and year, breaking ties by lowest id."""
    keys = ["country", "year"]
    payload = ["record_id", *[name for name in FIELDS if name not in (*keys, "price")]]
    details = drop_subtotals(normalize_columns(records, "record_id", *FIELDS))
    return get_min_max_rows(details, keys, "price", payload).select(
        "extreme", "record_id", *FIELDS
    )


def clipped_avg_price(
    records: DataFrame, passes: int = 5, n_sigma: float = 3.0
) -> DataFrame:
    """Compute the mean price per year and flow after sigma clipping.

    Each pass permanently drops prices more than ``n_sigma`` standard deviations from the mean of
    the remaining prices. The retained prices always form a contiguous range, so a pass needs only
    the previous pass's per-group statistics and one scan of three cached columns.
    """
    keys = ["year", "flow"]
    price = F.col("price")
    aggs = [
        F.count("*").alias("n_kept"),
        F.avg(price).alias("avg_price"),
        F.stddev_samp(price).alias("deviation"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    ]
    within_threshold = F.abs(price - F.col("avg_price")) <= n_sigma * F.col("deviation")
    is_inlier = price.between(F.col("low"), F.col("high")) & (
        (F.col("low") == F.col("high")) | within_threshold
    )

    prices = get_complete_details(records, *keys, "price").persist()
    try:
        stats = Lookup(prices.groupBy(*keys).agg(F.count("*").alias("n"), *aggs), keys)
        for _ in range(passes):
            stats = Lookup(
                stats.join(prices).filter(is_inlier).groupBy(*keys, "n").agg(*aggs),
                keys,
            )
    finally:
        prices.unpersist()
    return stats.table.select(*keys, "n", "n_kept", "avg_price")


def export_price_index(records: DataFrame) -> DataFrame:
    """Compute a chained Jevons index of each country's export prices per kilogram.

    Each year is linked to the previous one by the geometric mean of the price ratios of the codes
    traded in both. A year with no matching codes starts a new chain at 100. Window partitions are
    bounded to one row per valid year.
    """
    details = get_complete_details(
        records, "country", "year", "commodity_code", "flow", "price", "weight"
    )
    exports = filter_positive(
        filter_flow(filter_valid_year(details)), "price", "weight"
    )
    log_change = F.col("log_value") - _previous_year_value(
        "log_value", "country", "commodity_code"
    )
    links = (
        exports.groupBy("country", "commodity_code", "year")
        .agg((F.log(F.sum("price")) - F.log(F.sum("weight"))).alias("log_value"))
        .withColumn("change", log_change)
        .groupBy("country", "year")
        .agg(F.count("change").alias("n_matched"), F.avg("change").alias("link"))
    )
    chain_id = F.count_if(F.col("n_matched") == 0).over(
        Window.partitionBy("country").orderBy("year")
    )
    chain_window = Window.partitionBy("country", "chain").orderBy("year")
    price_index = INDEX_BASE * F.exp(
        F.sum(F.coalesce("link", F.lit(0.0))).over(chain_window)
    )
    return links.withColumn("chain", chain_id).select(
        "country", "year", "n_matched", price_index.alias("price_index")
    )


def price_trend_forecast(
    records: DataFrame, year: int = 2017, min_years: int = 3
) -> DataFrame:
    """Forecast the price in ``year`` per country and flow using a log-linear least-squares fit.

    Years are offset from the forecast year, so the intercept is the forecast log price.
    """
    log_price = F.log("price")
    year_offset = F.col("year") - year
    return (
        filter_positive(_prepare_price_series(records), "price")
        .groupBy("country", "flow")
        .agg(
            F.count("*").alias("n"),
            F.exp(F.regr_slope(log_price, year_offset)).alias("yearly_growth"),
            F.exp(F.regr_intercept(log_price, year_offset)).alias("forecast_price"),
            F.count_distinct("year").alias("n_years"),
        )
        .filter(F.col("n_years") >= min_years)
        .drop("n_years")
    )


def _prepare_price_series(records: DataFrame) -> DataFrame:
    """Return priced detail records with a valid year, lowercasing ``flow``."""
    details = filter_valid_year(
        get_complete_details(records, "country", "flow", "year", "price")
    )
    return details.withColumn("flow", F.lower("flow"))


def _previous_year_value(column: str, *partition_keys: str) -> Column:
    """Return the column's value for the previous calendar year, or null if that year is missing."""
    window = Window.partitionBy(*partition_keys).orderBy("year")
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag(column).over(window)
    )
