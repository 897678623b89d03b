"""Read-only analytics jobs over typed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradesift.operators import counts, linking, prices, trade
from tradesift.schema import DEFAULT_COUNTRY_SPELLINGS
from tradesift.sources.inputs import read_named_table, read_records


def count_by_country(
    spark: SparkSession, source: str, *, aliases: str | None = None
) -> DataFrame:
    """Count records per country using the alias table, and report unmatched spellings."""
    country_aliases = read_named_table(spark, aliases or source, "country_aliases")
    return counts.count_by_country(read_records(spark, source), country_aliases)


def count_cube(spark: SparkSession, source: str) -> DataFrame:
    """Count records by year, category and flow, including all subtotals and the grand total."""
    return counts.count_cube(read_records(spark, source))


def avg_price_all_countries(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean price per country, flow and year, with the year-over-year change."""
    return prices.avg_price_all_countries(read_records(spark, source))


def median_price_by_year(
    spark: SparkSession,
    source: str,
    *,
    spellings: Sequence[str] = DEFAULT_COUNTRY_SPELLINGS
) -> DataFrame:
    """Compute one country's exact price quartiles per year, which are robust to outliers."""
    return prices.median_price_by_year(read_records(spark, source), spellings)


def price_extremes_all_countries(spark: SparkSession, source: str) -> DataFrame:
    """Return the lowest- and highest-priced records per country and year, excluding subtotals."""
    return prices.price_extremes_all_countries(read_records(spark, source))


def clipped_avg_price(
    spark: SparkSession, source: str, *, passes: int = 5
) -> DataFrame:
    """Compute the mean price per year and flow after iteratively removing outliers."""
    return prices.clipped_avg_price(read_records(spark, source), passes)


def export_price_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute a chained export price index per country, controlling for the commodity mix."""
    return prices.export_price_index(read_records(spark, source))


def price_trend_forecast(
    spark: SparkSession, source: str, *, year: int = 2017
) -> DataFrame:
    """Fit annual price growth per country and flow, and forecast the typical price for ``year``."""
    return prices.price_trend_forecast(read_records(spark, source), year)


def amount_range_by_unit(spark: SparkSession, source: str) -> DataFrame:
    """Compute the range and sum of amounts per year, country and unit, to avoid mixing units."""
    return trade.amount_range_by_unit(read_records(spark, source))


def top_export_commodities(
    spark: SparkSession, source: str, *, limit: int = 10
) -> DataFrame:
    """Return the top commodities by export value per country and year."""
    return trade.top_export_commodities(read_records(spark, source), limit)


def trade_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute exports, imports and the trade balance per country and year."""
    return trade.trade_balance(read_records(spark, source))


def export_market_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute each country's share of world exports and Balassa index per category and year."""
    return trade.export_market_shares(read_records(spark, source))


def country_spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group country spellings that are typos or variants of each other."""
    return linking.group_country_spellings(read_records(spark, source))


def propose_aliases(
    spark: SparkSession, source: str, *, aliases: str | None = None
) -> DataFrame:
    """Propose alias table rows for unmatched spellings that are typos of known aliases."""
    country_aliases = read_named_table(spark, aliases or source, "country_aliases")
    return linking.propose_aliases(read_records(spark, source), country_aliases)


def commodity_families(spark: SparkSession, source: str) -> DataFrame:
    """Group the codes of renumbered or renamed commodities to keep time series continuous."""
    return linking.commodity_families(read_records(spark, source))
