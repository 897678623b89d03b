"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.operators.tidying import get_complete_details

ALL_YEARS = "all"
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch that tracks k items overcounts by at most this factor times N / k.
_OVERCOUNT_FACTOR = 3.5 * 0.75

# Pre-merge the per-task sketches into this many buckets so that no single task reads them all.
_MERGE_BUCKETS = 256


def approx_price_quantiles(records: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate price quantiles per year and flow, accurate to within ``rank_error`` * n ranks."""
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), int(1 / rank_error)
    )
    quantile_columns = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(PRICE_QUANTILES)
    ]
    return (
        get_complete_details(records, "year", "flow", "price")
        .groupBy("year", "flow")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .select("year", "flow", "n", *quantile_columns)
    )


def build_commodity_sketches(records: DataFrame, precision: int = 13) -> DataFrame:
    """Return the record count and a HyperLogLog ``sketch`` of commodity codes per country and year.

    A sketch takes at most 2 ** ``precision`` bytes; 13 gives a standard error of about 1 percent.
    """
    return (
        get_complete_details(records, "country", "year", "commodity_code")
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("commodity_code", precision).alias("sketch"),
        )
    )


def estimate_distinct_commodities(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct code count per country and ``period`` (each year, and all years)."""
    yearly = sketches.select(
        "country", F.col("year").cast("string").alias("period"), "n", "sketch"
    )
    overall = sketches.groupBy("country").agg(
        F.lit(ALL_YEARS).alias("period"),
        F.sum("n").alias("n"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return yearly.unionByName(overall).select(
        "country", "period", "n", F.hll_sketch_estimate("sketch").alias("n_commodities")
    )


def find_frequent_commodities(
    records: DataFrame, min_share: float = 0.001, max_error: float = 0.00015
) -> DataFrame:
    """Find the descriptions that occur in at least ``min_share`` of records, with estimated counts.

    Estimates never undercount, and overcount by at most ``max_error`` times the record count. There
    are therefore no false negatives, and the long tail of rare descriptions is never shuffled.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be above 0 and below min_share")
    k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = F.lit(max(k, math.ceil(_OVERCOUNT_FACTOR / max_error)))
    sketch = F.call_function("approx_top_k_accumulate", "commodity", max_items_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(k))
    return (
        get_complete_details(records, "commodity")
        .withColumn("lot", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lot")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .groupBy(F.lit(True))
        .agg(F.sum("n").alias("n"), merged_sketch.alias("sketch"))
        .select("n", F.inline(top_k))
        .filter(F.col("count") / F.col("n") >= min_share)
        .select(F.col("item").alias("commodity"), F.col("count").alias("n_estimate"))
    )
