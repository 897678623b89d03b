"""Incrementally maintain price counts, means and ranges per country and year as revisions arrive.

A minimum cannot be retracted, so each group affected by a revision must be recomputed from its
prices. The base prices are therefore stored once, bucketed by year and sorted by id, alongside the
latest revision of each record. A batch looks up only its own ids and reads only the buckets of the
affected groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.operators.aggregates import min_max_aggs
from tradesift.operators.filters import require
from tradesift.operators.lookup import Lookup
from tradesift.operators.revisions import get_latest_revisions, get_newer_revisions
from tradesift.operators.tidying import normalize_columns
from tradesift.sources.scratch import stage_as_parquet

GROUP_KEYS = ["country", "year"]
BUCKET_COLUMN = "shelf"

_NUM_BUCKETS = 64


def prepare_price_revisions(revisions: DataFrame) -> DataFrame:
    """Normalize the revision columns used by the summary and add the batch ``month``."""
    normalized = normalize_columns(
        revisions,
        "record_id",
        "revision_id",
        "revised_at",
        "withdrawn",
        *GROUP_KEYS,
        "price"
    )
    return normalized.withColumn(
        "month", F.date_format(F.to_date("revised_at"), "yyyy-MM")
    )


def extract_base_prices(records: DataFrame) -> DataFrame:
    """Return the id, group keys, price and bucket of records with a country, year and price."""
    priced = require(
        normalize_columns(records, "record_id", *GROUP_KEYS, "price"),
        *GROUP_KEYS,
        "price"
    )
    return priced.withColumn(BUCKET_COLUMN, _year_bucket())


def summarise_prices(prices: DataFrame) -> DataFrame:
    """Compute ``n``, ``avg_price``, ``min_price`` and ``max_price`` per country and year."""
    return prices.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("n"),
        F.avg("price").alias("avg_price"),
        *min_max_aggs("price")
    )


def apply_batch(
    summary: DataFrame, prices: DataFrame, latest: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of revisions and return the updated summary and latest revision per record.

    Only revisions newer than those in ``latest`` are applied, so the operation is idempotent. Only
    the previous and new groups of the revised records are recomputed.
    """
    updates = Lookup(get_newer_revisions(batch, latest), ["record_id"])
    if updates.n_rows == 0:
        return summary, latest
    in_id_range = F.col("record_id").between(
        *updates.table.agg(F.min("record_id"), F.max("record_id")).first()
    )
    previous = prices.unionByName(latest, allowMissingColumns=True).filter(in_id_range)
    previous_groups = updates.join(previous.select("record_id", *GROUP_KEYS), "semi")
    affected_groups = Lookup(
        previous_groups.select(GROUP_KEYS)
        .union(updates.table.select(GROUP_KEYS))
        .distinct(),
        GROUP_KEYS,
    )
    buckets = affected_groups.table.agg(F.collect_set(_year_bucket())).first()[0]

    latest = stage_as_parquet(updates.join(latest, "anti").unionByName(updates.table))
    base_prices = affected_groups.join(
        prices.filter(F.col(BUCKET_COLUMN).isin(buckets)), "semi"
    )
    current_prices = base_prices.join(latest, "record_id", "anti").unionByName(
        affected_groups.join(_filter_active_priced(latest), "semi"),
        allowMissingColumns=True,
    )
    return (
        affected_groups.join(summary, "anti").unionByName(
            summarise_prices(current_prices)
        ),
        latest,
    )


def compute_revision_impact(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare the count and total price of priced records before and after the revisions.

    Returns one row for each country and year that a revised record left, entered or stayed in.
    """
    latest = get_latest_revisions(revisions)
    revised_ids = latest.select("record_id", "withdrawn")
    base_prices = extract_base_prices(records).join(revised_ids, "record_id", "left")
    base_prices = base_prices.withColumns(
        {"was": F.lit(True), "is": F.isnull("withdrawn")}
    )
    revised_prices = _filter_active_priced(latest).withColumns(
        {"was": F.lit(False), "is": F.lit(True)}
    )

    def sum_price_where(flag_column: str) -> Column:
        return F.sum(F.when(F.col(flag_column), F.col("price")).otherwise(0))

    return (
        base_prices.unionByName(revised_prices, allowMissingColumns=True)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count_if(~F.col("is")).alias("n_superseded"),
            F.count_if("was").alias("n_before"),
            F.count_if("is").alias("n_after"),
            sum_price_where("was").alias("total_before"),
            sum_price_where("is").alias("total_after"),
        )
        .filter((F.col("n_superseded") > 0) | (F.col("n_after") > F.col("n_before")))
    )


def _filter_active_priced(latest: DataFrame) -> DataFrame:
    return require(latest.filter(~F.col("withdrawn")), *GROUP_KEYS, "price")


def _year_bucket() -> Column:
    return F.pmod("year", F.lit(_NUM_BUCKETS))
