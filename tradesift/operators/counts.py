"""Counts over typed records, including duplicates and subtotal rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.functions.text import trim_to_null
from tradesift.operators.aggregates import count_by
from tradesift.operators.filters import require
from tradesift.operators.tidying import normalize_columns

CUBE_KEYS = ("year", "category", "flow")
GRAND_TOTAL = "total"


def get_canonical_names(aliases: DataFrame) -> DataFrame:
    """Map each lowercased ``spelling`` in a curated alias table to one canonical name, ``usual``.

    A spelling listed for several countries resolves to the first in byte order.
    """
    normalized_df = aliases.select(
        F.lower(trim_to_null(F.col("spelling"))).alias("spelling"),
        trim_to_null(F.col("country")).alias("usual"),
    )
    valid_df = require(normalized_df, "spelling", "usual")
    return valid_df.groupBy("spelling").agg(F.min("usual").alias("usual"))


def count_by_country(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count records by canonical country name, keeping unmatched spellings as they are.

    Records are pre-aggregated by spelling before the join with the alias table.
    """
    return (
        count_by(normalize_columns(records, "country"), "country")
        .withColumn("spelling", F.lower("country"))
        .join(get_canonical_names(aliases), "spelling", "left")
        .groupBy(
            F.coalesce("usual", "country").alias("country"),
            F.col("usual").isNotNull().alias("listed"),
        )
        .agg(F.sum("n").alias("n"))
    )


def count_cube(records: DataFrame) -> DataFrame:
    """Count records for every grouping set of year, category and flow, named in ``grouped_by``.

    Nulls form their own group. Records are pre-aggregated at the finest grain, so the cube's
    eightfold expansion applies to those counts rather than to the raw records.
    """
    base_counts = normalize_columns(records, *CUBE_KEYS).groupBy(*CUBE_KEYS).count()
    grouping_set = F.concat_ws(
        ",", *[F.when(F.grouping(key) == 0, key) for key in CUBE_KEYS]
    )
    return (
        base_counts.cube(*CUBE_KEYS)
        .agg(grouping_set.alias("grouped_by"), F.sum("count").alias("n"))
        .replace("", GRAND_TOTAL, "grouped_by")
        .select("grouped_by", *CUBE_KEYS, "n")
    )
