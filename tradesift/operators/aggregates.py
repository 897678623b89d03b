"""General-purpose grouped aggregations.

All use partial aggregation before the shuffle, so even a heavily skewed key shuffles at most one
row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.operators.filters import require


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` for each non-null key."""
    return require(df, *keys).groupBy(*keys).agg(F.count("*").alias("n"))


def mean_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the mean ``avg_<value_col>`` and count ``n`` of the non-null values per key."""
    return (
        require(df, *keys, value_col)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(f"avg_{value_col}"), F.count("*").alias("n"))
    )


def min_max_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``min_<value_col>`` and ``max_<value_col>`` for each key with a non-null value."""
    return require(df, *keys, value_col).groupBy(*keys).agg(*min_max_aggs(value_col))


def min_max_aggs(value_col: str) -> list[Column]:
    """Return the aggregate expressions ``min_<value_col>`` and ``max_<value_col>``."""
    return [
        F.min(value_col).alias(f"min_{value_col}"),
        F.max(value_col).alias(f"max_{value_col}"),
    ]


def get_min_max_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, payload_cols: Sequence[str]
) -> DataFrame:
    """Return the rows with the minimum and maximum value per key, labelled by ``extreme``.

    Ties for both are broken by ``payload_cols`` in ascending order, so the result does not depend
    on partitioning. A key with a single row returns that row twice.
    """

    def first_row_by(extreme: str, sort_key: Column) -> Column:
        return F.min(
            F.struct(
                sort_key.alias("rank"),
                *payload_cols,
                value_col,
                F.lit(extreme).alias("extreme"),
            )
        )

    min_max_rows = F.array(
        first_row_by("min", F.col(value_col)), first_row_by("max", -F.col(value_col))
    )
    return (
        require(df, *keys, value_col)
        .groupBy(*keys)
        .agg(min_max_rows.alias("ends"))
        .select(*keys, F.inline("ends"))
        .filter(F.col("extreme").isNotNull())
        .select(*keys, "extreme", *payload_cols, value_col)
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count; ties go to the first in byte order."""
    sort_key = F.struct(-F.col(count_col), F.col(value_col))
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))[value_col]


def sort_by_keys(
    df: DataFrame, keys: Sequence[Column | str], limit: int | None = None
) -> DataFrame:
    """Sort by ``keys``: numbers by value, strings by UTF-8 byte order, nulls first."""
    df = df.orderBy(*keys)
    return df if limit is None else df.limit(limit)
