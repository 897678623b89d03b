"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` buffers all values of a group in one task's memory. This module instead uses
a log-scale histogram to find the few buckets (``cell``) containing the target ranks, then ranks
only the distinct values in those buckets, partitioned into finer sub-buckets (``block``).
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.operators.filters import require
from tradesift.operators.lookup import Lookup
from tradesift.operators.ranking import with_prefix_sum

# Buckets per power of two. For any input, a group has under 70,000 cells, a cell has at most 2**24
# blocks, and a block has at most about 2**24 distinct doubles.
_CELL_STEPS = 2**4
_BLOCK_STEPS = 2**28

# Upper bound on abs(log2(abs(x))) for any finite, non-zero double x.
_EXPONENT_LIMIT = 1075.0


def exact_quantiles(
    table: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per key with the count ``n`` and a column for each named quantile.

    Quantile q is the value at zero-based rank q * (n - 1) in ascending order, linearly
    interpolated between adjacent values. Rows with a null key or value are skipped.
    """
    value = F.col(value_column)
    bucketed = require(table, *keys, value_column).select(
        *keys, value_column, _log_bucket(value, _CELL_STEPS).alias("cell")
    )
    target_ranks = [(F.col("n") - 1) * quantile for quantile in quantiles.values()]

    histogram = bucketed.groupBy(*keys, "cell").agg(F.count("*").alias("size"))
    target_buckets = (
        with_prefix_sum(histogram, keys, [], "cell", "size")
        .withColumn("n", F.sum("size").over(Window.partitionBy(*keys)))
        .filter(
            reduce(
                or_,
                [
                    _contains_rank(F.floor(rank)) | _contains_rank(F.ceil(rank))
                    for rank in target_ranks
                ],
            )
        )
        .select(*keys, "cell", "n", F.col("before").alias("before_cell"))
    )
    candidates = (
        Lookup(target_buckets, [*keys, "cell"])
        .join(bucketed)
        .groupBy(*target_buckets.columns, value_column)
        .agg(F.count("*").alias("size"))
        .withColumn("block", _log_bucket(value, _BLOCK_STEPS))
    )
    ranked = with_prefix_sum(
        candidates, [*keys, "cell"], ["block"], value_column, "size"
    )

    def interpolate_at(rank: Column) -> Column:
        low = F.max(F.when(_contains_rank(F.floor(rank)), value))
        high = F.max(F.when(_contains_rank(F.ceil(rank)), value))
        fraction = rank - F.floor(rank)
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    return (
        ranked.withColumn("before", F.col("before") + F.col("before_cell"))
        .groupBy(*keys, "n")
        .agg(
            *[
                interpolate_at(rank).alias(name)
                for name, rank in zip(quantiles, target_ranks)
            ]
        )
    )


def _contains_rank(rank: Column) -> Column:
    """Return whether ``rank`` falls in the half-open range ``[before, before + size)``."""
    return (F.col("before") <= rank) & (rank < F.col("before") + F.col("size"))


def _log_bucket(value: Column, steps_per_doubling: int) -> Column:
    """Map a value to a signed, order-preserving bucket index on a logarithmic scale."""
    exponent = F.least(F.log2(F.abs(value)), F.lit(_EXPONENT_LIMIT))
    magnitude = F.floor((exponent + _EXPONENT_LIMIT) * steps_per_doubling)
    return F.signum(value).cast("bigint") * magnitude
