"""DataFrame transformations shared by several operators, using only Spark built-ins."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.functions.numbers import is_finite
from tradesift.operators.components import with_component
from tradesift.operators.lookup import salted_join
from tradesift.operators.ranking import top_n_per_group, with_prefix_sum
from tradesift.session import get_shuffle_partitions
from tradesift.sources.scratch import stage_as_parquet

# Ranges are hash-partitioned, so each partition needs several to balance the load.
_RANGES_PER_PARTITION = 8


def collection_literal(values: object, data_type: str) -> Column:
    """Build an array or map literal of the given type. ``lit`` would call the JVM per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def range_bucket_id(df: DataFrame, column: str) -> Column:
    """Return the index of each row's range bucket, with roughly equal row counts per bucket.

    Unlike the partitions of ``repartitionByRange``, these buckets are the same in every job that
    uses them, so their totals can be aggregated from a few columns before shuffling the wide rows.
    """
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted(set(df.approxQuantile(column, probabilities, 0.25 / n_ranges)))
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]
    bounds_array = collection_literal(bounds, "array<double>")
    value = F.col(column).cast("double")

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(collection_literal(steps, "array<int>"), F.lit(0), bisect)


def with_position(df: DataFrame, keys: Sequence[str], order_by: list[str]) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, for groups of any size.

    The first ``order_by`` column must be numeric with few ties. The input is read three times.
    """
    bucketed = df.withColumns(
        {"range": range_bucket_id(df, order_by[0]), "one": F.lit(1)}
    )
    ranked = with_prefix_sum(bucketed, keys, ["range"], order_by, "one")
    return ranked.select(*df.columns, F.col("before").alias("position"))


def select_rows_with_id(
    df: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Select the id, cast to bigint, and the given columns from rows with a non-null id."""
    key = F.col(id_column).cast("bigint")
    return df.filter(key.isNotNull()).select(key.alias(id_column), *columns)


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Column, *columns: Column | str
) -> DataFrame:
    """Apply ``select_rows_with_id`` and keep the first row per id, ordered by ``order_by``."""
    selected = select_rows_with_id(
        df, id_column, order_by.alias("preference"), *columns
    )
    return top_n_per_group(selected, [id_column], ["preference"], 1, "place").drop(
        "preference", "place"
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether an array is non-null and contains only finite numbers."""
    return F.coalesce(F.forall(vector, is_finite), F.lit(False))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``smallest``, the minimum node id in its connected component.

    The edges ``(node, other)`` are read twice and should be materialized.
    """
    nodes = edges.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    members = stage_as_parquet(with_component(nodes, "node", edges))
    components = stage_as_parquet(
        members.groupBy("component").agg(
            F.min("node").alias("smallest"), F.count("*").alias("n")
        )
    )
    labelled = salted_join(
        members, components, ["component"], frequency="n", spread_by="node"
    )
    return labelled.select("node", "smallest")


def sample_per_class(
    df: DataFrame, label: str, id_column: str, max_rows: int, max_classes: int
) -> tuple[DataFrame, list]:
    """Return all rows of up to ``max_rows`` sampled ids per class, and the classes, largest first.

    The ids with the smallest hashes are selected, so the sample is deterministic. Only ids and
    labels are shuffled. Rows with a null id or label are excluded.
    """
    labelled = df.filter(F.col(label).isNotNull() & F.col(id_column).isNotNull())
    sizes = (
        labelled.groupBy(label)
        .count()
        .orderBy(F.desc("count"), label)
        .take(max_classes + 1)
    )
    if len(sizes) > max_classes:
        raise ValueError(f"{label} has more than {max_classes} different values")
    classes = [row[0] for row in sizes]
    if all(row[1] <= max_rows for row in sizes):
        return labelled, classes

    def lookup_by_class(mapping: dict) -> Column:
        return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
            F.col(label)
        ]

    sample_key = F.shiftrightunsigned(F.xxhash64(id_column), 11) / 2**53
    oversample_rate = lookup_by_class(
        {name: 2 * (max_rows + 20) / size for name, size in sizes}
    )
    candidates = (
        labelled.filter(sample_key <= oversample_rate)
        .select(label, sample_key.alias("draw"))
        .distinct()
    )
    cutoffs = (
        top_n_per_group(candidates, [label], ["draw"], max_rows, "place")
        .groupBy(label)
        .max("draw")
    )
    return (
        labelled.filter(sample_key <= lookup_by_class(dict(cutoffs.collect()))),
        classes,
    )
