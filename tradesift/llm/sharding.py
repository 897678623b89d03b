"""Partition rows into equal-sized shards of similar content, using a k-d tree over their metadata.

Each row is a weighted point. A tree node covers a range of shards and is split along the dimension
with the widest spread, at the weighted median; for an odd number of shards, at the weighted
quantile proportional to each side's shard count. All nodes of a level are split in the same passes.
Exact medians are found by iteratively refining histograms, which needs no shuffle or sort of the
rows and collects only one row per node. Only Spark built-in functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tradesift.functions.numbers import finite_or_null
from tradesift.llm.frames import collection_literal, select_rows_with_id, with_position
from tradesift.operators.lookup import salted_join
from tradesift.sources.scratch import stage_as_parquet
from tradesift.sources.tables import create_table

# A point's key along a dimension is its grid cell, followed by tiebreaker bits.
_GRID_CELLS = 2**20
_TIEBREAK_RANGE = 2**42

_HISTOGRAM_BUCKETS = 1024


class _SplitNode(NamedTuple):
    """A node being split, whose split point lies in the key range from ``low`` to ``high``."""

    n_shards: int
    dimension: int
    low: int
    high: int


def assign_kd_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    group: Column | None = None,
    group_share: float = 0.05,
    carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shard``, ``slot`` and the ``carried`` columns for each row.

    Pass either ``n_shards`` or the ``target_bytes`` per shard. Numeric dimensions keep their order,
    and other types are ordered by hash. Nulls and non-finite numbers sort first. Rows with equal
    metadata are split by a hash of their id, so a skewed value spans several shards. ``slot`` is
    the row's 0-based position within its shard, in a deterministic pseudorandom order.

    Rows with the same non-null ``group`` all use the metadata of the group's first row. They are
    colocated in one shard if their total size is at most that of the largest row or ``group_share``
    of a shard. Larger groups may be split across shards.

    A null or negative size is treated as zero. Rows with a null id are dropped, and rows with
    duplicate ids are assigned like any others. With fewer rows than shards, some shards are empty.
    Other columns are ignored.
    """
    if (n_shards is None) == (target_bytes is None) or (
        n_shards or target_bytes or 0
    ) < 1:
        raise ValueError("give either n_shards or target_bytes, as a positive number")
    if not dimensions:
        raise ValueError("give at least one dimension")
    dim_names = [f"dimension_{i}" for i in range(len(dimensions))]
    carried = carried or {}
    carried_names = [f"carried_{i}" for i in range(len(carried))]
    metadata = select_rows_with_id(
        df,
        "doc_id",
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        *[dimension.alias(name) for name, dimension in zip(dim_names, dimensions)],
        *([] if group is None else [group.alias("group")]),
        *[column.alias(name) for name, column in zip(carried_names, carried.values())],
    )
    metadata = stage_as_parquet(
        metadata.withColumns(
            {name: _to_coordinate(metadata, name) for name in dim_names}
        )
    )
    stats = metadata.agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("total"),
        F.coalesce(F.max("size"), F.lit(0)).alias("largest"),
        *[F.array(F.min(name), F.max(name)).alias(name) for name in dim_names],
    ).first()
    n_shards = n_shards or max(1, math.ceil(stats.total / target_bytes))

    cells = F.array(*[_to_grid_cell(F.col(name), *stats[name]) for name in dim_names])
    points = metadata.withColumns({"cells": cells, "tie": F.col("doc_id")})
    if group is not None:
        points = _colocate_groups(
            points, max(stats.largest, group_share * stats.total / n_shards)
        )
    tiebreaker = F.pmod(F.xxhash64("tie"), F.lit(_TIEBREAK_RANGE))
    keys = F.transform("cells", lambda cell: cell * _TIEBREAK_RANGE + tiebreaker)
    points = stage_as_parquet(
        points.select("doc_id", "size", *carried_names, keys.alias("keys"))
    )

    assignments = stage_as_parquet(
        _build_kd_tree(points, len(dim_names), n_shards).drop("keys")
    )
    with_sort_key = assignments.withColumn("draw", F.xxhash64("shard", "doc_id"))
    return (
        with_position(with_sort_key, ["shard"], ["draw", "doc_id", "size"])
        .select("doc_id", "size", "shard", "position", *carried_names)
        .toDF("doc_id", "size", "shard", "slot", *carried)
    )


def write_shards(documents: DataFrame, shards: DataFrame, path: str) -> DataFrame:
    """Write documents to the shards from ``assign_kd_shards`` and return the written table.

    Document ids must be unique. Each shard is a partition directory with the columns ``slot`` and
    ``document``. Reading its files in name order yields the rows in slot order.
    """
    document_structs = select_rows_with_id(
        documents, "doc_id", F.struct("*").alias("document")
    )
    assigned = document_structs.join(shards, "doc_id").select(
        "shard", "slot", "document"
    )
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return create_table(sorted_df, path, ["shard"])


def _to_coordinate(df: DataFrame, name: str) -> Column:
    value = F.col(name)
    if isinstance(df.schema[name].dataType, NumericType):
        return finite_or_null(value.cast("double"))
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))


def _to_grid_cell(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    """Min-max scale a coordinate to a grid cell, so all dimensions start with the same range."""
    if min_value == max_value:
        return value.isNotNull().cast("bigint")
    normalized = (value / 2 - min_value / 2) / (max_value / 2 - min_value / 2)
    return F.coalesce(F.floor(normalized * (_GRID_CELLS - 2)) + 1, F.lit(0))


def _colocate_groups(points: DataFrame, max_weight: float) -> DataFrame:
    """Give a group's rows the same cell and, if it is within ``max_weight``, the same tiebreaker."""
    groups = stage_as_parquet(
        points.filter(F.col("group").isNotNull())
        .groupBy("group")
        .agg(
            F.min(F.struct("doc_id", "cells")).alias("first"),
            (F.sum("size") <= max_weight).alias("is_light"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    return salted_join(points, groups, ["group"], "left", "n", "doc_id").withColumns(
        {
            "cells": F.coalesce("first.cells", "cells"),
            "tie": F.when(F.col("is_light"), F.col("first.doc_id")).otherwise(
                F.col("tie")
            ),
        }
    )


def _build_kd_tree(points: DataFrame, n_dimensions: int, n_shards: int) -> DataFrame:
    """Add the ``shard`` column. During the build it holds the node id: the node's first shard."""
    points = points.withColumn("shard", F.lit(0))
    shard_counts = {0: n_shards}
    while nodes := _find_widest_dimensions(points, n_dimensions, shard_counts):
        split_points = _compute_weighted_medians(points, nodes)
        left_counts = {node_id: node.n_shards // 2 for node_id, node in nodes.items()}
        goes_right = _split_key(nodes) > _lookup_by_node(split_points)
        shard_offset = F.when(
            goes_right, _lookup_by_node(left_counts, "int")
        ).otherwise(0)
        points = points.withColumn("shard", F.col("shard") + shard_offset)
        shard_counts = left_counts | {
            node_id + n: shard_counts[node_id] - n for node_id, n in left_counts.items()
        }
    return points


def _find_widest_dimensions(
    points: DataFrame, n_dimensions: int, shard_counts: dict[int, int]
) -> dict[int, _SplitNode]:
    """Find the widest dimension of each non-empty node that covers more than one shard."""
    if max(shard_counts.values()) == 1:
        return {}
    keys = [F.col("keys")[i] for i in range(n_dimensions)]
    bounding_boxes = points.groupBy("shard").agg(
        F.array(*[F.array(F.min(k), F.max(k)) for k in keys])
    )
    nodes = {}
    for node_id, box in bounding_boxes.collect():
        if shard_counts.get(node_id, 1) > 1:
            spreads = [
                high // _TIEBREAK_RANGE - low // _TIEBREAK_RANGE for low, high in box
            ]
            widest_dim = spreads.index(max(spreads))
            nodes[node_id] = _SplitNode(
                shard_counts[node_id], widest_dim, *box[widest_dim]
            )
    return nodes


def _compute_weighted_medians(
    points: DataFrame, nodes: dict[int, _SplitNode]
) -> dict[int, int]:
    """Return each node's split point (the left side's maximum key) closest to its target weight."""
    split_points = {}
    while nodes:
        buckets = _find_median_buckets(points, nodes)
        nodes = dict(nodes)
        for bucket in buckets:
            nodes[bucket.shard] = nodes[bucket.shard]._replace(
                low=bucket.low, high=bucket.high
            )
            if bucket.low == bucket.high:
                split_points[bucket.shard] = (
                    bucket.low if bucket.goes_left else bucket.low - 1
                )
                del nodes[bucket.shard]
    return split_points


def _find_median_buckets(points: DataFrame, nodes: dict[int, _SplitNode]) -> list[Row]:
    """Run one histogram pass and return the key range containing each node's target quantile."""
    low = _lookup_by_node({node_id: node.low for node_id, node in nodes.items()})
    high = _lookup_by_node({node_id: node.high for node_id, node in nodes.items()})
    quantiles = {
        node_id: node.n_shards // 2 / node.n_shards for node_id, node in nodes.items()
    }
    key, weight = F.col("key"), F.col("weight")
    bucket = (
        F.when(key < low, -1)
        .when(key > high, _HISTOGRAM_BUCKETS + 1)
        .otherwise(F.floor((key - low) / (high - low + 1) * _HISTOGRAM_BUCKETS))
    )
    node_window = Window.partitionBy("shard")
    target_weight = F.sum(weight).over(node_window) * _lookup_by_node(
        quantiles, "double"
    )
    surplus = F.sum(weight).over(node_window.orderBy("bucket")) - target_weight
    candidate = F.struct(
        "low", "high", (F.col("surplus") <= weight / 2).alias("goes_left")
    )
    return (
        points.withColumn("key", _split_key(nodes))
        .groupBy("shard", bucket.alias("bucket"))
        .agg(
            F.sum("size").alias("weight"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .withColumn("surplus", surplus)
        .filter(F.col("surplus") >= 0)
        .groupBy("shard")
        .agg(F.min(candidate).alias("found"))
        .select("shard", "found.*")
        .collect()
    )


def _split_key(nodes: dict[int, _SplitNode]) -> Column:
    """Return a point's key along its node's split dimension."""
    return F.get(
        "keys",
        _lookup_by_node(
            {node_id: node.dimension for node_id, node in nodes.items()}, "int"
        ),
    )


def _lookup_by_node(values: dict[int, float], data_type: str = "bigint") -> Column:
    """Look up the value for a point's node, or null if the node is not in ``values``."""
    dense_values = [values.get(node_id) for node_id in range(max(values) + 1)]
    return F.get(
        collection_literal(dense_values, f"array<{data_type}>"), F.col("shard")
    )
