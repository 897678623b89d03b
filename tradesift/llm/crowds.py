"""Exact link counts for clusters of similar vectors that have too many links to enumerate.

The ``crowd`` column identifies a cluster. Its *core* is the set of vectors within half the
threshold angle of its centroid. By the triangle inequality all core vectors are linked, so they are
counted without comparison, and a cluster of near-duplicates takes linear time. The remaining
vectors, the *rim*, are compared with the whole cluster. Rows are split into blocks (*strips*), and
each *tile* compares one pair of strips.

Inter-cluster links are also found in tiles. A cluster's *radius* is the largest angle between its
centroid and a member. Comparisons are pruned only when the triangle inequality rules out a link.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.llm.kernels.arrays import counts_to_offsets, to_list_array
from tradesift.llm.kernels.neighbour_lists import normalize_vectors
from tradesift.llm.tasks import (
    Batches,
    Columns,
    repartition_and_sort,
    map_batches,
    rebatch_by_group,
)
from tradesift.operators.lookup import Lookup
from tradesift.sources.scratch import stage_as_parquet

# Well above the rounding error of a cosine, so borderline vectors are never classified as core.
_MARGIN = 1e-9

# The equivalent tolerance for angles, so borderline candidates are never pruned.
_ANGLE_MARGIN = 1e-4

_TILE_KEYS = ["crowd", "low", "high"]
_BATCH_ROWS = 2**13


def count_intra_cluster_links(
    members: DataFrame, threshold: float, strip_rows: int = 512
) -> DataFrame:
    """Return partial counts ``n`` that sum, per ``id``, to the total copies of its linked vectors.

    ``members`` has ``id``, ``crowd``, ``copies`` and a finite, non-zero ``vector``. It is read
    twice. Only links within a cluster count, and no task compares more than two strips at once.
    """
    flagged = stage_as_parquet(with_core_flag(members, threshold))
    is_core = F.col("is_core")
    sizes = flagged.groupBy("crowd").agg(
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(is_core) / strip_rows).alias("core_strips"),
        F.ceil(F.count_if(~is_core) / strip_rows).alias("rim_strips"),
    )
    with_sizes = Lookup(sizes, ["crowd"]).join(flagged)
    core_counts = with_sizes.filter(is_core).select(
        "id", (F.col("core_copies") - F.col("copies")).alias("n")
    )

    def count_links(batches: Batches) -> Iterator[Columns]:
        for batch, counts in rebatch_by_group(batches, _TILE_KEYS, _BATCH_ROWS):
            tiles = map(batch.slice, counts_to_offsets(counts), counts)
            yield {
                "id": batch["id"],
                "n": np.concatenate([_count_tile_links(t, threshold) for t in tiles]),
            }

    tiled = repartition_and_sort(_tiles(with_sizes), _TILE_KEYS, "strip")
    return core_counts.unionByName(
        map_batches(tiled, count_links, "id bigint, n bigint")
    )


def find_inter_cluster_links(
    members: DataFrame, threshold: float, strip_rows: int = 512
) -> tuple[DataFrame, DataFrame]:
    """Return link counts and connecting edges between different clusters in the same ``scope``.

    Members and counts are as in ``count_intra_cluster_links``. Each pair of linked clusters gets
    one edge between its closest vectors: ``crowd``, ``other_crowd``, ``node``, ``other`` and
    ``cosine``.
    """
    link_angle = math.acos(threshold) + _ANGLE_MARGIN
    extents = stage_as_parquet(_compute_cluster_extents(members, strip_rows))
    pairs = stage_as_parquet(
        _find_candidate_cluster_pairs(extents, link_angle, strip_rows)
    )
    keys = ["crowd", "other_crowd", "strip", "other_strip"]

    def find_links(batches: Batches) -> Iterator[Columns]:
        for batch, counts in rebatch_by_group(batches, keys, _BATCH_ROWS):
            for tile in map(batch.slice, counts_to_offsets(counts), counts):
                yield from _find_inter_cluster_tile_links(tile, threshold)

    schema = "crowd bigint, other_crowd bigint, id bigint, n bigint, other bigint, cosine double"
    if pairs.isEmpty():
        links = members.sparkSession.createDataFrame([], schema).limit(0)
    else:
        tiles = _build_inter_cluster_tiles(members, extents, pairs, link_angle)
        links = stage_as_parquet(
            map_batches(
                repartition_and_sort(tiles, keys, "is_other", "id"), find_links, schema
            )
        )
    closest = F.max(F.struct("cosine", F.col("id").alias("node"), "other")).alias(
        "link"
    )
    edges = links.dropna(subset="other").groupBy("crowd", "other_crowd").agg(closest)
    return links.select("id", "n"), edges.select("crowd", "other_crowd", "link.*")


def with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``is_core``. Any two core vectors in the same cluster meet the similarity threshold."""
    min_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN
    is_core = (_cosine_to_centroid() > min_cosine).alias("is_core")
    return _compute_centroids(members).join(members).select(*members.columns, is_core)


def _compute_centroids(members: DataFrame) -> Lookup:
    """Compute each cluster's centroid, ``centre``, as the sum of its unit vectors."""

    def to_unit_vectors(vectors: pa.Array) -> pa.Array:
        normalized = normalize_vectors(vectors)
        return to_list_array(
            normalized.ravel(), np.full(len(normalized), normalized.shape[1])
        )

    centroids = (
        members.select(
            "crowd",
            F.arrow_udf(to_unit_vectors, "array<double>")("vector").alias("unit"),
        )
        .select("crowd", F.posexplode("unit").alias("axis", "x"))
        .groupBy("crowd", "axis")
        .agg(F.sum("x").alias("x"))
        .groupBy("crowd")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "x")))["x"].alias("centre"))
    )
    return Lookup(centroids, ["crowd"])


def _cosine_to_centroid() -> Column:
    """Return the cosine similarity of ``vector`` and ``centre``.

    A zero centroid is orthogonal to every vector, so it never causes a candidate to be pruned.
    """

    def compute_cosines(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        normalized = normalize_vectors(vectors)
        return pa.array(
            (normalized * normalize_vectors(centroids, normalized.shape[1]))
            .sum(axis=1)
            .clip(-1, 1)
        )

    return F.arrow_udf(compute_cosines, "double")("vector", "centre")


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each vector to every tile it belongs to. Rim strips are numbered first."""
    is_core = F.col("is_core")
    n_rim = F.col("rim_strips")
    n_core = F.col("core_strips")
    id_hash = F.xxhash64("id")
    strip = F.when(is_core, n_rim + F.pmod(id_hash, n_core)).otherwise(
        F.pmod(id_hash, n_rim)
    )
    n_tiles = F.when(is_core, n_rim).otherwise(n_rim + n_core)
    return (
        members.filter(n_rim > 0)
        .withColumn("strip", strip)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("strip", "partner"), "high": F.greatest("strip", "partner")}
        )
        .select(*_TILE_KEYS, "strip", "id", "copies", "vector")
    )


def _count_tile_links(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Count each row's linked copies in the paired strip. The tile must be sorted by strip."""
    vectors = normalize_vectors(tile["vector"])
    copies = tile["copies"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    if low == high:
        is_link = vectors @ vectors.T >= threshold
        np.fill_diagonal(is_link, False)
        return is_link @ copies
    split_index = np.searchsorted(tile["strip"].to_numpy(), high)
    is_link = vectors[:split_index] @ vectors[split_index:].T >= threshold
    return np.concatenate(
        [is_link @ copies[split_index:], copies[:split_index] @ is_link]
    )


def _compute_cluster_extents(members: DataFrame, strip_rows: int) -> DataFrame:
    """Compute the ``scope``, ``centre``, ``radius`` and ``n_strips`` of each cluster."""
    centroids = _compute_centroids(members)
    radius = F.acos(F.min(_cosine_to_centroid())).alias("radius")
    n_strips = F.ceil(F.count("*") / strip_rows).alias("n_strips")
    return centroids.join(
        centroids.join(members).groupBy("scope", "crowd").agg(radius, n_strips)
    )


def _find_candidate_cluster_pairs(
    extents: DataFrame, link_angle: float, strip_rows: int
) -> DataFrame:
    """Return the cluster pairs ``(crowd, faced)`` that may be linked, in both directions."""
    keys = ["scope", "low", "high"]

    def find_pairs(batches: Batches) -> Iterator[Columns]:
        for batch, counts in rebatch_by_group(batches, keys, _BATCH_ROWS):
            for tile in map(batch.slice, counts_to_offsets(counts), counts):
                cluster_ids = tile["crowd"].to_numpy()
                radii = tile["radius"].to_numpy()
                centroids, strips = (
                    normalize_vectors(tile["centre"]),
                    tile["strip"].to_numpy(),
                )
                is_low, is_high = (strips == tile[key][0].as_py() for key in keys[1:])
                angles = np.arccos(
                    (centroids[is_low] @ centroids[is_high].T).clip(-1, 1)
                )
                is_near = angles <= radii[is_low, None] + radii[is_high] + link_angle
                left, right = np.nonzero(
                    np.triu(is_near, 1) if (is_low & is_high).any() else is_near
                )
                endpoints = [cluster_ids[is_low][left], cluster_ids[is_high][right]]
                yield {
                    "crowd": np.concatenate(endpoints),
                    "faced": np.concatenate(endpoints[::-1]),
                }

    sizes = extents.groupBy("scope").agg(F.ceil(F.count("*") / strip_rows).alias("n"))
    tiles = (
        Lookup(sizes, ["scope"])
        .join(extents)
        .withColumn("strip", F.pmod(F.xxhash64("crowd"), "n"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .withColumns(
            {"low": F.least("strip", "partner"), "high": F.greatest("strip", "partner")}
        )
        .select(*keys, "strip", "crowd", "centre", "radius")
    )
    return map_batches(
        repartition_and_sort(tiles, keys), find_pairs, "crowd bigint, faced bigint"
    )


def _build_inter_cluster_tiles(
    members: DataFrame, extents: DataFrame, pairs: DataFrame, link_angle: float
) -> DataFrame:
    """Replicate each vector once per strip of every other cluster it may link to."""
    sizes = Lookup(extents.select("crowd", "n_strips"), ["crowd"])
    targets = extents.select(
        F.col("crowd").alias("faced"), "centre", "radius", "n_strips"
    )
    exploded_strips = F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1))
    strip = F.pmod(F.xxhash64("id"), "n_strips").alias("strip")
    with_strips = sizes.join(members).select("crowd", strip, "id", "copies", "vector")
    candidates = sizes.join(pairs).select(
        "crowd", exploded_strips.alias("strip"), "faced"
    )
    source_key = F.struct("crowd", "strip")
    target_key = F.struct(
        F.col("faced").alias("crowd"), F.col("partner").alias("strip")
    )
    low = F.least(source_key, target_key)
    high = F.greatest(source_key, target_key)
    return (
        Lookup(targets, ["faced"])
        .join(with_strips.join(candidates, ["crowd", "strip"]))
        .filter(F.acos(_cosine_to_centroid()) <= F.col("radius") + link_angle)
        .withColumn("partner", exploded_strips)
        .select(
            *[low[name].alias(name) for name in ("crowd", "strip")],
            *[high[name].alias(f"other_{name}") for name in ("crowd", "strip")],
            (F.col("crowd") > F.col("faced")).alias("is_other"),
            "id",
            "copies",
            "vector",
        )
    )


def _find_inter_cluster_tile_links(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[Columns]:
    """Yield the linked rows of a two-cluster tile, with their link counts.

    ``other`` and ``cosine`` are null except on one endpoint of the closest pair.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = normalize_vectors(tile["vector"])
    split_index = tile["is_other"].false_count
    cosines = vectors[:split_index] @ vectors[split_index:].T
    is_link = cosines >= threshold
    if not is_link.any():
        return
    counts = np.concatenate(
        [is_link @ copies[split_index:], copies[:split_index] @ is_link]
    )
    linked = np.flatnonzero(counts)
    node, other = np.unravel_index(cosines.argmax(), cosines.shape)
    yield {
        **{name: tile[name].take(linked) for name in ("crowd", "other_crowd", "id")},
        "n": counts[linked],
        "other": pa.array(
            np.full(len(linked), ids[split_index + other]), mask=linked != node
        ),
        "cosine": pa.array(
            np.full(len(linked), cosines[node, other]), mask=linked != node
        ),
    }
