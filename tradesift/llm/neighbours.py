"""Near-duplicate detection for embeddings using NN-descent.

See Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity
measures" (2011). Every vector keeps a short list of its nearest neighbours found so far:

1. Neighbour lists are initialized from the leaves of a few random-projection trees.
2. Each round runs a local join: a vector's forward and reverse neighbours become candidates for
   each other. A list that is full of links doubles in size. Nearby neighbourhoods overlap, so they
   are joined in blocks, and a vector is shuffled to each block only once.
3. Recall is estimated each round against a brute-force search for a sample of vectors. New trees
   are added while it is too low. Iteration stops when it is high and almost no new links are found.
4. List entries at or above the similarity threshold become the links.

A vector is *saturated* (``is_crowded``) if it has more links than the largest list can hold, or is
linked to such a vector. Full lists keep only a sample of their links, so saturated vectors
connected through the lists form a *cluster* (``crowd``) that may be only part of a component. The
``crowds`` module counts all intra- and inter-cluster links among a label's saturated vectors
exactly, without materializing the pairs. Linked clusters are then merged.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradesift.llm.crowds import count_intra_cluster_links, find_inter_cluster_links
from tradesift.llm.frames import (
    is_finite_vector,
    deduplicate_by_id,
    find_connected_components,
    with_position,
)
from tradesift.llm.kernels.arrays import to_list_array
from tradesift.llm.kernels.neighbour_lists import NeighbourLists, normalize_vectors
from tradesift.llm.tasks import (
    Batches,
    Columns,
    repartition_and_sort,
    map_batches,
    rebatch_by_group,
)
from tradesift.operators.lookup import Lookup, salted_join
from tradesift.operators.ranking import top_n_per_group
from tradesift.sources.scratch import stage_as_parquet

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "id bigint, neighbours array<bigint>, cosines array<double>"

# A tree path has one bit per split. Bits of the id's hash are appended to break ties.
_TREE_DEPTH = 36
_TIEBREAK_BITS = 16

# The search has converged when a round adds at most this many links per list that can still grow.
_CONVERGENCE_THRESHOLD = 0.001

_BATCH_ROWS = 2**13
_AUDIT_BATCH_SIZE = 512


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for search effort. They do not affect what counts as a link.

    ``block_values`` limits the total number of vector elements in one block of neighbourhoods.
    """

    neighbours: int = 8
    max_neighbours: int = 64
    n_trees: int = 4
    leaf_rows: int = 256
    audit_rows: int = 2000
    min_recall: float = 0.99
    max_rounds: int = 12
    block_values: int = 2**23


@dataclass(frozen=True)
class NearDuplicateResult:
    """The result of a near-duplicate search.

    ``groups`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.
    ``links`` has ``node``, ``other`` and ``cosine``, in both directions, with exact duplicates
    represented by their smallest id. Among saturated vectors it holds only a sample of links that
    preserves connectivity. ``recall`` is the mean fraction of true links that ``groups`` counts for
    the audited vectors, excluding their own exact duplicates. It is ``None`` if no audited vector
    has such a link, since recall cannot be measured then.
    """

    groups: DataFrame
    links: DataFrame
    recall: float | None


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    descent: NNDescentConfig = NNDescentConfig(),
) -> NearDuplicateResult:
    """Link ``vec_id``, ``embedding``, ``label`` rows with cosine similarity >= ``threshold``.

    Only vectors with the same label and dimension are compared, in double precision. ``n_links``
    counts the other vectors that a vector is linked to. ``component_id`` is the smallest id in its
    connected component, and the vector with that id is marked ``kept``. Exact duplicates are
    collapsed before the search.

    A vector has no links if its label is null, or if it is null, zero or contains a null or
    non-finite value. Rows with a null id are dropped, and the rest are deduplicated by id, using a
    hash of label and vector as tiebreaker. Other columns are ignored.
    """
    if not -1 < threshold <= 1:
        raise ValueError("the threshold must be a cosine above -1")
    prepared = stage_as_parquet(_prepare_vectors(vectors))
    nodes = stage_as_parquet(
        prepared.filter(F.col("digest").isNotNull())
        .groupBy("digest", "scope", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    knn_lists = NeighbourLists(threshold, descent.neighbours, descent.max_neighbours)
    ground_truth = _compute_exact_link_counts(nodes, knn_lists, descent.audit_rows)
    graph = _run_nn_descent(nodes, ground_truth, knn_lists, descent)

    linked_nodes = stage_as_parquet(
        nodes.join(graph.filter(F.col("n_links") > 0), "id")
    )
    links = stage_as_parquet(_extract_links(linked_nodes, threshold))
    members = stage_as_parquet(
        linked_nodes.join(
            find_connected_components(links).withColumnRenamed("node", "id"), "id"
        )
        .join(_find_saturated_ids(linked_nodes, links, knn_lists), "id", "left")
        .fillna({"is_crowded": False})
        .withColumnRenamed("smallest", "crowd")
    )
    saturated = members.filter("is_crowded").select(
        "id", "scope", "crowd", "copies", "vector"
    )
    inter_cluster_counts, inter_cluster_links = find_inter_cluster_links(
        saturated, threshold
    )
    saturated_counts = count_intra_cluster_links(
        saturated.drop("scope"), threshold
    ).unionByName(inter_cluster_counts)
    node_results = stage_as_parquet(
        nodes.join(_find_components(members, inter_cluster_links), "id", "left")
        .join(_count_links(members, links, saturated_counts), "id", "left")
        .fillna({"n_others": 0})
        .select(
            "id",
            "digest",
            "copies",
            "n_others",
            (F.col("n_others") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("smallest", "id").alias("component_id"),
        )
    )
    recall = _compute_recall(
        node_results.select("id", "n_others"), ground_truth.select("id", "n_others")
    )
    component = F.coalesce("component_id", "vec_id")
    groups = salted_join(
        prepared, node_results, ["digest"], "left", spread_by="vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
    forward = inter_cluster_links.select(links.columns)
    reverse = inter_cluster_links.select("other", "node", "cosine")
    return NearDuplicateResult(groups, links.union(forward).union(reverse), recall)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and add a blocking key (``scope``) and a content hash (``digest``)."""
    vector = F.col("embedding")
    scope = F.concat(
        F.size(vector).cast("string"), F.lit(":"), F.col("label").cast("string")
    )
    is_valid = (
        scope.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.when(is_valid, F.unhex(F.sha2(F.to_json(F.struct(scope, vector)), 256)))
    deduplicated = deduplicate_by_id(
        vectors, "vec_id", F.xxhash64("label", vector), "label", vector
    )
    return deduplicated.select("vec_id", vector, scope, digest).toDF(
        "vec_id", "vector", "scope", "digest"
    )


def _run_nn_descent(
    nodes: DataFrame,
    ground_truth: DataFrame,
    knn_lists: NeighbourLists,
    descent: NNDescentConfig,
) -> DataFrame:
    """Refine the neighbour lists until they converge with enough recall, given their capacity."""
    expected = ground_truth.select(
        "id", F.least("n_distinct", F.lit(knn_lists.max_size))
    )
    positions = _compute_tree_positions(nodes, descent, seed=0)
    graph, metrics = _merge_candidates(
        _generate_leaf_candidates(nodes, positions, knn_lists, descent), knn_lists
    )
    home_blocks = _assign_home_blocks(positions, descent)
    is_recall_low = False
    for round_number in range(1, descent.max_rounds + 1):
        candidates = _generate_neighbour_candidates(
            nodes, _build_neighbourhoods(graph, home_blocks, knn_lists), knn_lists
        )
        if is_recall_low:
            new_positions = _compute_tree_positions(nodes, descent, round_number)
            candidates = candidates.unionByName(
                _generate_leaf_candidates(nodes, new_positions, knn_lists, descent)
            )
        n_previous_links = metrics["links"]
        graph, metrics = _merge_candidates(
            candidates.unionByName(graph.select(candidates.columns)), knn_lists
        )
        recall = _compute_recall(graph.select("id", "n_links"), expected)
        log.info("round=%d links=%d recall=%s", round_number, metrics["links"], recall)
        is_recall_low = recall is not None and recall < descent.min_recall
        if (
            not is_recall_low
            and metrics["links"] - n_previous_links
            <= _CONVERGENCE_THRESHOLD * metrics["open_lists"]
        ):
            return graph
    recall = _compute_recall(graph.select("id", "n_links"), expected)
    if recall is not None and recall < descent.min_recall:
        log.warning("recall is only %.4f after %d rounds", recall, descent.max_rounds)
    return graph


def _compute_tree_positions(
    nodes: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Compute the ``position`` of each ``id`` per ``tree`` and scope, ordered by tree path."""

    def compute_paths(vectors: pa.Array) -> pa.Array:
        normalized = normalize_vectors(vectors)
        shape = normalized.shape[1], descent.n_trees * _TREE_DEPTH
        split_bits = normalized @ np.random.default_rng(seed).standard_normal(shape) > 0
        path_codes = split_bits.reshape(-1, _TREE_DEPTH) @ (
            1 << np.arange(_TREE_DEPTH) + _TIEBREAK_BITS
        )
        return to_list_array(path_codes, np.full(len(normalized), descent.n_trees))

    paths = F.arrow_udf(compute_paths, "array<bigint>")("vector").alias("paths")
    node_paths = stage_as_parquet(
        nodes.select("id", "scope", F.size("vector").alias("width"), paths)
    )
    entries = node_paths.select(
        "id", "scope", "width", F.posexplode("paths").alias("tree", "path")
    )
    tiebreaker = F.pmod(F.xxhash64(F.lit(seed), "tree", "id"), F.lit(2**_TIEBREAK_BITS))
    entries = entries.withColumn("path", F.col("path") + tiebreaker)
    return stage_as_parquet(
        with_position(entries, ["tree", "scope"], ["path", "id"]).drop("path")
    )


def _generate_leaf_candidates(
    nodes: DataFrame,
    positions: DataFrame,
    knn_lists: NeighbourLists,
    descent: NNDescentConfig,
) -> DataFrame:
    """Generate candidates within each leaf. Leaves are equal-sized slices of the sorted paths."""
    keys = ["leaf", "tree", "scope"]

    def generate_candidates(batches: Batches) -> Iterator[Columns]:
        for batch, group_sizes in rebatch_by_group(batches, keys, _BATCH_ROWS):
            yield from knn_lists.propose(batch, np.arange(len(batch)), group_sizes)

    leaf = F.floor(F.col("position") / descent.leaf_rows).alias("leaf")
    members = positions.select("id", "tree", leaf).join(nodes, "id")
    members = members.select(*keys, "id", F.lit(-np.inf).alias("floor"), "vector")
    return map_batches(
        repartition_and_sort(members, keys, "id"),
        generate_candidates,
        _CANDIDATE_SCHEMA,
    )


def _assign_home_blocks(positions: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Assign each id's neighbourhood to a ``home`` block: a position range in the first tree."""
    max_neighbourhood_values = (2 * descent.max_neighbours + 1) * F.col("width")
    block_rows = F.greatest(
        F.floor(descent.block_values / max_neighbourhood_values), F.lit(1)
    )
    home_block = F.xxhash64("scope", F.floor(F.col("position") / block_rows))
    return positions.filter(F.col("tree") == 0).select("id", home_block.alias("home"))


def _build_neighbourhoods(
    graph: DataFrame, home_blocks: DataFrame, knn_lists: NeighbourLists
) -> DataFrame:
    """Build ``members`` per ``id``: itself, its neighbours and its nearest reverse neighbours."""
    entries = graph.select("id", F.inline(F.arrays_zip("neighbours", "cosines")))
    reverse = (
        top_n_per_group(
            entries,
            ["neighbours"],
            [F.desc("cosines"), "id"],
            knn_lists.max_size,
            "place",
        )
        .groupBy("neighbours")
        .agg(F.collect_list("id"))
        .toDF("id", "backward")
    )
    forward = F.array_append("neighbours", F.col("id"))
    members = F.sort_array(F.array_union(forward, F.coalesce("backward", F.array())))
    joined = graph.join(reverse, "id", "left").join(home_blocks, "id")
    return stage_as_parquet(
        joined.select("id", "floor", "home", members.alias("members"))
    )


def _generate_neighbour_candidates(
    nodes: DataFrame, neighbourhoods: DataFrame, knn_lists: NeighbourLists
) -> DataFrame:
    """Generate candidates within neighbourhoods, shuffling each vector at most once per block."""

    def generate_candidates(batches: Batches) -> Iterator[Columns]:
        for batch, _ in rebatch_by_group(batches, ["block"], _BATCH_ROWS):
            yield from knn_lists.join_neighbourhoods(batch)

    block_members = (
        neighbourhoods.select("home", F.explode("members"))
        .toDF("block", "id")
        .distinct()
    )
    members = F.when(F.col("block") == F.col("home"), F.col("members")).alias("members")
    block_vectors = block_members.join(neighbourhoods.join(nodes, "id"), "id")
    block_vectors = block_vectors.select("block", "id", "floor", "vector", members)
    return map_batches(
        repartition_and_sort(block_vectors, ["block"], "id"),
        generate_candidates,
        _CANDIDATE_SCHEMA,
    )


def _merge_candidates(
    candidates: DataFrame, knn_lists: NeighbourLists
) -> tuple[DataFrame, dict[str, int]]:
    """Merge candidates into staged neighbour lists, and count links and partially filled lists."""

    def merge(batches: Batches) -> Iterator[Columns]:
        return (
            knn_lists.merge(*group)
            for group in rebatch_by_group(batches, ["id"], _BATCH_ROWS)
        )

    merged = map_batches(
        repartition_and_sort(candidates, ["id"]),
        merge,
        f"{_CANDIDATE_SCHEMA}, floor double, n_links int",
    )
    observation = Observation()
    n_links = F.coalesce(F.sum("n_links"), F.lit(0)).alias("links")
    n_open = F.count_if(F.col("n_links").between(1, knn_lists.max_size - 1)).alias(
        "open_lists"
    )
    return (
        stage_as_parquet(merged.observe(observation, n_links, n_open)),
        observation.get,
    )


def _compute_exact_link_counts(
    nodes: DataFrame, knn_lists: NeighbourLists, sample_size: int
) -> DataFrame:
    """Count links by brute force for a fixed-size sample, omitting vectors that have none.

    ``n_distinct`` counts the distinct linked vectors; ``n_others`` includes their exact duplicates.
    """
    sample = nodes.orderBy(F.xxhash64("id"), "id").limit(sample_size)
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        sample.select("id", "scope", "vector").toArrow()
    )

    def count_sample_links(batches: Batches) -> Iterator[Columns]:
        queries = broadcast_sample.value
        if not len(queries):
            return
        ids = queries["id"].to_numpy()
        vectors = normalize_vectors(queries["vector"])
        query_scopes = pc.index_in(queries["scope"], queries["scope"]).to_numpy()
        counts = 0 * ids
        copies = 0 * ids
        for batch in batches:
            for offset in range(0, len(batch), _AUDIT_BATCH_SIZE):
                chunk = batch.slice(offset, _AUDIT_BATCH_SIZE)
                cosines = (
                    normalize_vectors(chunk["vector"], vectors.shape[1]) @ vectors.T
                )
                chunk_scopes = (
                    pc.index_in(chunk["scope"], queries["scope"])
                    .fill_null(-1)
                    .to_numpy()
                )
                is_comparable = (chunk_scopes[:, None] == query_scopes) & (
                    chunk["id"].to_numpy()[:, None] != ids
                )
                is_link = is_comparable & (cosines >= knn_lists.threshold)
                has_link = is_link.any(axis=1)
                counts += is_link[has_link].sum(axis=0)
                copies += chunk["copies"].to_numpy()[has_link] @ is_link[has_link]
        yield {
            "id": ids[counts > 0],
            "n": counts[counts > 0],
            "copies": copies[counts > 0],
        }

    corpus = nodes.select("id", "scope", "copies", "vector")
    partial_counts = map_batches(
        corpus, count_sample_links, "id bigint, n bigint, copies bigint"
    )
    return stage_as_parquet(
        partial_counts.groupBy("id")
        .sum("n", "copies")
        .toDF("id", "n_distinct", "n_others")
    )


def _compute_recall(actual: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return mean per-id recall, or ``None`` without ground truth. Both inputs are (id, count)."""
    expected = ground_truth.toDF("id", "wanted")
    joined = actual.toDF("id", "n").join(F.broadcast(expected), "id")
    recall_sum = joined.agg(F.sum(F.col("n") / F.col("wanted")))
    n_audited = expected.count()
    return (recall_sum.first()[0] or 0.0) / n_audited if n_audited else None


def _extract_links(linked_nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the neighbour pairs at or above the threshold, once in each direction."""
    forward = F.struct(F.col("id").alias("node"), F.col("neighbours").alias("other"))
    reverse = F.struct(F.col("neighbours").alias("node"), F.col("id").alias("other"))
    return (
        linked_nodes.select("id", F.inline(F.arrays_zip("neighbours", "cosines")))
        .filter(F.col("cosines") >= threshold)
        .select(F.inline(F.array(forward, reverse)), "cosines")
        .groupBy("node", "other")
        .agg(F.max("cosines").alias("cosine"))
    )


def _find_saturated_ids(
    linked_nodes: DataFrame, links: DataFrame, knn_lists: NeighbourLists
) -> DataFrame:
    """Return the ids of vectors whose lists are full of links, and of vectors linked to them."""
    full_list_ids = linked_nodes.filter(F.col("n_links") >= knn_lists.max_size).select(
        F.col("id").alias("other")
    )
    incident_links = Lookup(full_list_ids, ["other"]).join(links, "semi")
    endpoints = incident_links.select(F.explode(F.array("node", "other")).alias("id"))
    return endpoints.distinct().withColumn("is_crowded", F.lit(True))


def _find_components(members: DataFrame, inter_cluster_links: DataFrame) -> DataFrame:
    """Merge linked clusters and map each linked ``id`` to the ``smallest`` id in its component."""
    if inter_cluster_links.isEmpty():
        return members.select("id", F.col("crowd").alias("smallest"))
    edges = stage_as_parquet(
        inter_cluster_links.select("crowd", "other_crowd").toDF("node", "other")
    )
    components = Lookup(
        find_connected_components(edges).withColumnRenamed("node", "crowd"), ["crowd"]
    )
    component_id = F.coalesce("smallest", "crowd").alias("smallest")
    return components.join(members, "left").select("id", component_id)


def _count_links(
    members: DataFrame, links: DataFrame, saturated_counts: DataFrame
) -> DataFrame:
    """Count the vectors linked to each ``id`` as ``n_others``, including their exact duplicates."""
    endpoints = members.select("id", "copies", "is_crowded")
    unsaturated_counts = (
        Lookup(endpoints.toDF("other", "n", "other_is_crowded"), ["other"])
        .join(links)
        .groupBy(F.col("node").alias("id"), "other_is_crowded")
        .agg(F.sum("n").alias("n"))
        .join(endpoints, "id")
        .filter(~(F.col("is_crowded") & F.col("other_is_crowded")))
        .select("id", "n")
    )
    return (
        unsaturated_counts.unionByName(saturated_counts)
        .groupBy("id")
        .agg(F.sum("n").alias("n_others"))
    )
