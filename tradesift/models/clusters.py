"""Clustering of countries by their export category distribution, using MLlib's k-means."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tradesift.operators.filters import filter_flow
from tradesift.operators.lookup import Lookup
from tradesift.operators.ranking import with_prefix_sum
from tradesift.operators.tidying import get_complete_details
from tradesift.session import run_concurrently
from tradesift.sources.scratch import checkpoint

# Categories are indexed in hash buckets, so that no single task has to process them all.
_CATEGORY_BLOCKS = 4096

_MAX_ATTEMPTS = 5


class _KMeansRun(NamedTuple):
    model: KMeansModel
    used_clusters: list[int]
    cost: float


class ClusteringResult(NamedTuple):
    """``members`` has one row per country, ``centres`` one per cluster and category."""

    members: DataFrame
    centres: DataFrame


def build_export_profiles(records: DataFrame, min_records: int = 10) -> DataFrame:
    """Return each category's ``share`` of a country's ``n`` export records, if ``n >= min_records``."""
    exports = filter_flow(get_complete_details(records, "country", "category", "flow"))
    counts = checkpoint(exports.groupBy("country", "category").count())
    totals = counts.groupBy("country").agg(F.sum("count").alias("n"))
    return (
        Lookup(totals.filter(F.col("n") >= min_records), ["country"])
        .join(counts)
        .select(
            "country", "n", "category", (F.col("count") / F.col("n")).alias("share")
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 5, n_init: int = 8
) -> ClusteringResult:
    """Return the best of several k-means runs, with each country's distance to its centroid.

    The result has fewer than ``n_clusters`` clusters if there are fewer distinct profiles.
    """
    assignments = Lookup(_assign_clusters(profiles, n_clusters, n_init), ["country"])
    clustered_df = assignments.join(profiles)
    cluster_sizes = Lookup(
        assignments.table.groupBy("cluster_id").count(), ["cluster_id"]
    )
    means = cluster_sizes.join(clustered_df).groupBy("cluster_id", "category")
    means = means.agg(F.sum(F.col("share") / F.col("count")).alias("mean_share"))
    centroids = Lookup(means, ["cluster_id", "category"])

    # Each category that a country lacks adds the centroid's squared share to the squared distance.
    squared_share = F.col("mean_share") * F.col("mean_share")
    squared_norms = centroids.table.groupBy("cluster_id").agg(
        F.sum(squared_share).alias("all_squares")
    )
    present_sq_dist = F.sum(F.pow(F.col("share") - F.col("mean_share"), 2))
    missing_sq_dist = F.greatest(
        F.col("all_squares") - F.sum(squared_share), F.lit(0.0)
    )
    members = (
        Lookup(squared_norms, ["cluster_id"])
        .join(centroids.join(clustered_df))
        .groupBy("country", "n", "cluster_id", "all_squares")
        .agg(F.sqrt(present_sq_dist + missing_sq_dist).alias("distance"))
        .drop("all_squares")
    )
    return ClusteringResult(members, centroids.table)


def _assign_clusters(profiles: DataFrame, n_clusters: int, n_init: int) -> DataFrame:
    """Assign each country a ``cluster_id``, numbered consecutively from 0.

    A run can end with an empty cluster, in which case it ranks below the other runs. If every run
    has an empty cluster despite enough distinct profiles, retry with new seeds.
    """
    n_categories = profiles.select("category").distinct().count()
    if n_categories == 0:
        return profiles.select("country", F.lit(0).alias("cluster_id"))
    vectors = checkpoint(_vectorize_profiles(profiles, n_categories))
    max_clusters = vectors.select("entries").distinct().limit(n_clusters).count()

    def fit(seed: int) -> _KMeansRun:
        kmeans = KMeans(
            k=n_clusters, seed=seed, initSteps=3, maxIter=200, tol=1e-9, solver="row"
        )
        model = kmeans.fit(vectors)
        used_clusters = [
            index for index, size in enumerate(model.summary.clusterSizes) if size
        ]
        return _KMeansRun(model, used_clusters, model.summary.trainingCost)

    runs: list[_KMeansRun] = []
    for _ in range(_MAX_ATTEMPTS):
        runs += run_concurrently(
            profiles.sparkSession, fit, range(len(runs), len(runs) + n_init)
        )
        best_run = min(runs, key=lambda run: (-len(run.used_clusters), run.cost))
        if len(best_run.used_clusters) == max_clusters:
            break
    cluster_id = (
        F.array_position(F.lit(best_run.used_clusters), F.col("prediction")).cast("int")
        - 1
    )
    return best_run.model.transform(vectors).select(
        "country", cluster_id.alias("cluster_id")
    )


def _vectorize_profiles(profiles: DataFrame, n_categories: int) -> DataFrame:
    """Build a sparse ``features`` vector per country, with one entry per exported category."""
    bucket = F.pmod(F.hash("category"), F.lit(_CATEGORY_BLOCKS))
    categories = (
        profiles.groupBy("category")
        .count()
        .withColumns({"block": bucket, "one": F.lit(1)})
    )
    indexed_df = with_prefix_sum(categories, [], ["block"], "category", "one")
    indices = indexed_df.select(
        "category", "count", F.col("before").cast("int").alias("index")
    )
    features = _sparse_vector(
        n_categories, F.col("entries.index"), F.col("entries.share")
    )
    return (
        Lookup(indices, ["category"], frequency="count")
        .join(profiles)
        .groupBy("country")
        .agg(F.sort_array(F.collect_list(F.struct("index", "share"))).alias("entries"))
        .sortWithinPartitions("country")
        .withColumn("features", features)
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector through a JSON round trip, as MLlib has no column function for it."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]
