"""Connected components: groups of nodes linked by paths of any length.

The graph is contracted iteratively, following Boegeholz, Brand and Todor, "In-database connected
component analysis" (2020). Each node merges into the highest-priority node among itself and its
neighbours, so each iteration shrinks a path by a constant factor rather than by one edge.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.operators.lookup import Lookup
from tradesift.sources.scratch import stage_as_parquet


def link_by_tag(df: DataFrame, node_col: str, tag_cols: list[str]) -> DataFrame:
    """Build ``(node, other)`` edges that connect all nodes sharing a tag.

    Each node is linked to the smallest node with its tag, so a tag with k nodes produces k - 1
    edges rather than all pairs. ``df`` is read twice and should be cheap to compute.
    """
    anchors = (
        df.groupBy(*tag_cols)
        .agg(F.min(node_col).alias("other"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    return (
        Lookup(anchors, tag_cols)
        .join(df)
        .select(F.col(node_col).alias("node"), "other")
        .filter(F.col("node") != F.col("other"))
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, an arbitrary representative node shared by all connected nodes."""
    leader_mappings = []
    for seed in count():
        edges = stage_as_parquet(_symmetrize_edges(edges))
        degrees = Lookup(
            edges.groupBy("other").agg(F.count("*").alias("degree")), ["other"]
        )
        if degrees.n_rows == 0:
            break
        leaders = Lookup(_choose_leaders(edges, degrees, seed), ["member"])
        leader_mappings.append(leaders)
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "node", leaders), "other", leaders
        )

    df = df.withColumn("component", F.col(node_col))
    if not leader_mappings:
        return df
    root_mapping = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        root_mapping = Lookup(
            _replace_with_leaders(leaders.table, "leader", root_mapping), ["member"]
        )
    return _replace_with_leaders(df, "component", root_mapping)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each distinct edge in both directions, dropping self-loops."""
    forward = F.struct("node", "other")
    reverse = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    non_loop_edges = edges.filter(F.col("node") != F.col("other"))
    return non_loop_edges.select(F.inline(F.array(forward, reverse))).distinct()


def _choose_leaders(edges: DataFrame, degrees: Lookup, seed: int) -> DataFrame:
    """Choose a ``leader`` per ``member``, preferring high degree and breaking ties by seeded hash."""
    self_loops = degrees.table.withColumn("node", F.col("other"))
    priority = F.struct(
        F.floor(F.log2("degree")), F.xxhash64(F.lit(seed), "other"), "other"
    )
    return (
        degrees.join(edges)
        .unionByName(self_loops)
        .groupBy(F.col("node").alias("member"))
        .agg(F.max(priority)["other"].alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, node_col: str, leaders: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    other_cols = F.struct(*[name for name in df.columns if name != node_col])
    joined_df = leaders.join(
        df.select(F.col(node_col).alias("member"), other_cols.alias("rest")), "left"
    )
    return joined_df.select("rest.*", F.coalesce("leader", "member").alias(node_col))
