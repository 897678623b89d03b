"""A merge-on-read record table that accepts revisions without a full rewrite per batch.

Layer 0 is the base layer and holds the merged records. Each batch of revisions is stored as a
delta layer, at a cost proportional to the batch size, and merged at read time. When the delta
layers become too numerous or too large, they are compacted into the base layer.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradesift.operators.revisions import (
    STATE_COLUMNS,
    get_latest_revisions,
    overlay_revisions,
)
from tradesift.sources.figures import report_figures
from tradesift.sources.folders import join_path, size_in_bytes
from tradesift.sources.tables import (
    read_version,
    replace_partition,
    require_table,
    write_table_version,
)
from tradesift.sources.versions import Version, new_version

LAYER_COLUMN = "layer"
MAX_PENDING_LAYERS = 32
MAX_PENDING_SHARE = 0.2

_BASE_LAYER = f"{LAYER_COLUMN}=0"


def write_state(
    state: DataFrame, root: str, change_metrics: Observation | None = None
) -> None:
    """Write the merged state as the table's only layer, along with any observed change counts."""
    with new_version(state.sparkSession, root) as version:
        write_table_version(
            version, state.withColumn(LAYER_COLUMN, F.lit(0)), LAYER_COLUMN
        )
        if change_metrics is not None:
            report_figures(state.sparkSession, version.path, change_metrics.get)


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """Read the merged table as of the latest committed batch, including withdrawn records."""
    version = require_table(spark, root)
    if not all(name.startswith(f"{LAYER_COLUMN}=") for name in version.partitions):
        raise ValueError(
            f"{root} does not take revisions; use it as the source of a new table"
        )
    pending = {
        name: folder
        for name, folder in version.partitions.items()
        if name != _BASE_LAYER
    }
    base = (
        read_version(spark, version)
        .filter(F.col(LAYER_COLUMN) == 0)
        .select(*STATE_COLUMNS)
    )
    if not pending:
        return base
    return overlay_revisions(
        base, read_version(spark, replace(version, partitions=pending))
    )


def add_revisions(revisions: DataFrame, root: str) -> None:
    """Atomically add a batch of revisions to the table. The operation is idempotent."""
    spark = revisions.sparkSession
    layer = require_table(spark, root).number
    batch = get_latest_revisions(revisions).select(
        *STATE_COLUMNS, F.lit(layer).alias(LAYER_COLUMN)
    )
    replace_partition(batch, root, LAYER_COLUMN, layer)
    if _needs_compaction(spark, require_table(spark, root)):
        write_state(read_state(spark, root), root)


def _needs_compaction(spark: SparkSession, version: Version) -> bool:
    sizes = {
        partition: size_in_bytes(spark, join_path(version.root, folder, partition))
        for partition, folder in version.partitions.items()
    }
    base_size = sizes.pop(_BASE_LAYER, 0)
    return (
        len(sizes) > MAX_PENDING_LAYERS
        or sum(sizes.values()) > MAX_PENDING_SHARE * base_size
    )
