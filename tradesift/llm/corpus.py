"""Corpus table loading and settings shared by the jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesift.llm.mixing import MixPlan, cyclic_weights, mix_sources
from tradesift.sources.folders import join_path
from tradesift.sources.inputs import require_input

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    path = join_path(folder, f"{name}.parquet")
    require_input(spark, path)
    return spark.read.parquet(path)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def build_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return mix_sources(
        documents, cyclic_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )
