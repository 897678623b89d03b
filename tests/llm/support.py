"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "before block bytes component_id copies draw fingerprint group id is_null kept key keys n node "
    "offset part piece place position preference range repeats rest row score shard size slot "
    "start variant weight"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(3)
    extra_cols = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_cols)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra si tu é"
) -> str:
    """Generate a text of ``n_words`` random words, each with two to four syllables."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
