"""Broadcast and salted joins between a unique-key lookup table and a possibly skewed fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradesift.session import get_shuffle_partitions
from tradesift.sources.scratch import checkpoint

BROADCAST_SETTING = "spark.tradesift.broadcastBytes"
BROADCAST_BYTES = 64 * 1024**2

# Salt only this many of the most frequent keys; any other key has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Target number of rows per salt value for a hot key.
ROWS_PER_SALT = 256

_BYTES_PER_VALUE = 16


class Lookup:
    """A checkpointed lookup table with one row per key and a size-based join strategy.

    Tables of medians, thresholds or labels grow with the data, so they are broadcast only if their
    estimated size is within ``spark.tradesift.broadcastBytes``. Larger tables use ``salted_join``.
    Both strategies keep the rows of a hot key distributed across tasks.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], frequency: str | None = None
    ):
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.sum(_estimate_row_bytes(table)).alias(
            "bytes"
        )
        self.table = checkpoint(table.observe(observation, *metrics))
        self.keys = list(keys)
        self.n_rows = observation.get["rows"]
        broadcast_threshold = int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
        )
        self._is_small = (observation.get["bytes"] or 0) <= broadcast_threshold
        self._frequency = frequency

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to this table on its keys: ``inner``, ``left``, ``semi`` or ``anti``."""
        if self._is_small:
            return facts.join(F.broadcast(self.table), self.keys, how)
        return salted_join(facts, self.table, self.keys, how, self._frequency)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``facts`` to ``table`` in a single shuffle join, salting hot keys to mitigate skew.

    ``table`` should be materialized and have one row per key, which is replicated per salt value.
    ``frequency`` names its column of approximate fact counts per key; if omitted, the counts are
    computed from ``facts``. A fact's salt is derived from ``spread_by`` if given, otherwise from
    its partition id. Only the salt counts of at most ``MAX_HOT_KEYS`` keys are broadcast.
    """
    types = dict(table.dtypes)
    key_hash = F.xxhash64(*[F.col(key).try_cast(types[key]) for key in keys])
    count_source, n_facts = (
        (table, F.col(frequency)) if frequency else (facts, F.lit(1))
    )
    if frequency:
        count_source = count_source.filter(n_facts > ROWS_PER_SALT)
    n_hot_key_salts = F.least(
        F.ceil(F.col("n") / ROWS_PER_SALT),
        F.lit(get_shuffle_partitions(facts.sparkSession)),
    )
    hot_keys = checkpoint(
        count_source.groupBy(key_hash.alias("hot_hash"))
        .agg(F.sum(n_facts).alias("n"))
        .filter(F.col("n") > ROWS_PER_SALT)
        .orderBy(F.desc("n"))
        .limit(MAX_HOT_KEYS)
        .select("hot_hash", n_hot_key_salts.alias("hot_lanes"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == F.col("hot_hash"), "left")
        return joined.withColumn("hot_lane", salt).drop(*hot_keys.columns)

    n_salts = F.coalesce("hot_lanes", F.lit(1)).cast("int")
    raw_salt = F.hash(spread_by) if spread_by else F.spark_partition_id()
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    has_null_key = F.greatest(F.lit(False), *map(F.isnull, keys))
    salted_facts = with_salt(
        facts, F.when(has_null_key, raw_salt).otherwise(F.pmod(raw_salt, n_salts))
    )
    return salted_facts.join(replicated_table, [*keys, "hot_lane"], how).drop(
        "hot_lane"
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the row size in bytes. Nested values are sized by their string representation."""
    n_bytes = F.lit(_BYTES_PER_VALUE * len(table.columns)).cast("bigint")
    for name, dtype in table.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            n_bytes += F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    return n_bytes
