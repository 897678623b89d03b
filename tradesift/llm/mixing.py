"""Mix sources to target weights, interleaved so that the weights hold throughout the output.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. The output is a sequence of slots. Slot i is assigned to the source whose cumulative
weight interval contains the fractional part of i times the golden ratio. This is a low-discrepancy
sequence, so in any contiguous range of slots every source is within a few slots of its target
share. A source's n-th slot then holds its n-th block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.llm.frames import deduplicate_by_id
from tradesift.operators.lookup import Lookup
from tradesift.operators.ranking import with_prefix_sum
from tradesift.session import get_shuffle_partitions
from tradesift.sources.scratch import stage_as_parquet

# The fractional part of the golden ratio, in fixed point so that multiples are exact for any slot.
_FIXED_POINT_SCALE = 2**60
_GOLDEN_STEP = (math.isqrt(5 * _FIXED_POINT_SCALE**2) - _FIXED_POINT_SCALE) // 2

# Gaps between the first m points of the sequence are all below 2 / m, so two points per block
# guarantee every source a slot for each of its blocks, however small the source is.
_POINTS_PER_BLOCK = 2

_STRIDE_BLOCKS = 1024
_SLOT_RANGE_BITS = 16


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``pieces`` defines the mix: each row places ``n_words`` words of ``doc_id``, starting at
    ``first_word``, in ``slot`` at ``offset``, for the given ``epoch`` of its source. Slots are in
    training order, with gaps near the end where sources are exhausted.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the sampled word count including repeats."""
        totals = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(totals, "doc_id", "left").fillna({"taken": 0})


def count_words(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources, sorted by code point with nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[index % len(weights)]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up weights by source name, defaulting to ``others``."""
    values = F.lit([float(weight) for weight in weights.values()])
    weight_map = F.map_from_arrays(F.lit(list(weights)), values)
    return F.coalesce(weight_map[F.col("source")], F.lit(others))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix from ``doc_id``, ``source`` and ``text`` rows. Only ids and sizes are shuffled.

    ``weight`` is an expression over a source's ``source`` and ``source_size``, such as
    ``named_weights(...)`` or ``pow("source_size", 0.7)``. A budget of ``volume`` times the total
    word count is allocated by weight. Each source is capped at ``max_epochs`` times its size, and
    the excess is redistributed to the others. Targets are met exactly, rounded to a word, so one
    document per source may be truncated. The result is deterministic for a given input and seed.

    A null source is treated as a separate source. Documents without words and sources with a null
    or non-positive weight are never sampled. Rows with a null id are dropped, and the rest are
    deduplicated by id, using a hash of source and text as tiebreaker. Other columns are ignored.
    """
    if volume < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "volume must not be negative; max_epochs and block_words must be positive"
        )
    source_key = F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias(
        "source_key"
    )
    doc_sizes = stage_as_parquet(
        _deduplicate_documents(documents, source_key, count_words("text").alias("size"))
    )
    sources = Lookup(
        _plan_sources(doc_sizes, weight, volume, max_epochs, block_words),
        ["source_key"],
    )
    docs_with_quotas = sources.join(doc_sizes)
    blocks = _assign_shuffled_blocks(docs_with_quotas, block_words, seed)
    pieces = blocks.join(_schedule_blocks(sources.table), ["source_key", "block"])
    return MixPlan(
        docs_with_quotas.select("doc_id", "source", "size", "source_size", "target"),
        pieces.select("slot", "offset", "doc_id", "epoch", "first_word", "n_words"),
    )


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the documents with all columns, each repeated as many times as the plan samples it.

    Text is never truncated: a partial copy is included if at least half of it is sampled.
    """
    copies = F.round(F.try_divide("taken", "size")).cast("int").alias("copies")
    copy_counts = plan.taken().select("doc_id", copies)
    return (
        _deduplicate_documents(documents, F.struct("*").alias("row"))
        .join(copy_counts, "doc_id")
        .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        .select("row.*")
    )


def _deduplicate_documents(documents: DataFrame, *columns: Column) -> DataFrame:
    return deduplicate_by_id(
        documents, "doc_id", F.xxhash64("source", "text"), *columns
    )


def _plan_sources(
    doc_sizes: DataFrame,
    weight: Column,
    volume: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's size, target and block range. The windows hold one row per source.

    Targets are allocated by water-filling: uncapped sources get ``level`` words per unit of weight.
    With sources sorted by cap-to-weight ratio, capping any prefix gives a lower bound on the true
    level, and the correct prefix attains it. The level is therefore the maximum over all prefixes.
    """
    cap = F.col("source_size") * max_epochs
    weight_col = F.col("weight")
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(
        F.try_divide(cap, weight_col).asc_nulls_last(), "source_key"
    )
    capped_words = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = Window.orderBy(
        F.try_divide(cap, weight_col).desc_nulls_first(), F.desc("source_key")
    )
    remaining_weight = F.sum(weight_col).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * float(volume) - capped_words,
        remaining_weight,
    )
    uncapped_target = (
        F.coalesce(F.max("level").over(global_window), F.lit(0.0)) * weight_col
    )
    return (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.substr(F.nullif("source_key", F.lit("")), F.lit(2)))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("level", level)
        .withColumn("target", F.least(cap.cast("double"), uncapped_target))
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("n_blocks", F.ceil(F.col("quota") / block_words))
        .withColumn("end_block", F.sum("n_blocks").over(Window.orderBy("source_key")))
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a source, with its rank among that source's slots as ``block``."""
    n_blocks = sources.agg(F.max("end_block")).first()[0] or 0
    point = (
        F.col("slot").cast("decimal(19)") * _GOLDEN_STEP % _FIXED_POINT_SCALE
    ).cast("double") / _FIXED_POINT_SCALE
    slots = (
        sources.sparkSession.range(_POINTS_PER_BLOCK * n_blocks)
        .toDF("slot")
        .withColumn("cell", F.least(F.floor(point * n_blocks), F.lit(n_blocks - 1)))
        .withColumn("stride", F.floor(F.col("cell") / _STRIDE_BLOCKS))
    )
    # Bin the cumulative block ranges by stride to turn the range join into an equi-join.
    first_block = F.col("end_block") - F.col("n_blocks")
    last_block = F.col("end_block") - 1
    strides = F.sequence(
        F.floor(first_block / _STRIDE_BLOCKS), F.floor(last_block / _STRIDE_BLOCKS)
    )
    source_ranges = sources.filter(F.col("n_blocks") > 0).withColumn(
        "stride", F.explode(strides)
    )
    assigned_slots = (
        slots.join(source_ranges, "stride")
        .filter(F.col("cell").between(first_block, last_block))
        .withColumns({"range": F.shiftright("slot", _SLOT_RANGE_BITS), "one": F.lit(1)})
    )
    ranked = with_prefix_sum(assigned_slots, ["source_key"], ["range"], "slot", "one")
    return ranked.select("slot", "source_key", F.col("before").alias("block"))


def _assign_shuffled_blocks(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle documents and return a row per ``block`` that each spans, up to the source quota."""
    range_bits = get_shuffle_partitions(documents.sparkSession).bit_length() + 2
    n_epochs = F.ceil(F.col("quota") / F.col("source_size")).cast("int")
    epoch_docs = (
        documents.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .withColumn("range", F.shiftright("draw", 64 - range_bits))
    )
    docs_with_offsets = with_prefix_sum(
        epoch_docs, ["source_key", "epoch"], ["range"], ["draw", "doc_id"], "size"
    )

    doc_start = F.col("epoch") * F.col("source_size") + F.col("before")
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    blocks = F.sequence(
        F.floor(doc_start / block_words), F.floor((doc_end - 1) / block_words)
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(doc_start, block_start)
    return (
        docs_with_offsets.filter(doc_start < doc_end)
        .withColumn("block", F.explode(blocks))
        .select(
            "source_key",
            "block",
            (piece_start - block_start).alias("offset"),
            "doc_id",
            "epoch",
            (piece_start - doc_start).alias("first_word"),
            (F.least(doc_end, block_start + block_words) - piece_start).alias(
                "n_words"
            ),
        )
    )
