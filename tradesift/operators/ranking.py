"""Row numbering and ranking within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesift.operators.filters import require
from tradesift.operators.lookup import Lookup

# Split 64-bit ids into nested blocks so that no window partition exceeds 2**22 rows.
_ID_SHIFTS = (44, 22)

# Line ids are packed into 64-bit bitmap words, where a set bit means that the id exists.
_WORD_SHIFT = 6


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    block_columns: Sequence[str],
    order_by: str | list[str],
    value_column: str,
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``value_column`` per group, in ``order_by`` order.

    A window over a whole group would run in a single task. ``block_columns``, coarsest first, split
    each group into contiguous blocks. The window is partitioned by block, and block offsets are
    computed recursively from the block totals. ``order_by`` must be unique within a group, and rows
    with a null key are dropped.
    """
    partition_keys = [*keys, *block_columns]
    # The join below implies this filter. Applying it here lets all levels reuse one shuffle.
    df = require(df, *partition_keys)
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = df.withColumn(
        "before", F.sum(value_column).over(running_window) - F.col(value_column)
    )
    if not block_columns:
        return prefix_sums
    block_totals = df.groupBy(*partition_keys).agg(
        F.sum(value_column).alias(value_column)
    )
    offsets = with_prefix_sum(
        block_totals, keys, block_columns[:-1], block_columns[-1], value_column
    )
    return (
        prefix_sums.join(
            offsets.select(*partition_keys, F.col("before").alias("offset")),
            partition_keys,
        )
        .withColumn("before", F.col("before") + F.col("offset"))
        .drop("offset")
    )


def with_line_numbers(lines: DataFrame, subset: DataFrame) -> DataFrame:
    """Add ``line_number``, the 1-based position in the source file, to a subset of ``lines``.

    Only ``subset`` is shuffled in full. Every other line adds just one bit to the shuffle.
    """
    word_index = F.shiftright("line_id", _WORD_SHIFT)
    bit_mask = F.expr("shiftleft(1L, int(line_id & 63))")
    bitmaps = lines.groupBy("file_name", word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    block_columns = {
        f"block_{shift}": F.shiftright("word", shift - _WORD_SHIFT)
        for shift in _ID_SHIFTS
    }
    bitmaps = bitmaps.withColumns({**block_columns, "n": F.bit_count("bits")})
    offsets = with_prefix_sum(bitmaps, ["file_name"], list(block_columns), "word", "n")
    rank_in_word = F.bit_count(F.expr("shiftleft(bits, 63 - int(line_id & 63))"))
    return (
        subset.withColumn("word", word_index)
        .join(offsets, ["file_name", "word"])
        .select(*subset.columns, (F.col("before") + rank_in_word).alias("line_number"))
    )


def with_new_ids(
    records: DataFrame, existing_ids: DataFrame, order_by: list[str]
) -> DataFrame:
    """Add a sequential ``record_id``, starting after the maximum of single-column ``existing_ids``.

    ``order_by`` must be unique and start with a 64-bit id. The records are scanned twice.
    """
    max_id = existing_ids.agg(F.max(existing_ids.columns[0])).first()[0] or 0
    block_columns = {
        f"block_{shift}": F.shiftright(order_by[0], shift) for shift in _ID_SHIFTS
    }
    with_blocks = records.withColumns({**block_columns, "one": F.lit(1)})
    numbered = with_prefix_sum(with_blocks, [], list(block_columns), order_by, "one")
    return numbered.select(
        (F.col("before") + 1 + max_id).alias("record_id"), *records.columns
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_column``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def with_stored_position(parquet_df: DataFrame) -> DataFrame:
    """Add ``row_position``: each row's 1-based position in a Parquet directory, by file name order.

    The file metadata provides the row index within a file, so the window needs only one row per file.
    """
    rows = parquet_df.select("*", "_metadata.file_name", "_metadata.row_index")
    row_counts = rows.groupBy("file_name").agg(F.count("*").alias("n"))
    offsets = with_prefix_sum(row_counts, [], [], "file_name", "n").drop("n")
    position = F.col("before") + F.col("row_index") + 1
    return (
        Lookup(offsets, ["file_name"])
        .join(rows)
        .select(position.alias("row_position"), *parquet_df.columns)
    )
