"""Running array code in Spark tasks, on pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tradesift.llm.kernels.arrays import counts_to_offsets, find_runs

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]

# Array code needs some tens of bytes for each byte of text, so it gets this much at a time.
CHUNK_BYTES = 2**20

# What a text counts for besides its bytes, which bounds the rows of a chunk of short texts.
_ROW_BYTES = 512

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields columns by name, which are cast to the schema."""
    _limit_arrow_batch_size(frame.sparkSession)
    struct = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in function(batch for batch in batches if len(batch)):
            yield from pa.table(columns).select(struct.names).cast(
                arrow_schema
            ).to_batches()
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, struct)


def map_texts(
    text: Column | str,
    function: Callable[[list[bytes]], np.ndarray | pa.Array],
    result: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column with one value per text, from a function of UTF-8 texts. Null is an empty text."""
    _limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(result_type)

    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], arrow_type)]
        for _, chunk in iter_text_chunks(texts, chunk_bytes):
            parts.append(pc.cast(function(chunk), arrow_type))
        return pa.concat_arrays(parts)

    run.__name__ = function.__name__
    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(run, result_type)(column.cast("binary"))


def iter_text_chunks(
    texts: pa.Array, n_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """The rows and whole texts of a binary column, about ``n_bytes`` at a time."""
    texts = texts.fill_null(b"")
    starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
    for first, count in zip(*find_runs(starts // n_bytes)):
        rows = slice(int(first), int(first + count))
        yield rows, texts[rows].to_numpy(False).tolist()


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], size: int, weight: str | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup rows that are sorted by ``keys`` into pieces of whole groups, with the groups' sizes.

    A piece has about ``size`` rows, or that much of ``weight``. Many small groups thus share one
    call of the array code. The caller sees to it that no single group is large.
    """
    held = []
    for batch in batches:
        rows = pa.concat_batches([*(piece for piece, _ in held), batch])
        starts, counts = find_runs(*[rows[key].to_numpy(False) for key in keys])
        before = (
            counts_to_offsets(rows[weight].to_numpy())[starts] if weight else starts
        )
        cuts = [*find_runs(before // size)[0], len(starts)]
        pieces = [
            (rows.slice(starts[first], counts[first:end].sum()), counts[first:end])
            for first, end in pairwise(cuts)
        ]
        yield from pieces[:-1]
        held = pieces[-1:]
    yield from held


def repartition_and_sort(
    frame: DataFrame, keys: Sequence[str], *order: str
) -> DataFrame:
    """Shuffle and sort rows as ``whole_groups`` needs them."""
    return frame.repartition(*keys).sortWithinPartitions(*keys, *order)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session has its own limit, keep Arrow batches small.

    A batch is held several times over, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
