"""Pack documents into training sequences, keeping similar documents adjacent.

Each document is tokenized once. Its hashed token counts are projected to a few dimensions, and its
Hilbert curve index in that space becomes its sort key. The documents are range-sorted by that key,
concatenated and split at every multiple of the sequence length, so only the last sequence needs
padding. The token ids are shuffled once.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradesift.llm.frames import select_rows_with_id, range_bucket_id
from tradesift.llm.kernels.arrays import (
    to_binary_array,
    from_binary_array,
    counts_to_offsets,
    to_list_array,
    counts_to_run_ids,
    hash_uint64,
    spans,
)
from tradesift.llm.kernels.hilbert import hilbert_keys
from tradesift.llm.kernels.tokens import Encoder
from tradesift.llm.tasks import (
    Batches,
    Columns,
    repartition_and_sort,
    map_batches,
    iter_text_chunks,
    rebatch_by_group,
)
from tradesift.sources.scratch import stage_as_parquet

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_HASHED_FEATURES = 512
_DIMENSIONS = 4
_GRID_BITS = 9

# Salt the key with bits of the id's hash so that one grid cell can span many range buckets.
_TIEBREAK_BITS = 16

# Duplicate rows are distributed round-robin over this many passes along the curve.
_MAX_PASSES = 16

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, curve_pass int, ids binary"
)
_TOKENIZE_CHUNK_BYTES = 2**21
_BATCH_TOKENS = 2**20


def get_default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``text`` into sequences, returning one row per document piece.

    A document is encoded as its token ids plus ``eos_id``, ``doc_tokens`` in total. A piece holds
    ``length`` tokens beginning at ``start`` and is placed in ``sequence_id`` at ``offset``. ``ids``
    stores them as little-endian 32-bit integers. The result does not depend on partitioning.

    Null or empty text is encoded as ``eos_id`` alone, and long text spans as many sequences as
    needed. Rows with a null id are dropped. Duplicate rows are all packed, in successive
    ``curve_pass`` values to keep them far apart. Other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenized = stage_as_parquet(
        tokenize_with_hilbert_keys(documents, tokenizer_path, eos_id), "zstd"
    )

    def split_documents(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, token_buffers in iter_text_chunks(batch["ids"]):
                yield _split_at_sequence_boundaries(
                    batch[row_slice], b"".join(token_buffers), sequence_tokens
                )

    return map_batches(_with_token_offsets(tokenized), split_documents, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into rows of ``sequence_id``, ``input_ids``, ``doc_ids`` and ``lengths``.

    A short sequence is padded to full length, unless its length is a power of two.
    """

    def assemble(batches: Batches) -> Iterator[Columns]:
        for batch, piece_counts in rebatch_by_group(
            batches, ["sequence_id"], _BATCH_TOKENS, "length"
        ):
            token_ids, token_offsets = from_binary_array(batch["ids"], np.dtype("<u4"))
            group_offsets = counts_to_offsets(piece_counts)
            n_tokens = np.diff(token_offsets[group_offsets])
            padded_lengths = np.where(
                n_tokens & (n_tokens - 1) == 0, n_tokens, sequence_tokens
            )
            padded_ids = np.full(padded_lengths.sum(), pad_id)
            padded_ids[spans(counts_to_offsets(padded_lengths)[:-1], n_tokens)] = (
                token_ids
            )
            yield {
                "sequence_id": batch["sequence_id"].take(group_offsets[:-1]),
                "input_ids": to_list_array(padded_ids, padded_lengths),
                "doc_ids": to_list_array(batch["doc_id"], piece_counts),
                "lengths": to_list_array(batch["length"], piece_counts),
            }

    selected = pieces.select("sequence_id", "offset", "doc_id", "length", "ids")
    schema = "sequence_id bigint, input_ids array<int>, doc_ids array<bigint>, lengths array<int>"
    return map_batches(
        repartition_and_sort(selected, ["sequence_id"], "offset"), assemble, schema
    )


def tokenize_with_hilbert_keys(
    documents: DataFrame, tokenizer_path: str, eos_id: int
) -> DataFrame:
    """Tokenize into ``doc_id``, ``curve_key``, ``doc_tokens`` and minimum-width binary ``ids``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = Encoder.of(tokenizer, eos_id)
    # Workers reuse broadcast values across tasks, so the dict acts as a per-worker word cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_chunks(
                batch["text"], _TOKENIZE_CHUNK_BYTES
            ):
                token_ids, counts = encoder.encode(texts, *broadcast_state.value)
                token_ids = np.insert(token_ids, np.cumsum(counts), eos_id)
                counts = counts + 1
                yield {
                    "doc_id": batch["doc_id"][row_slice],
                    "curve_key": _compute_curve_keys(token_ids, counts),
                    "doc_tokens": counts,
                    "ids": to_binary_array(token_ids, counts_to_offsets(counts)),
                }

    texts = select_rows_with_id(documents, "doc_id", F.col("text").cast("binary"))
    schema = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    return map_batches(texts, tokenize, schema)


def _compute_curve_keys(token_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from its log-scaled, feature-hashed token counts.

    The weights are integers and the projection entries are +1 or -1, so the sums are exact and a
    key does not depend on how documents are batched.
    """
    hashes = hash_uint64(
        np.arange(int(token_ids.max()) + 1, dtype=np.uint64)
    ) >> np.uint64(32)
    feature_indices = (hashes.view(np.int64) % _HASHED_FEATURES).take(token_ids)
    feature_indices += np.repeat(np.arange(len(counts)) * _HASHED_FEATURES, counts)
    frequencies = np.bincount(feature_indices, minlength=len(counts) * _HASHED_FEATURES)
    vectors = np.frexp(frequencies)[1].reshape(-1, _HASHED_FEATURES).astype(np.float64)

    random_bits = hash_uint64(
        np.arange(1, _HASHED_FEATURES * _DIMENSIONS + 1, dtype=np.uint64)
    )
    projection_matrix = (
        np.sign(random_bits.view(np.int64)).reshape(-1, _DIMENSIONS).astype(np.float64)
    )
    projected = (
        vectors @ projection_matrix / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    unit_coords = (1 + projected / (1 + np.abs(projected))) / 2
    return hilbert_keys((unit_coords * 2**_GRID_BITS).astype(np.int64), _GRID_BITS)


def _with_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Add ``position``, the global token offset of each document.

    Each key range is sorted by one task. Range offsets are computed without reading the token ids,
    and are broadcast because there is at most one per range and pass.
    """
    tiebreaker = F.pmod(F.xxhash64("doc_id"), F.lit(2**_TIEBREAK_BITS))
    keyed = tokenized.withColumn(
        "key", F.shiftleft("curve_key", _TIEBREAK_BITS) + tiebreaker
    )
    sort_keys = ["key", "doc_id", "doc_tokens"]
    duplicate_index = (
        F.row_number().over(
            Window.partitionBy("range", *sort_keys[:-1]).orderBy(sort_keys[-1])
        )
        - 1
    )
    bucketed = (
        keyed.withColumn("range", range_bucket_id(keyed, "key"))
        .repartition("range")
        .withColumn("curve_pass", duplicate_index % _MAX_PASSES)
    )

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("doc_tokens").over(running_window) - F.col("doc_tokens")

    partition_keys = ["range", "curve_pass"]
    offsets = (
        bucketed.groupBy(*partition_keys)
        .agg(F.sum("doc_tokens").alias("doc_tokens"))
        .select(
            *partition_keys,
            sum_preceding_tokens(Window.orderBy("curve_pass", "range")).alias("offset"),
        )
    )
    return (
        bucketed.withColumn(
            "position",
            sum_preceding_tokens(
                Window.partitionBy(*partition_keys).orderBy(*sort_keys)
            ),
        )
        .join(F.broadcast(offsets), partition_keys)
        .withColumn("position", F.col("position") + F.col("offset"))
        .select("doc_id", "curve_pass", "position", "doc_tokens", "ids")
    )


def _split_at_sequence_boundaries(
    documents: pa.RecordBatch, token_bytes: bytes, sequence_tokens: int
) -> Columns:
    """Split each document into one piece per sequence that it spans."""
    positions = documents["position"].to_numpy()
    sizes = documents["doc_tokens"].to_numpy()
    token_ids = np.frombuffer(
        token_bytes, f"u{len(token_bytes) // sizes.sum()}"
    ).astype("<u4")
    first_sequence_ids = positions // sequence_tokens
    n_pieces = (positions + sizes - 1) // sequence_tokens - first_sequence_ids + 1
    doc_indices = counts_to_run_ids(n_pieces)
    sequence_ids = spans(first_sequence_ids, n_pieces)
    starts = np.maximum(sequence_ids * sequence_tokens, positions[doc_indices])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_tokens, (positions + sizes)[doc_indices]
        )
        - starts
    )
    return {
        "doc_id": documents["doc_id"].take(doc_indices),
        "start": starts - positions[doc_indices],
        "length": lengths,
        "doc_tokens": sizes[doc_indices],
        "sequence_id": sequence_ids,
        "offset": starts % sequence_tokens,
        "curve_pass": documents["curve_pass"].take(doc_indices),
        "ids": to_binary_array(token_ids, counts_to_offsets(lengths)),
    }
