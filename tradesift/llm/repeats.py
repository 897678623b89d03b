"""Exact substring deduplication with suffix arrays.

As in Lee et al., "Deduplicating training data makes language models better" (2022), a byte is
removed if it lies in a *window* of ``min_bytes`` bytes that also occurs earlier in the corpus. A
suffix array of the whole corpus would not fit in memory, so the text is sharded such that equal
windows are always compared:

1. Each window has an anchor (its minimizer), which depends only on its bytes. Text whose anchors
   are unique in the corpus has no duplicates and is not shuffled.
2. Each anchor is assigned a bucket (the ``home`` column) based on one of its occurrences. Most
   anchors of a passage thus share a bucket, and each copy is shuffled there as one segment.
3. A task combines several buckets into a shard and builds its suffix and LCP arrays. Where adjacent
   suffixes share a prefix of ``min_bytes`` bytes, all but the earliest are duplicates.
4. Frequent anchors are salted across several buckets. The first occurrences from each bucket go
   through the same steps again, until they have all been compared with each other.

Hashes are only used for partitioning. Duplicates are identified by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.llm.frames import select_rows_with_id
from tradesift.llm.kernels.arrays import (
    from_binary_array,
    counts_to_offsets,
    flat,
    counts_to_run_ids,
    find_runs,
    spans,
)
from tradesift.llm.kernels.minimizers import find_minimizer_runs
from tradesift.llm.kernels.suffix_array import permuted_lcp, suffix_array
from tradesift.llm.tasks import (
    Batches,
    Columns,
    repartition_and_sort,
    map_batches,
    rebatch_by_group,
)
from tradesift.operators.lookup import salted_join
from tradesift.sources.scratch import stage_as_parquet, staged

# Identifies a piece of a document. ``variant`` distinguishes different texts with the same id.
_PIECE_SCHEMA = "doc_id bigint, variant bigint, start bigint"
_SEGMENT_SCHEMA = (
    f"{_PIECE_SCHEMA}, home bigint, is_dealt boolean, n_bytes int, bytes binary"
)
_REMOVAL_SCHEMA = "spans array<struct<start: bigint, end: bigint>>, kept binary"

_ANCHORS_PER_BUCKET = 64


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    shard_bytes: int = 2**19,
    max_copies: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    Texts are processed as UTF-8 bytes. Occurrences are ordered by document id, then by start
    offset, and may overlap. ``spans`` are the maximal removed ranges, from ``start`` to ``end``
    (exclusive). ``anchor_bytes`` (anchor length), ``shard_bytes`` (text per suffix array) and
    ``max_copies`` (occurrences of an anchor per bucket) only affect how the work is partitioned.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows with a
    null id are dropped. Duplicate rows count as one document and all get the same result; different
    texts with the same id are ordered by hash. Other columns are ignored.
    """
    with_repeats = _with_repeat_spans(
        documents, [], min_bytes, anchor_bytes, shard_bytes, max_copies
    )
    return with_repeats.withColumn("cut", _remove_spans(whole_characters=False)).select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        "cut.spans",
        F.coalesce("cut.kept", "bytes").alias("kept"),
    )


def remove_repeats_from_text(
    documents: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    shard_bytes: int = 2**19,
    max_copies: int = 256,
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeats``, preserving all other columns.

    A character is removed entirely if any of its bytes is removed. Documents that become empty are
    dropped, while those whose text was already null or empty are unchanged.
    """
    other_columns = F.struct("*").dropFields("text").alias("rest")
    extra_columns = [other_columns, F.col("text").isNull().alias("is_null")]
    with_repeats = _with_repeat_spans(
        documents, extra_columns, min_bytes, anchor_bytes, shard_bytes, max_copies
    )
    text = F.when(~F.col("is_null"), F.coalesce("kept", "bytes").cast("string"))
    return (
        with_repeats.withColumn(
            "kept", F.explode(F.array(_remove_spans(whole_characters=True)["kept"]))
        )
        .filter(~F.length("kept").eqNullSafe(0))
        .select(
            [
                (text if n == "text" else F.col("rest")[n]).alias(n)
                for n in documents.columns
            ]
        )
    )


def _with_repeat_spans(
    documents: DataFrame,
    extra_columns: list[Column],
    min_bytes: int,
    anchor_bytes: int,
    shard_bytes: int,
    max_copies: int,
) -> DataFrame:
    """Return each document's id, ``bytes``, extra columns and ``repeats`` spans (null if none)."""
    if min(min_bytes, anchor_bytes, shard_bytes) < 1 or max_copies < 4:
        raise ValueError("lengths must be positive, and max_copies at least 4")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = select_rows_with_id(
        documents,
        "doc_id",
        F.xxhash64(content).alias("variant"),
        content.alias("bytes"),
        *extra_columns,
    )
    pieces = texts.select(
        "doc_id", "variant", F.lit(0).cast("bigint").alias("start"), "bytes"
    )
    gram_bytes = min(anchor_bytes, min_bytes)
    round_spans = []
    while not round_spans or not pieces.isEmpty():
        result = _run_search_round(
            pieces, min_bytes, gram_bytes, shard_bytes, max_copies
        )
        round_spans.append(result.filter(F.col("bytes").isNull()))
        # Many distinct windows can share a short anchor, so later rounds anchor on the full window.
        pieces = result.filter(F.col("bytes").isNotNull()).drop("end")
        gram_bytes = min_bytes
    repeats = (
        reduce(DataFrame.unionByName, round_spans)
        .groupBy("doc_id", "variant")
        .agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )
    return texts.join(repeats, ["doc_id", "variant"], "left")


def _run_search_round(
    pieces: DataFrame,
    min_bytes: int,
    gram_bytes: int,
    shard_bytes: int,
    max_copies: int,
) -> DataFrame:
    """Return duplicate spans (null ``bytes``) and spans to search again (with their ``bytes``)."""
    pieces = pieces.withColumn("piece", F.xxhash64("doc_id", "variant", "start"))

    def segment_batches(batches: Batches) -> Iterator[Columns]:
        return (_extract_segments(batch, min_bytes) for batch in batches)

    def search_shards(batches: Batches) -> Iterator[Columns]:
        for shard, _ in rebatch_by_group(batches, ["home"], shard_bytes, "n_bytes"):
            yield from _search_shard(shard, min_bytes)

    routed = pieces.join(
        _route_anchor_runs(pieces, min_bytes, gram_bytes, max_copies), "piece"
    )
    segments = repartition_and_sort(
        map_batches(routed, segment_batches, _SEGMENT_SCHEMA), ["home"]
    )
    return stage_as_parquet(
        map_batches(
            segments, search_shards, f"{_PIECE_SCHEMA}, end bigint, bytes binary"
        )
    )


def _route_anchor_runs(
    pieces: DataFrame, min_bytes: int, gram_bytes: int, max_copies: int
) -> DataFrame:
    """Assign a bucket to each run of windows with a non-unique anchor, and group runs by piece."""
    # The anchor changes about every (min_bytes - gram_bytes) / 2 + 1 bytes.
    bucket_bytes = _ANCHORS_PER_BUCKET * ((min_bytes - gram_bytes) // 2 + 1)
    block_id = F.shiftright("piece", 1) + F.floor(F.col("start") / bucket_bytes)
    # Round up to a power of two so that anchors with similar frequencies are salted the same way.
    n_salts = F.pow(2, F.ceil(F.log2(F.ceil(F.col("copies") / max_copies)))).cast(
        "bigint"
    )
    bucket = F.xxhash64("home", F.pmod(F.xxhash64(block_id), n_salts))
    route = F.struct(
        "start", "strings", bucket.alias("home"), (n_salts > 1).alias("is_dealt")
    )
    with (
        staged(_find_anchor_runs(pieces, min_bytes, gram_bytes)) as anchors,
        staged(
            anchors.groupBy("anchor")
            .agg(F.sum("places").alias("copies"), F.min(block_id).alias("home"))
            .filter(F.col("copies") > 1)
        ) as repeated_anchors,
    ):
        return stage_as_parquet(
            salted_join(
                anchors,
                repeated_anchors,
                ["anchor"],
                frequency="copies",
                spread_by="piece",
            )
            .groupBy("piece")
            .agg(F.sort_array(F.collect_set(route)).alias("routes"))
        )


def _find_anchor_runs(pieces: DataFrame, min_bytes: int, gram_bytes: int) -> DataFrame:
    """Return one row per run of consecutive windows in a piece that share an anchor."""

    def find_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            parts = list(
                find_minimizer_runs(
                    *from_binary_array(batch["bytes"], np.uint8), min_bytes, gram_bytes
                )
            )
            if parts:
                runs = {
                    name: np.concatenate([part[name] for part in parts])
                    for name in parts[0]
                }
                yield {"piece": batch["piece"].take(runs["text"]), **runs}

    schema = "piece bigint, start int, strings int, anchor bigint, places int"
    return map_batches(pieces.select("piece", "bytes"), find_anchors, schema)


def _extract_segments(pieces: pa.RecordBatch, min_bytes: int) -> Columns:
    """Extract the text covered by each run of consecutive windows routed to the same bucket."""
    routes, n_routes = flat(pieces["routes"])
    starts, counts, buckets, is_salted = (
        field.to_numpy(False) for field in routes.flatten()
    )
    piece_idx = counts_to_run_ids(n_routes)
    skipped = starts - (np.cumsum(counts, dtype=np.int64) - counts)
    run_starts, _ = find_runs(piece_idx, buckets, is_salted, skipped)
    piece_idx = piece_idx[run_starts]
    starts = starts[run_starts]
    lengths = np.add.reduceat(counts, run_starts) + min_bytes - 1
    data, offsets = from_binary_array(pieces["bytes"], np.uint8)
    return {
        **_to_document_positions(pieces, piece_idx, starts),
        "home": buckets[run_starts],
        "is_dealt": is_salted[run_starts],
        "n_bytes": lengths,
        "bytes": _extract_byte_slices(data, offsets[piece_idx] + starts, lengths),
    }


def _search_shard(segments: pa.RecordBatch, min_bytes: int) -> Iterator[Columns]:
    """Yield a shard's duplicate spans, then the first occurrences to check against other shards.

    Identical segments are stored only once in the shard's text. A window's *corpus position*
    encodes its document's rank and its offset, so a smaller position means an earlier occurrence.
    """
    segments = segments.sort_by(
        [(key, "ascending") for key in ("doc_id", "variant", "start")]
    )
    _, segments_per_doc = find_runs(
        segments["doc_id"].to_numpy(), segments["variant"].to_numpy()
    )
    positions = (counts_to_run_ids(segments_per_doc) << 32) + segments[
        "start"
    ].to_numpy()
    encoded = segments["bytes"].dictionary_encode()
    (data, offsets), codes = (
        from_binary_array(encoded.dictionary, np.uint8),
        encoded.indices.to_numpy(),
    )
    first_positions = positions[np.unique(codes, return_index=True)[1]]
    earliest = _find_first_occurrences(
        data, np.diff(offsets), first_positions, min_bytes
    )

    # Flatten the windows of all segments, with a separator slot after each segment.
    widths = segments["n_bytes"].to_numpy() - min_bytes + 2
    bounds = counts_to_offsets(widths)
    data_idx = spans(offsets[codes], widths)
    positions = spans(positions, widths)
    earliest = earliest.take(data_idx, mode="clip")
    is_duplicate = positions > earliest
    is_pending = np.repeat(segments["is_dealt"].to_numpy(False), widths)
    is_duplicate[bounds[1:] - 1] = is_pending[bounds[1:] - 1] = False
    first_idx = np.flatnonzero(is_pending & ~is_duplicate)
    # Duplicate rows have the same corpus positions. Pass only one copy to the next round.
    is_pending = np.zeros_like(is_pending)
    is_pending[first_idx[np.unique(positions[first_idx], return_index=True)[1]]] = True

    for mask, include_bytes in ((is_duplicate, False), (is_pending, True)):
        starts, counts = find_runs(mask)
        starts, sizes = starts[mask[starts]], counts[mask[starts]] + min_bytes - 1
        segment_idx = np.searchsorted(bounds, starts, "right") - 1
        locations = _to_document_positions(
            segments, segment_idx, starts - bounds[segment_idx]
        )
        content = (
            _extract_byte_slices(data, data_idx[starts], sizes)
            if include_bytes
            else pa.nulls(len(starts))
        )
        yield {**locations, "end": locations["start"] + sizes, "bytes": content}


def _find_first_occurrences(
    data: np.ndarray, lengths: np.ndarray, first_positions: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the corpus position of the earliest equal window for each offset in a shard's text.

    Windows that cross a segment boundary may sort among equal valid windows, so they get a sentinel
    position that never counts as the earliest.
    """
    is_valid_window = spans(-lengths, lengths) <= -min_bytes
    positions = np.where(
        is_valid_window, spans(first_positions, lengths), np.iinfo(np.int64).max
    )
    order = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp(data, order).take(order) < min_bytes)
    min_positions = np.minimum.reduceat(positions.take(order), group_starts)
    positions[order] = np.repeat(min_positions, np.diff(group_starts, append=len(data)))
    return positions


def _to_document_positions(
    pieces: pa.RecordBatch, row_idx: np.ndarray, offsets: np.ndarray
) -> Columns:
    """Convert offsets within the selected pieces to document keys and document offsets."""
    return {
        "doc_id": pieces["doc_id"].take(row_idx),
        "variant": pieces["variant"].take(row_idx),
        "start": pieces["start"].to_numpy()[row_idx] + offsets,
    }


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([data[start:end].tobytes() for start, end in bounds], pa.binary())


def _remove_spans(whole_characters: bool) -> Column:
    """Return a struct of a document's merged ``spans`` and ``kept`` bytes (null if unchanged)."""

    def remove_from_document(text: bytes | None, repeats: list[dict] | None) -> dict:
        if repeats is None:
            return {"spans": [], "kept": None}
        merged, parts = [], []
        for start, end in sorted((span["start"], span["end"]) for span in repeats):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                parts.append(text[merged[-1]["end"] if merged else 0 : start])
                merged.append({"start": start, "end": end})
        parts.append(text[merged[-1]["end"] :])
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return {"spans": merged, "kept": b"".join(parts)}

    def remove_from_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        result_type = pa.struct([("spans", repeats.type), ("kept", pa.binary())])
        return pa.array(
            map(remove_from_document, texts.to_pylist(), repeats.to_pylist()),
            result_type,
        )

    repeats = F.col("repeats")
    return F.arrow_udf(remove_from_batch, _REMOVAL_SCHEMA)(
        F.when(repeats.isNotNull(), F.col("bytes")), repeats
    )
