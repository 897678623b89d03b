"""Near-duplicate document detection with SimHash.

A document's fingerprint is the bitwise majority of the hashes of its word shingles (Charikar 2002),
so similar texts have fingerprints with a small Hamming distance. When split into blocks, two such
fingerprints differ in only a few blocks, and so share a bucket keyed by the matching blocks (Manku,
Jain and Das Sarma 2007). Fingerprints within a bucket are compared using bit slicing.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradesift.llm.frames import (
    collection_literal,
    select_rows_with_id,
    deduplicate_by_id,
    find_connected_components,
)
from tradesift.llm.kernels.bit_planes import find_close_pairs
from tradesift.llm.tasks import (
    Batches,
    Columns,
    repartition_and_sort,
    map_batches,
    map_texts,
    rebatch_by_group,
)
from tradesift.operators.lookup import Lookup, salted_join
from tradesift.sources.scratch import stage_as_parquet

BITS = 64
HASH_SEED = 42

# Comparing a fingerprint with a bucket of this size costs about as much as shuffling it.
_BREAK_EVEN_BUCKET = 1000

_BATCH_WORDS = 2**16
_BATCH_ROWS = 2**14


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle of
    ``shingle_words`` words, joined by spaces, is hashed with XXH64; a shorter text is one shingle.
    A bit is set if it is set in more than half of the hashes. Null or blank text returns zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> np.ndarray:
        return np.array(
            [_compute_fingerprint(content, shingle_words) for content in texts],
            np.int64,
        )

    return map_texts(text, compute_fingerprints, "bigint")


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    strip_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. No link is missed. Fingerprints
    are deduplicated before the search, and a bucket with more than ``strip_rows`` distinct
    fingerprints is split across several tasks.

    Null and empty texts have fingerprint zero and so form one group. Rows with a null id are
    dropped. Rows with the same id are all returned and count as linked. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {BITS - 1}"
        )
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = stage_as_parquet(
        select_rows_with_id(documents, "doc_id", fingerprint)
    )
    observation = Observation()
    distinct = stage_as_parquet(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        .observe(observation, F.count("*").alias("rows"))
    )
    edges = stage_as_parquet(
        link_fingerprints(distinct, observation.get["rows"], max_distance, strip_rows)
    )
    components = stage_as_parquet(
        distinct.join(find_connected_components(edges), "node", "left")
    )
    return salted_join(
        fingerprints, components, ["fingerprint"], "inner", "copies", "doc_id"
    ).select(
        "doc_id", "fingerprint", F.coalesce("smallest", "node").alias("component_id")
    )


def drop_simhash_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each ``simhash_groups`` group, with all columns.

    Rows that share that id are deduplicated, using the text's hash as the tiebreaker.
    """
    groups = simhash_groups(documents, shingle_words, max_distance)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    deduplicated = deduplicate_by_id(
        documents, "doc_id", F.xxhash64("text"), F.struct("*").alias("row")
    )
    return deduplicated.join(canonical_ids, "doc_id", "semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, n_rows: int, max_distance: int, strip_rows: int
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all close pairs.

    ``fingerprints`` has about ``n_rows`` rows, each a ``node`` and a distinct ``fingerprint``. An
    oversized bucket is split into strips, and each pair of strips is a tile compared by one task.
    Tasks return a spanning forest of their matches, so k near-duplicates never produce k^2 rows.
    """
    masks = collection_literal(
        _build_bucket_masks(n_rows, max_distance), "array<bigint>"
    )
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries = fingerprints.withColumn("mask", F.explode(masks)).withColumn(
        "bucket", bucket
    )
    strip_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / strip_rows).alias("strips")
    )
    oversized_buckets = Lookup(strip_counts.filter(F.col("strips") > 1), ["bucket"])

    n_strips = F.coalesce("strips", F.lit(1))
    strip_id = F.pmod(F.xxhash64("fingerprint"), n_strips)
    all_strips = F.sequence(F.lit(0), n_strips - 1)
    partner_strips = F.when(
        n_strips > 1, F.array_remove(all_strips, strip_id)
    ).otherwise(all_strips)
    tile = F.xxhash64(
        "bucket", F.least(strip_id, "partner"), F.greatest(strip_id, "partner")
    )
    tiles = (
        oversized_buckets.join(entries, "left")
        .withColumn("partner", F.explode(partner_strips))
        .select(tile.alias("tile"), "node", "fingerprint")
    )

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for batch, sizes in rebatch_by_group(batches, ["tile"], _BATCH_ROWS):
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            roots = _find_component_roots(
                len(values), find_close_pairs(values, sizes, max_distance)
            )
            nodes = batch["node"].to_numpy()
            is_non_root = roots != np.arange(len(roots))
            yield {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}

    return map_batches(
        repartition_and_sort(tiles, ["tile"]), find_edges, "node bigint, other bigint"
    )


def _build_bucket_masks(n_rows: int, max_distance: int) -> list[int]:
    """Build bitmasks such that fingerprints within ``max_distance`` match under at least one.

    More blocks produce more masks, but wider ones and therefore smaller buckets. The block count is
    chosen to minimize the estimated cost for the input size and does not affect which pairs match.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_rows = n_rows / 2 ** (BITS * (n_blocks - max_distance) / n_blocks)
        return math.comb(n_blocks, max_distance) * (
            1 + bucket_rows / _BREAK_EVEN_BUCKET
        )

    n_blocks = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    bits = np.int64(1) << np.arange(BITS)
    block_masks = [int(block.sum()) for block in np.array_split(bits, n_blocks)]
    return [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in batches to avoid materializing every word of a long text at once."""
    words = []
    for batch_idx in count():
        new_words = text.split(None, _BATCH_WORDS + shingle_words)
        text = new_words.pop() if len(new_words) > _BATCH_WORDS + shingle_words else b""
        if not new_words:
            return
        words = words[len(words) - shingle_words + 1 :] + new_words
        width = shingle_words if batch_idx else min(shingle_words, len(words))
        yield map(
            b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
        )


def _find_component_roots(
    n_nodes: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    roots = np.arange(n_nodes)
    for left, right in pairs:
        while (is_unmerged := roots[left] != roots[right]).any():
            left = roots[left[is_unmerged]]
            right = roots[right[is_unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots
