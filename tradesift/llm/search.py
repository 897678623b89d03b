"""Exact top-k search by integer inner product, using the three-phase uniform threshold (TPUT).

See Cao and Wang, "Efficient top-k query calculation in distributed networks" (2004). The
dimensions are split into m slices. For each query, every slice produces a list of partial scores
that is distributed across tasks, and a row's score is the sum of its entries in the m lists.

1. Each task selects the top rows of its lists as candidates. The k-th best candidate score is a
   safe cutoff. Partial scores can be negative, so the candidates' full scores are used.
2. The cutoff is broadcast, and tasks emit the entries that are at least cutoff / m. A row without
   such an entry cannot reach the cutoff and is pruned. So is a row whose score in one list falls
   short even after adding the maximum scores of the other lists.
3. The missing partial scores of the remaining rows are computed, and the top k are ranked.

Once excess duplicates are dropped, the corpus is scanned without further shuffling.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.llm.frames import is_finite_vector, deduplicate_by_id, with_position
from tradesift.llm.kernels.arrays import (
    flat,
    to_padded_matrix,
    to_list_array,
    counts_to_run_ids,
)
from tradesift.llm.tasks import Batches, Columns, map_batches
from tradesift.operators.ingest import compute_once
from tradesift.operators.ranking import top_n_per_group
from tradesift.sources.scratch import new_scratch_path, stage_as_parquet, staged

_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_ENTRY_SCHEMA = (
    "vec_id bigint, vector array<bigint>, "
    "queries array<int>, reported array<bigint>, known array<bigint>"
)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

# Scores of vectors below this squared norm fit in 64 bits. Smaller sums are also exact as floats.
_MAX_SQUARED_LENGTH = 2.0**62
_EXACT_INTEGER_LIMITS = {np.float32: 2.0**23, np.float64: 2.0**52}

# Well above the relative rounding error of a sum of doubles.
_ROUNDING_TOLERANCE = 1e-12

_NO_SCORE = np.iinfo(np.int64).min
_BATCH_SCORES = 2**21


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or non-finite."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite_vector(vector), quantized)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    n_slices: int = 2,
    block_queries: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Queries are broadcast ``block_queries`` at a time, and each block
    scans the corpus twice. Only the first k + 1 copies of a vector are searched, since later copies
    cannot rank in the top k.

    Vectors of different lengths are zero-padded. A row is skipped if its id is null, its vector is
    null or contains a null, or its scores could overflow 64 bits. Rows are deduplicated by id,
    using the vector's hash as the tiebreaker. Other columns are ignored.
    """
    if k < 1 or block_queries < 1 or not 1 <= n_slices < 64:
        raise ValueError(
            "k and block_queries must be positive, and n_slices from 1 to 63"
        )
    spark = corpus.sparkSession
    path = new_scratch_path(spark)
    # Put the hash first so that the sort rarely has to compare full vectors.
    candidates = top_n_per_group(
        _select_valid_vectors(corpus), ["hash", "vector"], ["vec_id"], k + 1, "copy"
    )
    candidates = candidates.select("vec_id", "vector")
    with staged(candidates) as candidates, staged(
        _select_valid_vectors(queries)
    ) as valid_queries:
        n_queries = valid_queries.count()
        if n_queries == 0:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        numbered = stage_as_parquet(with_position(valid_queries, [], ["vec_id"]))
        for start in range(0, n_queries, block_queries):
            block = numbered.filter(
                F.col("position").between(start, start + block_queries - 1)
            )
            _search_block(
                block.toArrow().sort_by("vec_id"), candidates, k, n_slices, path
            )
    return spark.read.schema(_RESULT_SCHEMA).parquet(path)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its ``hash`` for valid rows, deduplicated by id."""
    vectors = df.select("vec_id", F.col("vector").cast("array<bigint>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = compute_once(vectors, "vector").filter(
        squared_norm < _MAX_SQUARED_LENGTH
    )
    vector_hash = F.xxhash64("vector")
    return deduplicate_by_id(
        valid_vectors, "vec_id", vector_hash, "vector", vector_hash.alias("hash")
    )


def _search_block(
    queries: pa.Table, corpus: DataFrame, k: int, n_slices: int, path: str
) -> None:
    """Run the three phases for one block of queries and append the results to ``path``."""
    sc = corpus.sparkSession.sparkContext
    ids = queries["vec_id"].to_numpy()
    vectors = to_padded_matrix(queries["vector"])
    score_lists = _ScoreLists(
        sc.broadcast((ids, vectors)), _max_norm(vectors), n_slices, k
    )

    def rank_top_k(scores: DataFrame) -> DataFrame:
        return top_n_per_group(
            scores, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )

    kth = (
        rank_top_k(map_batches(corpus, score_lists.heads, _SCORE_SCHEMA))
        .filter(F.col("rank") == k)
        .toArrow()
    )
    kth_scores = np.full(len(ids), _NO_SCORE)
    kth_scores[np.searchsorted(ids, kth["query_id"].to_numpy())] = kth[
        "score"
    ].to_numpy()
    cutoffs = sc.broadcast(kth_scores)

    entries = map_batches(
        corpus,
        lambda batches: score_lists.entries(batches, cutoffs.value),
        _ENTRY_SCHEMA,
    )
    scores = map_batches(
        entries,
        lambda batches: score_lists.resolve(batches, cutoffs.value),
        _SCORE_SCHEMA,
    )
    rank_top_k(scores).write.mode("append").parquet(path)
    score_lists.queries.destroy()
    cutoffs.destroy()


@dataclass(frozen=True)
class _ScoreLists:
    """Per-partition logic of the three TPUT phases for one block of queries."""

    queries: Broadcast
    longest_query: float
    n_slices: int
    k: int

    def heads(self, batches: Batches) -> Iterator[Columns]:
        """Phase 1: yield each query's k best candidates among the top rows of each tile's lists."""
        query_ids, _ = self.queries.value
        best_scores = np.full((len(query_ids), self.k), _NO_SCORE)
        best_ids = np.zeros_like(best_scores)
        for tile in self._tiles(batches):
            ids, partial_scores = tile["vec_id"].to_numpy(), self._partial_scores(tile)
            # Once every query has k candidates, the top row of each list is enough to improve them.
            top_rows = _top_rows_per_query(
                partial_scores, self.k + 1 if best_scores.min() == _NO_SCORE else 1
            )
            scores = sum(
                np.take_along_axis(part, top_rows, 1).astype(np.int64)
                for part in partial_scores
            )
            is_duplicate = np.diff(top_rows, prepend=-1) == 0
            scores[is_duplicate | (ids[top_rows] == query_ids[:, None])] = _NO_SCORE

            improved = np.flatnonzero((scores > best_scores[:, :1]).any(axis=1))
            candidate_ids = np.hstack([best_ids[improved], ids[top_rows[improved]]])
            scores = np.hstack([best_scores[improved], scores[improved]])
            top_k_idx = scores.argsort()[:, -self.k :]
            best_ids[improved] = np.take_along_axis(candidate_ids, top_k_idx, 1)
            best_scores[improved] = np.take_along_axis(scores, top_k_idx, 1)
        valid_idx = np.nonzero(best_scores != _NO_SCORE)
        yield {
            "query_id": query_ids[valid_idx[0]],
            "vec_id": best_ids[valid_idx],
            "score": best_scores[valid_idx],
        }

    def entries(self, batches: Batches, cutoffs: np.ndarray) -> Iterator[Columns]:
        """Phase 2: yield each remaining row with the queries for which it is still a candidate.

        A candidate meets the uniform threshold in at least one list and may still reach the cutoff.
        ``reported`` is a bitmask of those lists, and ``known`` is the sum of their partial scores.
        """
        slice_cutoffs = cutoffs // self.n_slices + (cutoffs % self.n_slices > 0)
        thresholds = np.where(cutoffs == _NO_SCORE, _NO_SCORE, slice_cutoffs)
        for tile in self._tiles(batches):
            partial_scores = self._partial_scores(tile)
            query_idx, row_idx = np.divmod(
                np.flatnonzero(_may_reach_cutoff(partial_scores, cutoffs)), len(tile)
            )
            values = partial_scores[:, query_idx, row_idx].astype(np.int64)
            meets_threshold = values >= thresholds[query_idx]
            selected = np.flatnonzero(meets_threshold.any(axis=0))
            selected = selected[np.argsort(row_idx[selected])]
            unique_rows, counts = np.unique(row_idx[selected], return_counts=True)
            yield {
                "vec_id": tile["vec_id"].take(unique_rows),
                "vector": tile["vector"].take(unique_rows),
                "queries": to_list_array(query_idx[selected], counts),
                "reported": to_list_array(
                    (1 << np.arange(self.n_slices)) @ meets_threshold[:, selected],
                    counts,
                ),
                "known": to_list_array(
                    (values[:, selected] * meets_threshold[:, selected]).sum(axis=0),
                    counts,
                ),
            }

    def resolve(self, batches: Batches, cutoffs: np.ndarray) -> Iterator[Columns]:
        """Phase 3: compute the exact scores and yield those that reach the cutoff."""
        query_ids, queries = self.queries.value
        chunk_size = max(1, _BATCH_SCORES // max(queries.shape[1], 1))
        for tile in self._tiles(batches):
            (query_idx, counts), (reported, _), (known, _) = map(flat, tile.columns[2:])
            query_idx = query_idx.to_numpy()
            row_idx = counts_to_run_ids(counts)
            scores = known.to_numpy().copy()
            vectors = to_padded_matrix(tile["vector"], queries.shape[1])
            for bit, (left, right) in enumerate(self._slices(vectors)):
                missing = np.flatnonzero(reported.to_numpy() >> bit & 1 == 0)
                for start in range(0, len(missing), chunk_size):
                    pairs = missing[start : start + chunk_size]
                    scores[pairs] += np.einsum(
                        "ij,ij->i", left[query_idx[pairs]], right[row_idx[pairs]]
                    )
            pair_query_ids = query_ids[query_idx]
            pair_vec_ids = tile["vec_id"].to_numpy()[row_idx]
            is_match = (scores >= cutoffs[query_idx]) & (pair_query_ids != pair_vec_ids)
            yield {
                "query_id": pair_query_ids[is_match],
                "vec_id": pair_vec_ids[is_match],
                "score": scores[is_match],
            }

    def _tiles(self, batches: Batches) -> Batches:
        tile_rows = max(
            1, _BATCH_SCORES // (len(self.queries.value[0]) * self.n_slices)
        )
        return (
            batch.slice(start, tile_rows)
            for batch in batches
            for start in range(0, len(batch), tile_rows)
        )

    def _slices(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return a ``(queries, vectors)`` pair for each slice of the dimensions."""
        _, queries = self.queries.value
        return zip(
            *[
                np.array_split(matrix, self.n_slices, axis=1)
                for matrix in (queries, vectors)
            ]
        )

    def _partial_scores(self, tile: pa.RecordBatch) -> np.ndarray:
        """Compute partial scores, indexed by slice, query and row, in the fastest exact dtype."""
        _, queries = self.queries.value
        vectors = to_padded_matrix(tile["vector"], queries.shape[1])
        score_bound = self.longest_query * _max_norm(vectors)
        dtype = next(
            (
                dtype
                for dtype, limit in _EXACT_INTEGER_LIMITS.items()
                if score_bound < limit
            ),
            np.int64,
        )
        partial_scores = np.empty((self.n_slices, len(queries), len(vectors)), dtype)
        for scores, (left, right) in zip(partial_scores, self._slices(vectors)):
            np.matmul(left.astype(dtype), right.astype(dtype).T, out=scores)
        return partial_scores


def _top_rows_per_query(partial_scores: np.ndarray, top_n: int) -> np.ndarray:
    """Return, for each query, the sorted indices of the ``top_n`` rows from each of its lists."""
    if top_n == 1:
        return np.sort(partial_scores.argmax(axis=2).T)
    top_n = min(top_n, partial_scores.shape[2])
    return np.sort(
        np.hstack([part.argpartition(-top_n)[:, -top_n:] for part in partial_scores])
    )


def _may_reach_cutoff(partial_scores: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Return a mask of the (query, row) pairs whose score upper bounds all reach the cutoff.

    Each bound is one partial score plus the maxima of the other lists. This prunes large clusters
    of similar rows before phase 3, which would otherwise all pass the uniform threshold.
    """
    max_scores = partial_scores.max(axis=2).astype(np.float64)
    min_required = cutoffs - (max_scores.sum(axis=0) - max_scores)
    min_required -= _ROUNDING_TOLERANCE * (
        np.abs(min_required) + np.abs(max_scores).sum(axis=0)
    )
    min_required = np.floor(min_required).clip(
        -_MAX_SQUARED_LENGTH, _MAX_SQUARED_LENGTH
    )
    return (
        partial_scores >= min_required.astype(partial_scores.dtype)[:, :, None]
    ).all(axis=0)


def _max_norm(vectors: np.ndarray) -> float:
    return float(np.linalg.norm(vectors.astype(np.float64), axis=1).max())
