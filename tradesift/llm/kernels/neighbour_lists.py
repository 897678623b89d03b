"""Executor-side steps of NN-descent: local joins within small groups and neighbour list merges.

Neighbours are ordered by *priority*, which is the cosine similarity for pairs below the threshold.
Pairs at or above it (*links*) rank first and are ordered by a hash of the pair. A list that cannot
hold all its links therefore keeps a uniform sample, which prevents hubs in dense regions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tradesift.llm.kernels.arrays import (
    counts_to_offsets,
    flat,
    to_padded_matrix,
    to_list_array,
    counts_to_run_ids,
    find_runs,
    hash_uint64,
    spans,
)

_BATCH_COSINES = 2**20
_BATCH_CANDIDATES = 2**19


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return L2-normalized float64 rows. Pre-scaling avoids overflow and underflow in the norm."""
    rows = to_padded_matrix(vectors, width).astype(np.float64)
    max_abs = np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.where(max_abs > 0, max_abs, 1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1)


@dataclass(frozen=True)
class NeighbourLists:
    """Neighbour lists whose capacity doubles from ``size`` to ``max_size`` as links fill them."""

    threshold: float
    size: int
    max_size: int

    def propose(
        self, members: pa.RecordBatch, row_indices: np.ndarray, group_sizes: np.ndarray
    ) -> Iterator[dict]:
        """Run the local join, yielding each member's candidates with priority above its ``floor``.

        Members have an ``id`` and a ``vector``. Groups are consecutive slices of ``row_indices``
        with lengths ``group_sizes``.
        """
        ids = members["id"].to_numpy()
        cutoffs = members["floor"].to_numpy()
        vectors = normalize_vectors(members["vector"])
        starts = counts_to_offsets(group_sizes)[:-1]
        for size in np.unique(group_sizes[group_sizes > 1]):
            groups = row_indices[starts[group_sizes == size, None] + np.arange(size)]
            batch_size = max(1, _BATCH_COSINES // size**2)
            for offset in range(0, len(groups), batch_size):
                rows = groups[offset : offset + batch_size]
                yield self._offers(ids[rows], cutoffs[rows], vectors[rows])

    def join_neighbourhoods(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Run the local join on each row's ``members``, which reference ids in ``batch``.

        Neighbourhoods overlap, so their candidates are buffered and deduplicated.
        """
        ids, first_indices = np.unique(batch["id"].to_numpy(), return_index=True)
        members, group_sizes = flat(batch["members"])
        buffer, n_buffered = [], 0
        for candidates in self.propose(
            batch, first_indices[np.searchsorted(ids, members.to_numpy())], group_sizes
        ):
            buffer.append(pa.record_batch(candidates))
            n_buffered += len(candidates["cosines"].values)
            if n_buffered >= _BATCH_CANDIDATES:
                yield _merge_candidate_batches(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _merge_candidate_batches(buffer)

    def merge(self, candidates: pa.RecordBatch, group_sizes: np.ndarray) -> dict:
        """Select the top-priority neighbours per ``id``. Each id's rows must be contiguous."""
        ids, nodes, neighbours, cosines = _deduplicate_candidates(
            candidates, group_sizes
        )
        priorities = self._merits(ids[nodes], neighbours, cosines)

        n_candidates = np.bincount(nodes, minlength=len(ids))
        n_links = np.bincount(nodes[cosines >= self.threshold], minlength=len(ids))
        capacities = np.minimum(
            self.size << np.frexp(n_links // self.size)[1], self.max_size
        )
        counts = np.minimum(n_candidates, capacities)
        starts = counts_to_offsets(n_candidates)[:-1]
        top_indices = np.lexsort([-priorities, nodes])[spans(starts, counts)]
        cutoffs = np.full(len(ids), -np.inf)
        cutoffs[counts == capacities] = priorities[
            top_indices[np.cumsum(counts)[counts == capacities] - 1]
        ]
        return {
            "id": ids,
            "neighbours": to_list_array(neighbours[top_indices], counts),
            "cosines": to_list_array(cosines[top_indices], counts),
            "floor": cutoffs,
            "n_links": np.minimum(n_links, self.max_size),
        }

    def _offers(
        self, ids: np.ndarray, cutoffs: np.ndarray, vectors: np.ndarray
    ) -> dict:
        """Generate candidates within equal-sized groups. Inputs are indexed by group and member."""
        cosines = vectors @ vectors.transpose(0, 2, 1)
        is_distinct = ids[:, :, None] != ids[:, None, :]
        cosines[~is_distinct] = -np.inf
        k = min(self.size, ids.shape[1])
        min_scores = np.maximum(np.partition(cosines, -k)[:, :, -k], cutoffs)
        is_candidate = cosines >= np.minimum(min_scores, self.threshold)[:, :, None]
        groups, members, neighbours = np.nonzero(is_candidate & is_distinct)
        cosines = cosines[groups, members, neighbours]
        source_ids = ids[groups, members]
        neighbours = ids[groups, neighbours]
        cutoffs = cutoffs[groups, members]
        above_cutoff = self._merits(source_ids, neighbours, cosines) > cutoffs
        starts, counts = find_runs(source_ids[above_cutoff])
        return {
            "id": source_ids[above_cutoff][starts],
            "neighbours": to_list_array(neighbours[above_cutoff], counts),
            "cosines": to_list_array(cosines[above_cutoff], counts),
        }

    def _merits(
        self, left: np.ndarray, right: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        pair_hashes = hash_uint64(
            hash_uint64(left.view(np.uint64)) + hash_uint64(right.view(np.uint64))
        )
        return np.where(cosines >= self.threshold, 2 + pair_hashes / 2.0**64, cosines)


def _merge_candidate_batches(batches: list[pa.RecordBatch]) -> dict:
    """Merge batches into one row of deduplicated candidates per ``id``."""
    candidates = pa.concat_batches(batches).sort_by("id")
    ids, nodes, neighbours, cosines = _deduplicate_candidates(
        candidates, find_runs(candidates["id"].to_numpy())[1]
    )
    counts = np.bincount(nodes, minlength=len(ids))
    return {
        "id": ids,
        "neighbours": to_list_array(neighbours, counts),
        "cosines": to_list_array(cosines, counts),
    }


def _deduplicate_candidates(
    candidates: pa.RecordBatch, group_sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each contiguous group's id, and each unique pair's group index, neighbour and cosine."""
    ids = candidates["id"].to_numpy()[counts_to_offsets(group_sizes)[:-1]]
    (neighbours, counts), (cosines, _) = flat(candidates["neighbours"]), flat(
        candidates["cosines"]
    )
    nodes = np.repeat(counts_to_run_ids(group_sizes), counts)
    neighbours = neighbours.to_numpy()
    order = np.lexsort([neighbours, nodes])
    order = order[find_runs(nodes[order], neighbours[order])[0]]
    return ids, nodes[order], neighbours[order], cosines.to_numpy()[order]
