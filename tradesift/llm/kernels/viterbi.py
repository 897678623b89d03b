"""Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from tradesift.llm.kernels.arrays import counts_to_offsets, spans


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the item labels that maximise the total score minus ``penalty`` per switch.

    ``scores`` has a row per label and a column per item. The items form consecutive sequences with
    the given ``lengths``. Ties prefer keeping the current label, then the lowest label index.
    """
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return np.empty(0, np.int64)
    path_scores = _forward_pass(scores, lengths, penalty)
    starts = counts_to_offsets(lengths)[:-1]
    positions = np.cumsum(lengths) - 1

    # Backtrack, switching labels where the current one trails the best by more than the penalty.
    n_items = scores.shape[1]
    switch_points = np.append(
        -1, np.flatnonzero(path_scores < path_scores.max(axis=0) - penalty)
    )
    ends, labels = [], []
    while len(positions):
        label = path_scores[:, positions].argmax(axis=0)
        ends.append(positions)
        labels.append(label)
        positions = (
            switch_points[
                np.searchsorted(switch_points, label * n_items + positions) - 1
            ]
            - label * n_items
        )
        starts, positions = starts[positions >= starts], positions[positions >= starts]
    ends = np.concatenate(ends)
    labels = np.concatenate(labels)
    order = np.argsort(ends)
    return np.repeat(labels[order], np.diff(ends[order], prepend=-1))


def _forward_pass(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Score the best path ending at each label and item, up to a per-item constant.

    Sequences are batched in descending order of length, so each time step is a contiguous slice.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = counts_to_offsets(n_active)
    packed_indices = step_offsets[spans(0, lengths)] + np.repeat(ranks, lengths)
    path_scores = np.empty_like(scores, order="C")
    path_scores[:, packed_indices] = scores
    step_offsets = step_offsets.tolist()
    for prev_start, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )
    return path_scores.take(packed_indices, axis=1)
