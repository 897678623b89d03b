"""Suffix arrays by induced sorting (SA-IS) and permuted longest common prefix (PLCP) arrays.

SA-IS follows Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced-sorting" (2009). PLCP follows Kärkkäinen, Manzini and Puglisi, "Permuted
longest-common-prefix array" (2009).

A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type* otherwise.
An *LMS* (leftmost S-type) suffix is an S-type suffix that directly follows an L-type one.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tradesift.llm.kernels.arrays import counts_to_offsets, find_runs

# Number of suffixes to scan sequentially when fewer than _MIN_BLOCK are ready to vectorize.
_SINGLE_STEPS = 128
_MIN_BLOCK = 48
_MAX_BLOCK = 2**16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of small non-negative integers ``text``."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    follows_s_type = np.append(False, is_s_type)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    l_pass = _InducedSortPass(text, ~is_s_type)
    s_pass = _InducedSortPass(text.max() - text, is_s_type)

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes = l_pass.induce(seeds, from_end=True)
        seeds = l_suffixes.compress(follows_s_type.take(l_suffixes))
        return l_suffixes, s_pass.induce(seeds[::-1].copy())[::-1].copy()

    _, partially_sorted = induce(
        lms_positions.take(text.take(lms_positions).argsort(kind="stable"))
    )
    sorted_lms = partially_sorted.compress(is_lms.take(partially_sorted))
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if len(ranks) and ranks.max() < len(ranks) - 1:
        sorted_lms = lms_positions.take(suffix_array(ranks))

    s_counts = np.zeros_like(l_pass.n_free)
    s_counts[text.min() :] = s_pass.n_free[::-1]
    is_s_slot = _second_part_mask(l_pass.n_free, s_counts)
    order = np.empty(len(text), np.int64)
    order[~is_s_slot], order[is_s_slot] = induce(sorted_lms)
    return order


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its predecessor in ``order``.

    If both suffixes are preceded by the same symbol, the value is reducible: it is one less than
    at the previous position. Only irreducible positions need a direct comparison.
    """
    n = len(text)
    positions = np.arange(n)
    predecessors = np.empty(n, np.int64)
    predecessors[order] = np.append(n, order[:-1])[:n]
    prev_symbols = np.append(text[:1], text)
    is_irreducible = (
        (prev_symbols[:n] != prev_symbols.take(predecessors))
        | (predecessors == 0)
        | (predecessors == n)
    )
    is_irreducible[:1] = True
    irreducible = np.flatnonzero(is_irreducible)
    prev_starts = predecessors[irreducible]
    ends = np.zeros(n, np.int64)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, prev_starts, n - np.maximum(irreducible, prev_starts)
    )
    return np.maximum.accumulate(ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Suffixes in a run of one symbol have the same type."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_starts, run_lengths = find_runs(ties - np.arange(len(ties)))
    is_s_type[ties] = np.repeat(is_s_type[ties[run_starts] + run_lengths], run_lengths)
    return is_s_type


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Rank the LMS substrings to build the reduced string for the recursive step."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices.take(sorted_lms)
    # The last substring reaches the end of the text, so it is always unique.
    lengths = np.append(np.diff(lms_positions) + 1, 0).take(lms_indices)
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    lcp = _common_prefix_lengths(
        text, sorted_lms[same_length], sorted_lms[same_length + 1], lengths[same_length]
    )
    is_new_rank = np.ones(len(lms_positions), bool)
    is_new_rank[same_length + 1] = lcp < lengths[same_length]
    ranks = np.empty(len(lms_positions), np.min_scalar_type(is_new_rank.sum()))
    ranks[lms_indices] = np.cumsum(is_new_rank) - 1
    return ranks


class _InducedSortPass:
    """One pass over the symbol buckets that sorts the suffixes selected by ``type_mask``.

    Each bucket holds free slots followed by its seeds. Scanning a suffix writes the preceding
    suffix to the next free slot of that suffix's bucket. Suffixes up to the first free slot do not
    depend on each other, so they are scanned in one vectorized step.
    """

    def __init__(self, text: np.ndarray, type_mask: np.ndarray):
        self.text = text
        self.n_symbols = int(text.max()) + 1
        sentinel = np.min_scalar_type(self.n_symbols).type(self.n_symbols)
        self.targets = np.append(sentinel, np.maximum(text, ~type_mask * sentinel))
        self.n_free = np.bincount(self.targets)[:-1]

    def induce(self, seeds: np.ndarray, from_end: bool = False) -> np.ndarray:
        """Return the selected suffixes, sorted. With ``from_end``, scan the empty suffix first."""
        n_seeds = np.bincount(self.text.take(seeds), minlength=self.n_symbols)
        is_seed = np.append(
            np.ones(int(from_end), bool), _second_part_mask(self.n_free, n_seeds)
        )
        queue = np.full(len(is_seed), -1, np.int64)
        queue[is_seed] = np.append(len(self.text), seeds) if from_end else seeds
        heads = counts_to_offsets(self.n_free + n_seeds) + from_end

        offset, n_ready = 0, 0
        while offset < len(queue):
            block = queue[
                offset : offset + min(4 * n_ready + 4 * _MIN_BLOCK, _MAX_BLOCK)
            ]
            first_free = int(block.argmin())
            n_ready = first_free if block[first_free] < 0 else len(block)
            if n_ready < _MIN_BLOCK:
                offset = self._scan_singly(queue.data, heads.data, offset)
            else:
                self._scan_block(queue, heads, block[:n_ready])
                offset += n_ready
        return queue[~is_seed]

    def _scan_block(
        self, queue: np.ndarray, heads: np.ndarray, block: np.ndarray
    ) -> None:
        targets = self.targets.take(block)
        [active] = (targets < self.n_symbols).nonzero()
        active = active.take(targets.take(active).argsort(kind="stable"))
        targets = targets.take(active)
        is_boundary = np.ones(len(active) + 1, bool)
        np.not_equal(targets[1:], targets[:-1], out=is_boundary[1:-1])
        [boundaries] = is_boundary.nonzero()
        starts, ends = boundaries[:-1], boundaries[1:]
        buckets = targets.take(starts).astype(np.int64)
        shifts = heads.take(buckets) - starts
        queue[shifts.repeat(ends - starts) + np.arange(len(active))] = (
            block.take(active) - 1
        )
        heads[buckets] = shifts + ends

    def _scan_singly(self, queue: memoryview, heads: memoryview, start: int) -> int:
        """Scan sequentially when each suffix depends on the last, as in a run of one symbol."""
        end = min(start + _SINGLE_STEPS, len(queue))
        targets = self.targets.data
        for suffix in queue[start:end]:
            target = targets[suffix]
            if target < self.n_symbols:
                queue[heads[target]] = suffix - 1
                heads[target] += 1
        return end


def _second_part_mask(n_first: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """Return a mask over concatenated two-part buckets that selects each second part."""
    sizes = np.stack([n_first, n_second], axis=1).ravel()
    return np.repeat(np.tile([False, True], len(n_first)), sizes)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return each position pair's LCP length, up to ``limits``, doubling the window each round."""
    width, offset = 8, 0
    padded = np.concatenate([text, np.zeros(len(text) + 2 * width, text.dtype)])
    lcp = limits.copy()
    active = np.flatnonzero(limits > 0)
    while len(active):
        windows = sliding_window_view(padded[offset:], width)
        mismatches = windows[left[active]] != windows[right[active]]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lcp[active[has_mismatch]] = offset + first_mismatch[has_mismatch]
        offset, width = offset + width, 2 * width
        active = active[~has_mismatch & (limits[active] > offset)]
    return np.minimum(lcp, limits)
