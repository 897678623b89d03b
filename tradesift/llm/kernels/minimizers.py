"""Minimizers: position-independent fingerprints shared by identical substrings.

See Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from collections.abc import Callable, Iterator

import numpy as np

from tradesift.llm.kernels.arrays import find_runs, hash_uint64

# Process windows in blocks that fit in the CPU cache.
_BLOCK_SIZE = 2**16


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield runs of windows that share a minimizer, for the texts delimited by ``offsets``.

    A window's minimizer is the smallest hash among its n-grams, so adjacent windows usually share
    one. Both sizes are in bytes. Each run has a text index (``text``), an offset within that text
    (``start``), a window count (``strings``), a minimizer hash (``anchor``), and the number of
    minimizer positions in the run (``places``).
    """
    ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.union1d(offsets, ends)
    position_mask = np.uint64(2 ** (_BLOCK_SIZE + window_size).bit_length() - 1)
    positions = np.arange(_BLOCK_SIZE + window_size, dtype=np.uint64)
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        hashes = _hash_grams(
            data[block_start : block_start + _BLOCK_SIZE + window_size - 1], ngram_size
        )
        packed_keys = hashes & ~position_mask | positions[: len(hashes)]
        min_keys = _widen_windows(
            packed_keys, 1, window_size - ngram_size + 1, np.minimum
        )

        is_run_start = np.append(True, min_keys[1:] != min_keys[:-1])
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [block_start, block_start + len(min_keys)]
                    )
                )
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        counts = np.diff(starts, append=len(min_keys))
        text_ids = np.searchsorted(offsets, starts + block_start, "right") - 1
        in_bounds = starts + block_start < ends[text_ids]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        text_ids = text_ids[in_bounds]

        minimizers = hashes[min_keys[starts] & position_mask].view(np.int64)
        run_starts, run_lengths = find_runs(text_ids, minimizers)
        yield {
            "text": text_ids[run_starts],
            "start": starts[run_starts] + block_start - offsets[text_ids[run_starts]],
            "strings": np.add.reduceat(counts, run_starts),
            "anchor": minimizers[run_starts],
            "places": run_lengths,
        }


def _hash_grams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes starting at each position."""
    if ngram_size < 8:
        words, word_size = data.astype(np.uint64), 1
    else:
        words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
        word_size = 8
    return hash_uint64(
        _widen_windows(
            words, word_size, ngram_size, lambda left, right: hash_uint64(left) + right
        )
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window aggregates of size ``width`` into ones of size ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
