"""Bit-sliced Hamming distance search over 64-bit values, with 64 comparisons per machine word.

Each block of 64 values is transposed: plane ``b`` is one word that holds bit ``b`` of each value,
so every value occupies one *lane*. A probe is compared with a whole block at once, and the 64
distances accumulate in bit-sliced counters, with one word per binary digit.
"""

from collections.abc import Iterator

import numpy as np

from tradesift.llm.kernels.arrays import counts_to_offsets, counts_to_run_ids, spans

LANES = 64

_PLANES_PER_ROUND = 8
_BATCH_COMPARISONS = 2**14
_ALL_LANES = np.uint64(2**LANES - 1)


def find_close_pairs(
    values: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for same-bucket values within Hamming distance ``radius``.

    Buckets are consecutive runs of ``values``, with lengths given by ``bucket_sizes``.
    """
    n_blocks = -(-bucket_sizes // LANES)
    positions = spans(0, bucket_sizes)
    first_blocks = np.repeat(counts_to_offsets(n_blocks)[:-1], bucket_sizes)
    first_rows = np.flatnonzero(positions % LANES == 0)
    padded_values = np.zeros(n_blocks.sum() * LANES, np.uint64)
    padded_values[first_blocks * LANES + positions] = values
    planes = _to_bit_planes(padded_values)

    # Each value probes the blocks that hold the preceding values in its bucket.
    n_probed = -(-positions // LANES)
    all_probes = counts_to_run_ids(n_probed)
    all_block_offsets = spans(0, n_probed)
    for start in range(0, len(all_probes), _BATCH_COMPARISONS):
        batch = slice(start, start + _BATCH_COMPARISONS)
        probes = all_probes[batch]
        block_offsets = all_block_offsets[batch]
        blocks = first_blocks[probes] + block_offsets
        n_unused = np.maximum(
            (block_offsets + 1) * LANES - positions[probes], 0
        ).astype(np.uint64)
        indices, lane_masks = _compare_bit_planes(
            values[probes], planes, blocks, _ALL_LANES >> n_unused, radius
        )
        matches, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield probes[indices[matches]], first_rows[blocks[indices[matches]]] + lanes


def _compare_bit_planes(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the comparisons that have a match within the radius.

    A comparison is pruned as soon as all of its lanes exceed the radius.
    """
    indices = np.arange(len(probes))
    digits = [np.zeros_like(lane_masks) for _ in range(max(radius.bit_length(), 3))]
    for first_bit in range(0, LANES, _PLANES_PER_ROUND):
        carries = [
            planes[bit].take(blocks) ^ -(probes >> np.uint64(bit) & np.uint64(1))
            for bit in range(first_bit, first_bit + _PLANES_PER_ROUND)
        ]
        for position, digit in enumerate(digits):
            digits[position], carries = _carry_save_add(digit, carries)
        lane_masks = lane_masks & ~(carries[0] | _exceeds_radius(digits, radius))

        active = np.flatnonzero(lane_masks)
        indices, probes, blocks, lane_masks = (
            array.take(active) for array in (indices, probes, blocks, lane_masks)
        )
        digits = [digit.take(active) for digit in digits]
    return indices, lane_masks


def _carry_save_add(
    digit: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add equal-weight words to a digit with carry-save adders, producing half as many carries."""
    if len(addends) == 1:
        return digit ^ addends[0], [digit & addends[0]]
    carries = []
    for left, right in zip(addends[::2], addends[1::2]):
        partial_sum = digit ^ left
        carries.append(digit & left | partial_sum & right)
        digit = partial_sum ^ right
    return digit, carries


def _exceeds_radius(digits: list[np.ndarray], radius: int) -> np.ndarray:
    """Return a mask of lanes whose count exceeds the radius. Digits are least significant first."""
    exceeds = np.zeros_like(digits[0])
    for position, digit in enumerate(digits):
        exceeds = exceeds & digit if radius >> position & 1 else exceeds | digit
    return exceeds


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, LANES)


def _to_bit_planes(padded_values: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64 values into bit planes, indexed by bit and block."""
    transposed = (
        _unpack_bits(padded_values).reshape(-1, LANES, LANES).transpose(2, 0, 1)
    )
    return (
        np.packbits(transposed.ravel(), bitorder="little")
        .view(np.uint64)
        .reshape(LANES, -1)
    )
