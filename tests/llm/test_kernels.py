"""Test the array kernels against brute-force reference implementations."""

import os
import random
from itertools import combinations, pairwise, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tradesift.llm.kernels.arrays import counts_to_offsets
from tradesift.llm.kernels.bit_planes import find_close_pairs
from tradesift.llm.kernels.ftrl import Ftrl
from tradesift.llm.kernels.hilbert import hilbert_keys
from tradesift.llm.kernels.minimizers import find_minimizer_runs
from tradesift.llm.kernels.neighbour_lists import NeighbourLists
from tradesift.llm.kernels.suffix_array import permuted_lcp, suffix_array
from tradesift.llm.kernels.tokens import Encoder
from tradesift.llm.kernels.viterbi import viterbi_decode
from tradesift.llm.kernels.words import split_words, unicode_alphabet
from tradesift.llm.tasks import rebatch_by_group

hypothesis_settings = settings(deadline=None, max_examples=150)


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab" * 9, b"\0", b"\xff", b"c" * 70])
    )
)
def test_suffix_array_and_lcp_match_naive_sort(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = [text[pos:] for pos in order]
    assert suffixes == sorted(text[pos:] for pos in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise([b"", *suffixes])]
    assert permuted_lcp(data, order)[order].tolist() == expected_lcp


@pytest.mark.parametrize("n_symbols", [2, 26, 256])
def test_suffix_array_handles_multi_block_input(n_symbols):
    part = bytes(random.Random(n_symbols).choices(range(n_symbols), k=6000))
    text = part + part[:4000] + part
    order = suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(order) == list(range(len(text)))
    assert all(text[left:] < text[right:] for left, right in pairwise(order))


@pytest.mark.parametrize("window, gram", [(12, 3), (20, 9), (16, 16)])
def test_minimizer_runs_cover_each_window_once_with_consistent_anchors(window, gram):
    rng = random.Random(window)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 5, 70_000, window, 0, 900)
    ]
    texts.append(b"a" * 300)
    data = np.frombuffer(b"".join(texts), np.uint8)
    anchors = {}
    covered = []
    for batch in find_minimizer_runs(
        data, counts_to_offsets([len(text) for text in texts]), window, gram
    ):
        for text_idx, start, n_windows, anchor, _ in zip(*batch.values()):
            for pos in range(start, start + n_windows):
                assert (
                    anchors.setdefault(texts[text_idx][pos : pos + window], anchor)
                    == anchor
                )
                covered.append((text_idx, pos))
    assert covered == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 21])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    rng = random.Random(radius)
    sizes, values = [1, 64, 65, 2, 200], []
    for size in sizes:
        centre = rng.getrandbits(64)
        bit_flips = [
            rng.sample(range(64), rng.randint(0, radius + 1)) for _ in range(size)
        ]
        values += [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    batches = find_close_pairs(np.array(values, np.uint64), np.array(sizes), radius)
    assert sorted(
        pair for right_idx, left_idx in batches for pair in zip(left_idx, right_idx)
    ) == [
        (left, right)
        for start, end in pairwise(counts_to_offsets(sizes))
        for left, right in combinations(range(start, end), 2)
        if (values[left] ^ values[right]).bit_count() <= radius
    ]


@pytest.mark.parametrize("dimensions, bits", [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("penalty", [0.0, 1.5, 4.0])
def test_viterbi_finds_optimal_path_per_sequence(penalty):
    lengths = np.array([3, 0, 6, 1, 5, 6, 2] * 3)
    scores = (
        np.random.default_rng(1).integers(-6, 1, (3, lengths.sum())).astype(np.float32)
    )
    scores[0, ::4] = -np.inf
    labels = viterbi_decode(scores, lengths, penalty)
    for start, end in pairwise(counts_to_offsets(lengths)):

        def score_path(path, start=start):
            emission_score = sum(
                scores[label, pos] for pos, label in enumerate(path, start)
            )
            return emission_score - penalty * sum(
                left != right for left, right in pairwise(path)
            )

        assert score_path(labels[start:end]) == max(
            map(score_path, product(range(3), repeat=end - start))
        )


def test_split_words_returns_lowercase_single_script_words():
    texts = ["Éa, b2c ÉA", "", "12 ́", "abcЖук हिन्दी", "x"]
    words = split_words(
        [text.encode() for text in texts] + [b"\xffy"], unicode_alphabet()
    )
    vocab = [
        "".join(map(chr, words.letters[start:end]))
        for start, end in pairwise(words.bounds)
    ]
    assert [
        vocab[word_id] for word_id in words.kinds
    ] == "éa b c éa abc жук हिन्दी x y".split()
    assert words.counts.tolist() == [4, 0, 0, 3, 1, 1]
    assert words.starts.tolist() == [0, 4, 6, 8, 0, 3, 7, 0, 1]


def test_ftrl_first_update_matches_published_formula_and_zeroes_weak_features():
    example = np.array([0, 1]), np.array([4.0, 1.0]), 1
    weights = Ftrl(alpha=0.5, beta=1, l1=1, l2=2).fit([example], 3)
    # The gradients are -2 and -0.5; only the first exceeds the L1 threshold in magnitude.
    assert weights.tolist() == pytest.approx([(2 - 1) / ((1 + 2) / 0.5 + 2), 0, 0])


@pytest.mark.parametrize(
    "name, by_word", [("byte_bpe_50k", True), ("word_bpe_49k", False)]
)
def test_encoder_token_ids_match_tokenizer(name, by_word):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    )
    encoder = Encoder.of(tokenizer)
    cache = {}
    rng = random.Random(2)
    assert encoder.by_word == by_word
    fragments = [
        *" \n\t\r\x1c\x85\xa0  　.,!&'sé7ßж×語😀",
        "the",
        "'ll",
        "<|endoftext|>",
        "  ",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(50)
        ]
        token_ids, counts = encoder.encode(
            [text.encode() for text in texts], tokenizer, cache
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected


@pytest.mark.parametrize("n_links, places", [(0, 4), (3, 4), (4, 8), (8, 16), (40, 16)])
def test_neighbour_list_capacity_doubles_when_filled_with_links(n_links, places):
    cosines = [0.99] * n_links + [0.5 - i / 100 for i in range(20)]
    candidates = {
        "id": 1000,
        "neighbours": list(range(len(cosines))),
        "cosines": cosines,
    }
    merged = NeighbourLists(0.98, 4, 16).merge(
        pa.RecordBatch.from_pylist([candidates] * 2), [2]
    )
    assert merged["cosines"].to_pylist() == [cosines[:places]]


def test_rebatching_does_not_split_groups():
    keys = [key for key, size in enumerate([1, 9, 2, 2, 1, 7]) for _ in range(size)]
    batches = list(rebatch_by_group(pa.table({"key": keys}).to_batches(4), ["key"], 3))
    assert [key for rows, _ in batches for key in rows["key"].to_pylist()] == keys
    assert [size for _, sizes in batches for size in sizes] == [1, 9, 2, 2, 1, 7]
    assert len(batches) > 1
