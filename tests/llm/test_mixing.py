"""Test that source mixing meets iteratively computed targets and interleaves sources evenly."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.support import read_table_rows, table
from tests.support import collect_sorted_rows
from tradesift.llm.corpus import build_standard_mix
from tradesift.llm.jobs import source_mix
from tradesift.llm.mixing import mix_sources, apply_mix, named_weights
from tradesift.session import session_settings

SOURCE_TEXT_SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_meets_targets(actual_rows, input_rows):
    sources = {doc_id: source for doc_id, source, _ in input_rows}
    doc_sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, _, text in input_rows
    }
    source_sizes, sampled_words = Counter(), Counter()
    for doc_id, size in doc_sizes.items():
        source_sizes[sources[doc_id]] += size
    targets = reference_targets(source_sizes)
    assert sorted(row.doc_id for row in actual_rows) == sorted(doc_sizes)
    for row in actual_rows:
        source = sources[row.doc_id]
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source], rel=1e-12)
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_job_meets_targets_to_nearest_word(spark, medium_data):
    rows = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_table_rows(medium_data, "documents")
    ]
    assert_meets_targets(source_mix(spark, medium_data).collect(), rows)


def test_handles_edge_case_rows_and_many_small_sources(spark):
    rows = [
        (1, None, "a b\tc"),
        (2, "", "a b\x0bc"),
        (3, "mute", None),
        (4, "mute", " "),
    ]
    rows += [(5, "Z", "word " * 300_000), (6, "😀", "a b"), (7, "￮", "a b c d")]
    rows += [(i, f"tiny {i}", "one") for i in range(10, 200)]
    df = table(spark, [*rows, rows[0], (None, "Z", "no id")], SOURCE_TEXT_SCHEMA)
    assert_meets_targets(build_standard_mix(df).taken().collect(), rows)


def test_slot_windows_match_source_weights_regardless_of_partitioning(spark):
    rng = random.Random(7)
    weights = {"a": 5, "b": 2, "c": 1}
    rows = [(i, rng.choice("aabcd"), "w " * rng.randint(1, 60)) for i in range(900)]
    df = table(spark, rows, SOURCE_TEXT_SCHEMA)

    def build_pieces(docs_df):
        return mix_sources(
            docs_df, named_weights(weights), 1.0, 2, block_words=16
        ).pieces

    pieces = collect_sorted_rows(build_pieces(df))
    slots = defaultdict(list)
    for slot, offset, doc_id, _, _, n_words in sorted(pieces):
        assert offset == len(slots[slot])
        slots[slot] += [rows[doc_id][1]] * n_words
    assert all(slots[slot] == slots[slot][:1] * 16 != [] for slot in range(1600))
    for window_start in range(0, 1520, 7):
        source_counts = Counter(
            slots[slot][0] for slot in range(window_start, window_start + 80)
        )
        assert all(
            abs(source_counts[name] - 10 * weights.get(name, 0)) <= 3 for name in "abcd"
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(build_pieces(df.repartition(2))) == pieces


def test_apply_mix_upsamples_and_downsamples_whole_documents(spark):
    rows = [(i, "rare" if i < 2 else "usual", "four words of text") for i in range(12)]
    df = table(spark, [*rows, rows[0], (20, "rare", None)], SOURCE_TEXT_SCHEMA)
    mix = mix_sources(
        df, named_weights({"rare": 9}, others=1), volume=0.75, max_epochs=2
    )
    mixed_df = apply_mix(df, mix)
    assert mixed_df.columns == df.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert (copies.pop(0), copies.pop(1), list(copies.values())) == (2, 2, [1] * 5)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert_meets_targets(
        build_standard_mix(table(spark, rows, SOURCE_TEXT_SCHEMA)).taken().collect(),
        rows,
    )
