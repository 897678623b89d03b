"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    generate_text,
    reference_connected_components,
    read_table_rows,
    table,
)
from tests.support import assert_same_rows
from tradesift.llm.jobs import simhash_duplicates
from tradesift.llm.simhash import link_fingerprints, simhash_groups


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1) if words else 0)
    shingles = [" ".join(words[i : i + 4]).encode() for i in starts]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_connected_components(fingerprints, edges)


def test_job_matches_brute_force_comparison(spark, medium_data):
    rows = read_table_rows(medium_data, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    components = reference_components(fingerprints)
    assert (
        len(set(components.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(simhash_duplicates(spark, medium_data).collect(), expected)


@pytest.mark.parametrize(
    "claimed_rows, strip_rows", [(600, 2048), (600, 16), (10**9, 50)]
)
def test_links_chains_and_dense_clusters_regardless_of_partitioning(
    spark, claimed_rows, strip_rows
):
    rng = random.Random(4)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64)]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], rng.choice([4, 4, 4, 5])))
    values += [flip_random_bits(0, rng.randint(2, 6)) for _ in range(300)]
    fingerprints = dict(enumerate(set(values)))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    distinct_df = table(spark, signed_rows, "node bigint, fingerprint bigint").select(
        "node", "fingerprint"
    )
    edges = link_fingerprints(distinct_df, claimed_rows, 4, strip_rows).collect()
    assert reference_connected_components(fingerprints, edges) == reference_components(
        fingerprints
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 140_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "É a",
        "é a",
        "a b\x1cc d",
        long_text,
        f"{long_text} x",
    ]
    rows = [*enumerate(texts), (3, "One"), (None, "no id")]
    components = [0, 0, 0, 3, 3, 5, 6, 7, 8, 8]
    actual = simhash_groups(table(spark, rows)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        ],
        [
            (doc_id, reference_fingerprint(text), components[doc_id])
            for doc_id, text in rows[:-1]
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(table(spark, [])).collect() == []
