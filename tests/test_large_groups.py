"""Tests comparing operators that split large groups with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_line_rows,
    create_df,
    make_records,
    collect_sorted_rows,
)
from tradesift.operators.components import with_component
from tradesift.operators.linking import group_country_spellings
from tradesift.operators.lookup import BROADCAST_SETTING, Lookup
from tradesift.operators.quantiles import exact_quantiles
from tradesift.operators.resent import find_resent_files
from tradesift.session import session_settings

NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def reference_quantile(values, quantile):
    """Compute a linearly interpolated quantile using exact fractions, rounding only the result."""
    position = Fraction(str(quantile)) * (len(values) - 1)
    low, high = (
        Fraction(sorted(values)[i]) for i in (math.floor(position), math.ceil(position))
    )
    return float(low + (high - low) * (position % 1))


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_too_large_to_broadcast_matches_regular_join(spark, how):
    keys = ["hot"] * 300 + [None, "absent"] * 50 + [str(n) for n in range(50)]
    facts_df = create_df(spark, enumerate(keys), "id bigint, key string")
    lookup_df = create_df(
        spark, [(key, len(key)) for key in ["hot", "1", "22", "x"]], "key string, n int"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_rows(Lookup(lookup_df, ["key"]).join(facts_df, how))
    assert actual == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("frequency", [None, "n"])
def test_lookup_avoids_hot_key_skew_without_full_broadcast(spark, frequency):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    facts_df = spark.range(0, 9000, 1, 32).select(join_key.cast("int").alias("id"))
    lookup_df = spark.range(9000).withColumn(
        "n", F.when(F.col("id") == 0, 3000).otherwise(1)
    )
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = Lookup(lookup_df, ["id"], frequency).join(facts_df)
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 9000
    assert max(partition_sizes.values()) < 1000


def test_exact_quantiles_match_reference_on_edge_case_distributions(spark):
    rng = random.Random(3)
    groups = {
        "single": [5.0],
        "equal": [0.1] * 100,
        "signs": [
            -1e300,
            -2.5,
            -1e-300,
            -0.0,
            0.0,
            5e-324,
            1e-300,
            7.0,
            1e300,
            1.7e308,
        ],
        "crowded": [1000 + rng.random() * 1e-4 for _ in range(1001)],
        "negative": [-rng.lognormvariate(0, 1) for _ in range(500)],
        "heavy": [rng.choice([42.0, rng.paretovariate(0.3)]) for _ in range(3000)],
    }
    rows = [(name, value) for name in groups for value in groups[name]]
    df = create_df(
        spark, [*rows, ("single", None), (None, 1.0)], "name string, value double"
    )
    quantiles = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "greatest": 1.0}

    expected = [
        (
            name,
            len(values),
            *[reference_quantile(values, q) for q in quantiles.values()],
        )
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["name"], "value", quantiles).collect(), expected
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(999)] + [(1500, n) for n in range(1000, 2000)]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(500)
    ]
    components_df = with_component(
        spark.range(3000), "id", create_df(spark, edges, "node bigint, other bigint")
    )

    nodes_by_component = defaultdict(set)
    for row in components_df.collect():
        nodes_by_component[row.component].add(row.id)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        range(3000), edges
    )


def test_spelling_groups_match_pairwise_comparison(spark):
    rng = random.Random(11)
    names = ["".join(rng.choices("abcdé𝐳", k=rng.randint(1, 7))) for _ in range(300)]
    for length in (127, 128, 129, 256, 5000):
        for i in {0, 126, 127, 128, length - 1} & set(range(length)):
            name = "".join(rng.choices("abcdé𝐳", k=length))
            prefix, suffix = name[:i], name[i + 1 :]
            names += [
                name,
                prefix + rng.choice(["", "x", f"x{name[i]}"]) + suffix,
                f"{prefix}yy{suffix}",
            ]
    counts = Counter(names)
    df = create_df(
        spark,
        make_records(*[{"country": name.upper()} for name in names]),
        "trade_records",
    )

    edges = [pair for pair in permutations(counts, 2) if is_one_edit_apart(*pair)]
    expected = []
    for group in reference_components(counts, edges):
        canonical = min(group, key=lambda name: (-counts[name], name.encode()))
        expected += [
            (name, counts[name], canonical, sum(map(counts.get, group)))
            for name in group
        ]
    assert_same_rows(group_country_spellings(df).collect(), expected)


@pytest.mark.parametrize("percent", [30, 90, 100])
def test_resent_files_match_pairwise_comparison(spark, percent):
    rng = random.Random(percent)
    files = {
        "header only": ["header"],
        "empty": [""],
        "nine of ten": [*"abcdefghi", "own"],
    }
    files["all ten"] = [*"abcdefghij"] * 2
    for i in range(30):
        start = rng.randrange(60)
        files[f"file {i}"] = [
            "header",
            *map(str, range(start, start + rng.randint(1, 40))),
        ]
    distinct_lines = {name: set(lines) - {""} for name, lines in files.items()}

    pairs = permutations(files, 2)
    overlaps = [
        (a, b, len(distinct_lines[a]), len(distinct_lines[a] & distinct_lines[b]))
        for a, b in pairs
    ]
    expected = [row for row in overlaps if 100 * row[3] >= percent * row[2] > 0]
    resent_df = find_resent_files(
        create_df(spark, make_line_rows(files), "trade_lines"), percent / 100
    )
    assert_same_rows(resent_df.collect(), expected)
