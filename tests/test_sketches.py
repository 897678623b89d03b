"""Tests that the approximate jobs stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import create_data_folder, make_records
from tradesift.plans import estimates
from tradesift.session import session_settings

IGNORED = [
    {"commodity_code": " TOTAL"},
    {"country": " ", "flow": None, "commodity": "\t"},
    {"year": None, "commodity": None},
]


@pytest.fixture(scope="module")
def rows():
    """Generate records with cardinality above sketch capacity and frequencies near the threshold."""
    rng = random.Random(4)
    frequent = [f"usual {n}" for n in range(60, 140) for _ in range(n)]
    descriptions = frequent + [f"rare {n}" for n in range(100_000 - len(frequent))]
    return make_records(
        *[
            {
                "country": rng.choices(["Brazil", "Peru"], [99, 1])[0],
                "year": rng.choices([2016, 2015, -3], [600, 400, 1])[0],
                "commodity_code": str(rng.randrange(40_000)),
                "commodity": description,
                "price": rng.choice([-5.0, rng.paretovariate(0.5), rng.random()]),
            }
            for description in rng.sample(descriptions, len(descriptions))
        ]
    )


@pytest.fixture(scope="module")
def source(spark, rows, tmp_path_factory):
    folder = create_data_folder(
        tmp_path_factory.mktemp("data"), trade_records=rows + make_records(*IGNORED)
    )
    repartitioned_path = str(tmp_path_factory.mktemp("pieces") / "records")
    spark.read.parquet(f"{folder}/trade_records.parquet").repartition(3).write.parquet(
        repartitioned_path
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "3"}):
        yield repartitioned_path


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, rows, source):
    prices = defaultdict(list)
    for row in rows:
        prices[row["year"]].append(row["price"])

    result = estimates.approx_price_quantiles(spark, source).collect()
    assert {row.year: row.n for row in result} == {
        year: len(prices[year]) for year in prices
    }
    for row in result:
        sorted_prices = sorted(prices[row.year])
        tolerance = 0.001 * row.n + 1
        for quantile, price in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(sorted_prices, price) + 1
            max_rank = bisect_right(sorted_prices, price)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.n <= max_rank + tolerance


def test_distinct_counts_are_within_tolerance_and_sketch_size_is_bounded(
    spark, rows, source, output
):
    codes = defaultdict(list)
    for row in rows:
        for period in (str(row["year"]), "all"):
            codes[row["country"], period].append(row["commodity_code"])

    result = estimates.approx_distinct_commodities(spark, source, output).collect()
    assert {row[:2]: row.n for row in result} == {key: len(codes[key]) for key in codes}
    for row in result:
        assert row.n_commodities == pytest.approx(len(set(codes[row[:2]])), rel=0.05)
    assert (
        spark.read.parquet(output).agg(F.max(F.length("sketch"))).first()[0]
        < 2**13 + 100
    )


def test_finds_all_frequent_commodities_with_counts_within_tolerance(
    spark, rows, source
):
    exact_counts = Counter(row["commodity"] for row in rows)
    approx_counts = dict(estimates.approx_frequent_commodities(spark, source).collect())

    assert {
        name for name in exact_counts if exact_counts[name] >= 100
    } <= approx_counts.keys()
    assert all(exact_counts[name] >= 80 for name in approx_counts)
    assert all(
        abs(approx_counts[name] - exact_counts[name]) <= 20 for name in approx_counts
    )


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_price_quantiles,
        estimates.approx_distinct_commodities,
        estimates.approx_frequent_commodities,
    ],
)
def test_result_is_empty_without_valid_records(spark, tmp_path, job):
    assert (
        job(
            spark, create_data_folder(tmp_path, trade_records=make_records(*IGNORED))
        ).collect()
        == []
    )
