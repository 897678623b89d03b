"""Tests for the analysis jobs and their parameters, using small hand-computed examples."""

import pytest

from tests.support import (
    assert_same_rows,
    create_data_folder,
    make_records,
    collect_sorted_rows,
)
from tradesift.plans import analytics, checks


@pytest.fixture
def source_of(tmp_path):
    return lambda *overrides: create_data_folder(
        tmp_path, trade_records=make_records(*overrides)
    )


def test_subtotal_matches_within_tolerance(spark, source_of):
    source = source_of(
        {"commodity_code": "TOTAL", "price": 200.0}, {}, {"price": 102.0}
    )
    assert checks.reconcile_subtotals(spark, source).first().status == "match"
    assert (
        checks.reconcile_subtotals(spark, source, tolerance=0.009).first().status
        == "mismatch"
    )


def test_outlier_threshold_is_exclusive(spark, source_of):
    source = source_of(
        *[{"price": price} for price in (24.0, 25.0, 90.0, 110.0, 400.0, 401.0)]
    )
    outliers_df = checks.unit_value_outliers(spark, source, factor=4)
    assert collect_sorted_rows(outliers_df) == [
        (1, "010111", 2.4, 10),
        (6, "010111", 40.1, 10),
    ]


def test_finds_gaps_only_between_reported_years(spark, source_of):
    source = source_of(
        *[{"year": year} for year in (1899, 2001, 2001, 2002, 2006, 2008)]
    )
    gaps = [
        row[3:] for row in collect_sorted_rows(checks.reporting_gaps(spark, source))
    ]
    assert gaps == [(2003, 2005, 3), (2007, 2007, 1)]


@pytest.mark.parametrize("passes, kept", [(0, 22), (1, 21), (2, 20), (3, 20)])
def test_each_clipping_pass_removes_next_outlier(spark, source_of, passes, kept):
    source = source_of(*[{"price": price} for price in [0.1] * 20 + [1e3, 1e6]])
    assert analytics.clipped_avg_price(spark, source, passes=passes).first()[2:4] == (
        22,
        kept,
    )


def test_price_index_ignores_commodity_mix_and_resets_after_series_break(
    spark, source_of
):
    prices = {
        2010: {"a": 1.0, "b": 1.0},
        2011: {"a": 2.0, "b": 8.0, "c": 1e6},
        2012: {"c": 5e5},
        2013: {"d": 7.0},
        2015: {"d": 9.0},
    }
    overrides = [
        {"year": year, "commodity_code": code, "price": price}
        for year in prices
        for code, price in prices[year].items()
    ]
    index = (
        analytics.export_price_index(spark, source_of(*overrides))
        .drop("country")
        .collect()
    )
    expected = [(2010, 0, 100.0), (2011, 2, 400.0), (2012, 1, 200.0)]
    assert_same_rows(index, [*expected, (2013, 0, 100.0), (2015, 0, 100.0)])


def test_trend_requires_three_years_and_extrapolates_to_target_year(spark, source_of):
    doubling_prices = [{"year": 2010 + n, "price": 2.0**n} for n in range(3)]
    two_year_prices = [
        {**override, "country": "Peru"} for override in doubling_prices[:2] * 2
    ]
    trends_df = analytics.price_trend_forecast(
        spark, source_of(*doubling_prices, *two_year_prices), year=2020
    )
    assert_same_rows(trends_df.collect(), [("Brazil", "export", 3, 2.0, 1024.0)])


def test_top_commodities_break_ties_by_code_and_report_share_of_total_exports(
    spark, source_of
):
    source = source_of(*[{"commodity_code": code} for code in "cbaa"])
    top = [
        row[2:]
        for row in collect_sorted_rows(
            analytics.top_export_commodities(spark, source, limit=2)
        )
    ]
    assert top == [(1, "a", 200, 0.5), (2, "b", 100, 0.25)]


def test_typo_matching_two_known_countries_is_marked_ambiguous(spark, tmp_path):
    names = ["Iran", "Iran", "Iraq", "Irak", "Chile", "Chille", "Atlantis"]
    source = create_data_folder(
        tmp_path,
        trade_records=make_records(*[{"country": name} for name in names]),
        country_aliases=[(name, name) for name in ("Iran", "Iraq", "Chile")],
    )
    proposed_aliases = collect_sorted_rows(analytics.propose_aliases(spark, source))
    assert proposed_aliases == [
        ("chille", "Chile", 1, False),
        ("irak", "Iran", 1, True),
    ]
