"""Tests that run jobs on small synthetic datasets with hand-computed expected results."""

from datetime import datetime

import pytest

from tests.support import (
    create_data_folder,
    make_line_rows,
    make_records,
    collect_sorted_rows,
    read_output_lines,
)
from tradesift.catalog import discover_jobs
from tradesift.plans.cleaning import curate_deliveries
from tradesift.plans.workflows import all_reports_from_table
from tradesift.sources.inputs import read_records

LINES = [
    ' "COUNTRY";year;code;goods;flow;price;weight;unit;amount;category',
    "Brazil;2016;01; Eel ;Export;1,5;x;Kg;2e7;fish",
    'Chile;+2015;02;"Cod; dried";Import;10;;;-1;fish',
    "Peru;1899;03;Ham;Export;7;1;Kg;1;meat",
    "cut;short",
    "",
]
RECORDS = make_records(
    {"country": " BRASIL\t", "price": 10.0},
    {"price": 20.0, "flow": "Re-Export", "year": 2100},
    {"price": 40.0, "flow": "EXPORT"},
    {"country": "Brazilia", "price": float("nan"), "flow": None, "year": 1899},
)

EXPECTED = {
    "filter_width": ("line_id", [(1,), (2,), (4,)]),
    "drop_headers": ("line_id", [(2,), (3,), (4,), (5,), (6,)]),
    "ingest_plain": ("line_id commodity price", [(2, " Eel ", "1,5"), (4, "Ham", "7")]),
    "ingest_quoted": (
        "line_id year commodity n_fields",
        [
            (2, "2016", "Eel", 10),
            (3, "+2015", "Cod; dried", 10),
            (4, "1899", "Ham", 10),
        ],
    ),
    "project_required": (
        "country year price",
        [("Brazil", 2016, 1.5), ("Peru", 1899, 7)],
    ),
    "clean_text_columns": (
        "commodity unit",
        [("Cod  dried", "Unknown"), ("Eel", "Kg"), ("Ham", "Kg")],
    ),
    "clean_numeric_columns": (
        "line_id price weight amount",
        [(2, 1.5, -1, 2e7), (3, 10, -1, -1), (4, 7, 1, 1)],
    ),
    "cleaning_counters": (
        "status n",
        [("BAD_YEAR", 1), ("EMITTED", 2), ("PARSE_ERROR", 1), ("SKIPPED_HEADER", 1)],
    ),
    **dict.fromkeys(
        ["write_clean", "compact_parts"],
        (
            "line",
            [
                ("Brazil;2016;01;Eel;Export;1.5;-1;Kg;2.0E7;fish",),
                ("Chile;2015;02;Cod  dried;Import;10.0;-1;Unknown;-1.0;fish",),
            ],
        ),
    ),
    "compare_parsers": (
        "line_id accepted_by year",
        [(3, "cleaner", 2015), (4, "report", 1899)],
    ),
    "reconcile_report_totals": (
        "n_year n_category n_country n_priced agree",
        [(2, 2, 1, 1, True)],
    ),
    "stream_price_extremes": (
        "year extreme price",
        [(2016, "max", 1.5), (2016, "min", 1.5)],
    ),
    "stream_amount_range": (
        "year country max_amount",
        [(1899, "Peru", 1), (2016, "Brazil", 2e7)],
    ),
    "stream_avg_price_by_year": ("*", [(2016, 1, 1.5, 1, 1.5)]),
    "profile_fields": (
        "field_name n_values n_invalid n_distinct max_length",
        [
            ("amount", 3, 1, 3, 6),
            ("category", 3, 0, 3, 8),
            ("commodity", 3, 0, 3, 5),
            ("commodity_code", 3, 0, 3, 4),
            ("country", 3, 0, 3, 9),
            ("flow", 3, 0, 2, 6),
            ("price", 3, 1, 3, 5),
            ("unit", 3, 0, 2, 4),
            ("weight", 3, 2, 3, 6),
            ("year", 3, 2, 3, 4),
        ],
    ),
    "filter_country": ("record_id", [(1,), (2,), (3,)]),
    "filter_flow": ("record_id", [(1,), (3,)]),
    "filter_year": ("record_id", [(1,), (3,)]),
    "filter_valid_year": ("record_id", [(1,), (2,), (3,)]),
    "count_by_country": ("country n", [("Brazil", 3), ("Brazilia", 1)]),
}
ALIASES = [("brasil", "Brazil"), ("brazil", "Brazil")]

ARCHIVE = [
    f"Peru;2016;01;Eel;Export;{price};1.0;Kg;1.0;fish"
    for price in ("-1", "-1.0", "8.0")
]
TRADES = make_records(
    {"price": 10.0, "year": 2015},
    {"price": 10.0, "amount": -1.0, "unit": "ITEMS"},
    {"price": 30.0, "commodity_code": "02", "commodity": "HORSES", "category": "meat"},
    {
        "price": 40.0,
        "country": "Peru",
        "commodity_code": "03",
        "commodity": "Eel",
        "unit": None,
    },
    {"price": 999.0, "commodity_code": "TOTAL"},
    {"price": None, "commodity": "Ponies"},
)
EXPECTED_ANALYSES = {
    "preview_files": ("line_number", [(1,), (2,), (3,), (4,), (5,)]),
    "fill_value_bias": ("*", [("Peru", 2016, 6, 2, 2, 3.5)]),
    "conflicting_records": ("*", [("Brazil", 2016, "010111", "Export", 2, 2, 10, 10)]),
    "commodity_catalog": (
        "commodity n_wordings first_year n_records",
        [("Eel", 1, 2016, 1), ("HORSES", 1, 2016, 1), ("Horses", 2, 2015, 3)],
    ),
    "commodity_families": (
        "*",
        [("010111", "010111", 2), ("02", "010111", 2), ("03", "03", 1)],
    ),
    "count_cube": ("n", [(1,)] * 8 + [(4,)] * 2 + [(5,)] * 4 + [(6,)] * 2),
    "avg_price_all_countries": (
        "country year avg_price growth",
        [("Brazil", 2015, 10, None), ("Brazil", 2016, 20, 2), ("Peru", 2016, 40, None)],
    ),
    "median_price_by_year": ("*", [(2015, 1, 10, 10, 10), (2016, 2, 15, 20, 25)]),
    "price_extremes_all_countries": (
        "extreme record_id",
        [("max", 1), ("max", 3), ("max", 4), ("min", 1), ("min", 2), ("min", 4)],
    ),
    "amount_range_by_unit": (
        "*",
        [(2015, "Brazil", "items", 1, 4, 4, 4), (2016, "Brazil", "items", 3, -1, 4, 7)],
    ),
    "export_market_shares": (
        "year category country market_share specialisation",
        [
            (2015, "01_live", "Brazil", 1, 1),
            (2016, "01_live", "Brazil", 0.2, 0.4),
            (2016, "01_live", "Peru", 0.8, 1.6),
            (2016, "meat", "Brazil", 1, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return create_data_folder(
        tmp_path_factory.mktemp("worked"),
        trade_lines=make_line_rows({"a.csv": LINES}),
        trade_records=RECORDS,
        country_aliases=ALIASES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, source, name):
    columns, expected_rows = EXPECTED[name]
    assert (
        collect_sorted_rows(
            discover_jobs()[name](spark, source).select(columns.split())
        )
        == expected_rows
    )


@pytest.mark.parametrize("name", EXPECTED_ANALYSES)
def test_analysis_returns_expected_rows(spark, tmp_path, name):
    data_dir = create_data_folder(
        tmp_path, trade_records=TRADES, archive_lines=make_line_rows({"a": ARCHIVE * 2})
    )
    columns, expected_rows = EXPECTED_ANALYSES[name]
    assert (
        collect_sorted_rows(
            discover_jobs()[name](spark, data_dir).select(columns.split())
        )
        == expected_rows
    )


def test_line_break_in_key_does_not_split_report_line(spark, tmp_path, output):
    data_dir = create_data_folder(
        tmp_path / "data", trade_records=make_records({"category": "live\r\nfish"})
    )
    all_reports_from_table(spark, data_dir, output)
    assert read_output_lines(f"{output}/count_by_category") == ["live  fish\t1"]


def test_curation_assigns_outcome_to_every_line(spark, tmp_path, output):
    good_file_outcomes = {
        "Brasil;2016;01;Eel;EXPORT;5;;Kg;1;fish": ("published", 1),
        "Brazil;2016;01;Eels;Export;5,0;x;t;1;fish": ("repeated", 1),
        "brazil;2016;01;Eel;export;5;2;Kg;1;fish": ("superseded", 1),
        "Chile;2016;TOTAL;All;Export;9;;;;": ("subtotal", 4),
        "Chile;2016;;Eel;Export;9;;;;": ("incomplete", None),
        LINES[0]: ("skipped", None),
        "": ("skipped", None),
    }
    bad_file_outcomes = {
        "cut;short": ("rejected", None),
        "Brazil;2016;01;Eel;Export;7;;;;": ("held", None),
    }
    lines = make_line_rows(
        {"good.csv": good_file_outcomes, "bad.csv": bad_file_outcomes}
    )
    lines[0]["sent_at"] = datetime(2017, 2, 1)
    data_dir = create_data_folder(
        tmp_path / "data", trade_lines=lines, country_aliases=ALIASES
    )
    outcomes = curate_deliveries(spark, data_dir, output).orderBy("line_id").collect()

    assert [(row.fate, row.winner_line_id) for row in outcomes] == [
        *good_file_outcomes.values(),
        *bad_file_outcomes.values(),
    ]
    assert [row.line_id for row in outcomes if row.year] == [1, 4]
    published_df = read_records(spark, f"{output}/fate=published")
    assert collect_sorted_rows(published_df.select("record_id", "country", "flow")) == [
        (1, "Brazil", "export")
    ]
