"""Tests for line repair, using synthetic, deliberately malformed lines."""

import random
from collections import Counter

import pytest

from tests.support import create_data_folder, make_line_rows
from tradesift.plans.cleaning import repair_rejected_lines
from tradesift.plans.loading import QUARANTINE_FOLDER, load_with_repairs
from tradesift.schema import FIELDS
from tradesift.sources.versions import resolve_current_path

HORSES = "Brazil;2016;010111;Horses, live;Export;100;10;Items;4;01_live"
TROUT_LINE = "Chile;2015;030120;Trout;Import;40;;Kg;8;01_live_fish"
HORSES_RECORD = (
    "Brazil",
    2016,
    "010111",
    "Horses, live",
    "Export",
    100,
    10,
    "Items",
    4,
    "01_live",
)
TROUT_RECORD = (
    "Chile",
    2015,
    "030120",
    "Trout",
    "Import",
    40,
    None,
    "Kg",
    8,
    "01_live_fish",
)
LONG_CATEGORY = "9_" + "long " * 400 + "category"

EXPECTED_REPAIRS = {
    HORSES.replace(";", "\t"): ("other_delimiter", [HORSES_RECORD]),
    HORSES.replace(";", "|"): ("other_delimiter", [HORSES_RECORD]),
    '"' + HORSES.replace(";", '","') + '"': ("other_delimiter", [HORSES_RECORD]),
    HORSES.replace("Horses", '"Horses'): ("unclosed_quote", [HORSES_RECORD]),
    HORSES.replace(";2016", ";;2016"): ("stray_separator", [HORSES_RECORD]),
    HORSES.replace(", ", ",;"): ("stray_separator", [HORSES_RECORD]),
    HORSES.replace(";2016", "2016"): ("lost_separator", [HORSES_RECORD]),
    HORSES.replace(";01_", "01_"): ("lost_separator", [HORSES_RECORD]),
    HORSES + TROUT_LINE: ("glued_records", [HORSES_RECORD, TROUT_RECORD]),
    TROUT_LINE + HORSES: ("glued_records", [TROUT_RECORD, HORSES_RECORD]),
    f"{HORSES};{TROUT_LINE};{HORSES}": (
        "glued_records",
        [HORSES_RECORD, TROUT_RECORD, HORSES_RECORD],
    ),
    f'"{HORSES};checked': ("unclosed_quote+surplus_field", [HORSES_RECORD]),
    f"{HORSES};": ("surplus_field", [HORSES_RECORD]),
    f"{HORSES};checked": ("surplus_field", [HORSES_RECORD]),
    HORSES.replace(";01_live", LONG_CATEGORY): (
        "lost_separator",
        [(*HORSES_RECORD[:-1], LONG_CATEGORY)],
    ),
    HORSES
    + TROUT_LINE
    + HORSES: ("glued_records", [HORSES_RECORD, TROUT_RECORD, HORSES_RECORD]),
    TROUT_LINE * 11: ("glued_records", [TROUT_RECORD] * 11),
    HORSES + TROUT_LINE[:20]: ("glued_records", [HORSES_RECORD]),
}
PARTIALLY_REPAIRABLE_LINE = HORSES + TROUT_LINE[:20]
UNREPAIRABLE_LINES = [
    HORSES.replace("100;10", "10010"),
    HORSES.replace("2016", "1899"),
    HORSES.removesuffix(";01_live"),
    HORSES[:20],
    TROUT_LINE.replace("40;;", "40;"),
    "reporter;year;code;goods;flow;price;weight;unit;amount;category",
    ";" * 25,
    "   ",
]
UNDAMAGED_LINES = [
    HORSES,
    TROUT_LINE,
    HORSES.replace("01_live", LONG_CATEGORY),
    "Country;Year",
    "",
]
LINES = [*UNDAMAGED_LINES, *EXPECTED_REPAIRS, *UNREPAIRABLE_LINES]


def repair(spark, folder, lines):
    source = create_data_folder(
        folder, trade_lines=make_line_rows({"delivery.csv": lines}, first_id=0)
    )
    result_df = repair_rejected_lines(spark, source, f"{folder}/output")
    return result_df.orderBy("line_id", "part").collect()


def row_to_record(row):
    return tuple(row[name] for name in FIELDS)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("damaged")


@pytest.fixture(scope="module")
def outcome(spark, folder):
    return repair(spark, folder, LINES)


@pytest.mark.parametrize("line", EXPECTED_REPAIRS, ids=range(len(EXPECTED_REPAIRS)))
def test_repair_recovers_records_from_malformed_line(outcome, line):
    actual = [
        (row.part, row_to_record(row)) for row in outcome if LINES[row.line_id] == line
    ]
    assert actual == list(enumerate(EXPECTED_REPAIRS[line][1], start=1))


@pytest.mark.parametrize("line", UNREPAIRABLE_LINES)
def test_line_without_unambiguous_repair_stays_quarantined(outcome, line):
    actual = [
        (row.part, row_to_record(row)) for row in outcome if LINES[row.line_id] == line
    ]
    assert actual == [(0, (None,) * 10)]


def test_repair_skips_undamaged_lines(spark, outcome, tmp_path):
    assert {LINES[row.line_id] for row in outcome} == {
        *EXPECTED_REPAIRS,
        *UNREPAIRABLE_LINES,
    }
    assert repair(spark, tmp_path, []) == []


def test_lines_not_fully_recovered_are_written_to_quarantine(spark, outcome, folder):
    quarantined_rows = spark.read.parquet(f"{folder}/output/area=quarantine").collect()
    assert sorted(row.line for row in quarantined_rows) == sorted(
        [PARTIALLY_REPAIRABLE_LINE, *UNREPAIRABLE_LINES]
    )


def test_load_with_repairs_loads_each_record_once_and_quarantines_the_rest(
    spark, tmp_path, output
):
    source = create_data_folder(
        tmp_path / "data", trade_lines=make_line_rows({"delivery.csv": LINES})
    )
    rows = load_with_repairs(spark, source, output).collect()

    expected = [
        (None, record)
        for record in (
            HORSES_RECORD,
            TROUT_RECORD,
            (*HORSES_RECORD[:-1], LONG_CATEGORY),
        )
    ]
    expected += [
        (repair_type, record)
        for repair_type, records in EXPECTED_REPAIRS.values()
        for record in records
    ]
    assert Counter((row.repair, row_to_record(row)) for row in rows) == Counter(
        expected
    )
    assert len({(row.line_id, row.part) for row in rows}) == len(rows)
    assert len({row.record_id for row in rows} - {None}) == len(rows)
    quarantined_rows = spark.read.parquet(
        f"{resolve_current_path(spark, output)}/{QUARANTINE_FOLDER}"
    ).collect()
    assert sorted(row.line for row in quarantined_rows) == sorted(
        [PARTIALLY_REPAIRABLE_LINE, *UNREPAIRABLE_LINES]
    )


def test_recovers_most_randomly_corrupted_lines_without_incorrect_repairs(
    spark, tmp_path
):
    rng = random.Random(2)
    originals, corrupted_lines = [], []
    for _ in range(300):
        record = list(rng.choice([HORSES_RECORD, TROUT_RECORD]))
        record[5], record[6], record[8] = (rng.randint(1, 9999) for _ in range(3))
        fields = [str(value) for value in record]
        i = rng.randrange(9)
        fields[i : i + 2] = [rng.choice(["", ";;"]).join(fields[i : i + 2])]
        originals.append(tuple(record))
        corrupted_lines.append(";".join(fields))

    rows = repair(spark, tmp_path, [*corrupted_lines, HORSES, TROUT_LINE])
    repaired = {row.line_id: row_to_record(row) for row in rows if row.part}
    assert repaired == {line_id: originals[line_id] for line_id in repaired}
    assert len(repaired) > 0.85 * len(corrupted_lines)
