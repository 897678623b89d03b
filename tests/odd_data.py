"""Generate synthetic test tables with edge-case and deliberately corrupted values."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import create_data_folder
from tradesift.schema import FIELDS, NUMBER_FIELDS

_TYPICAL_VALUES = {
    "country": ["Brazil", "Brasil", "Chile", "Peru"],
    "year": [2013, 2014, 2015, 2016, 2016],
    "commodity_code": ["01", "001", "02", "03", "TOTAL"],
    "commodity": ["Horses", "Fish, live", "Beef", "Milk ≤ 3 %"],
    "flow": ["Export", "Export", "Import", "Re-Export"],
    "unit": ["Kilos", "Items"],
    "category": ["01_live", "02_meat"],
}
_EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "\t",
        "\x00",
        "\xa0",
        "Unknown",
        "-1",
        "null",
        "e\u0301",
        "é",
        "É",
        "ｚ",
        "𝐳",
    ],
    *[
        "country",
        "Country",
        '"Country"',
        "FLOW",
        "Category",
        "total",
        " TOTAL\t",
        "\ufeffBrazil",
    ],
    *[";", '";"', '"a;b"', 'a""b', '5" wide', "\\", "$1", "%s", "a\u2028b", "x" * 300],
]
_EDGE_CASE_YEARS = [None, 0, 16, -2016, 1899, 1900, 2100, 2101, 2**31 - 1, -(2**31)]
_EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -1.0,
    -250.5,
    math.nan,
    math.inf,
    -math.inf,
    4.5e-4,
    1e7,
    2e11,
    0.001,
]
_EDGE_CASE_YEAR_STRINGS = [
    "+2016",
    "02016",
    "2016.0",
    "2_016",
    "٢٠١٦",
    "2016\x7f",
    "2147483648",
    "-",
    "n/a",
]
_EDGE_CASE_NUMBER_STRINGS = [
    *[
        "",
        " ",
        "-1",
        "-1.0",
        "1,5",
        ",5",
        "1.234,5",
        "12.",
        "-.75",
        "+3",
        "2.5E3",
        "1e-2",
        "1e",
    ],
    *[
        "1e999",
        "NaN",
        "Infinity",
        "-inf",
        "1d",
        "1f",
        "0x1p3",
        "1 000",
        "$ 5",
        ".",
        "\t7\t",
        "７",
    ],
]


def write_edge_case_tables(folder: Path) -> str:
    """Write all six tables, using a fixed seed for reproducibility."""
    rng = random.Random(7)
    return create_data_folder(
        folder,
        trade_lines=_with_resent_files(_generate_lines(rng, 900)),
        archive_lines=_generate_lines(rng, 400),
        fire_lines=[
            {"line_id": i, "line": _generate_fire_line(rng)} for i in range(300)
        ],
        trade_records=_generate_records(rng),
        trade_revisions=_generate_revisions(rng),
        country_aliases=[
            *[
                (" BRASIL ", "Brazil\t"),
                ("brasil", "Brazil"),
                ("Peru", "Perú"),
                ("peru", "Peru"),
            ],
            *[
                ("é", "𝐳"),
                ("É", "ｚ"),
                (None, "Chile"),
                ("Chile", None),
                ("Chile", " "),
                ("", "X"),
            ],
        ],
    )


def _generate_record(rng: random.Random) -> dict:
    record = {}
    for name in FIELDS:
        is_edge_case = rng.random() < 0.15
        if name in NUMBER_FIELDS:
            record[name] = (
                rng.choice(_EDGE_CASE_NUMBERS)
                if is_edge_case
                else rng.randint(1, 400) / 4
            )
        elif name == "year":
            record[name] = rng.choice(
                _EDGE_CASE_YEARS if is_edge_case else _TYPICAL_VALUES[name]
            )
        else:
            typical = rng.choice(_TYPICAL_VALUES[name])
            padded = [f" {typical}\t", f"{typical}\xa0", f"a\r\n{typical}"]
            variants = [None, typical.upper(), typical[1:], *padded]
            record[name] = (
                rng.choice(rng.choice([_EDGE_CASE_STRINGS, variants]))
                if is_edge_case
                else typical
            )
    return record


def _generate_records(rng: random.Random) -> list[dict]:
    records = [_generate_record(rng) for _ in range(1200)]
    ids = rng.sample(range(-500, 2500), 1500)
    return [
        {
            "record_id": record_id,
            **record,
            "loaded_at": datetime(2017, 1, rng.randint(1, 3)),
        }
        for record_id, record in zip(ids, records + rng.choices(records[:40], k=300))
    ]


def _generate_revisions(rng: random.Random) -> list[dict]:
    revisions = [
        {
            "revision_id": revision_id,
            "record_id": rng.choice([7, rng.randint(-100, 200)]),
            "revised_at": datetime(
                rng.choice([2016, 2017]), rng.choice([4, 12]), 30, 23, 59
            ),
            "withdrawn": rng.random() < 0.3,
            **_generate_record(rng),
        }
        for revision_id in range(500)
    ]
    return revisions + rng.choices(revisions, k=50)


def _generate_line(rng: random.Random) -> str:
    fields = []
    for name, value in _generate_record(rng).items():
        text = "" if value is None else str(value).replace("\r\n", " ")
        if name in ("year", *NUMBER_FIELDS) and rng.random() < 0.15:
            text = rng.choice(
                _EDGE_CASE_YEAR_STRINGS if name == "year" else _EDGE_CASE_NUMBER_STRINGS
            )
        fields.append(text)
    line = ";".join(fields)
    malformed_lines = [
        *[
            "",
            "   ",
            ";" * 9,
            line[: rng.randint(0, 40)],
            line + line,
            line + ";",
            f'"{line}',
        ],
        ";".join(f'"{field}"' for field in fields),
        "\t".join(fields),
        "Country;Year;Code;Goods;Flow;Price;Weight;Unit;Amount;Category",
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.25 else line


def _generate_lines(rng: random.Random, count: int) -> list[dict]:
    """Generate line rows in random order, with IDs spread across the 64-bit range."""
    centres = [0, 2**22, -(2**44), 2**62]
    ids = {rng.choice(centres) + rng.randint(-3000, 3000) for _ in range(count)}
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(
                ["a.csv", "a.csv", "A.csv", " a.csv", "", "b/é=1%.txt"]
            ),
            "sent_at": datetime(2017, 1, 1)
            + timedelta(minutes=rng.randint(-5000, 5000)),
            "line": _generate_line(rng),
        }
        for line_id in rng.sample(sorted(ids), len(ids))
    ]


def _with_resent_files(lines: list[dict]) -> list[dict]:
    original = [row for row in lines if row["file_name"] == "A.csv"]
    resent = [{**row, "file_name": "again.csv"} for row in reversed(original)]
    resent += [{**row, "file_name": "cut.csv"} for row in original[:20]]
    resent += [{**original[0], "file_name": "empty.csv", "line": ""}]
    return lines + [{**row, "line_id": 10**15 + i} for i, row in enumerate(resent)]


def _generate_fire_line(rng: random.Random) -> str:
    month = rng.choice(["aug", "aug", " SEP\t", "Jan", "august", "month", "", '"aug"'])
    numbers = [
        (
            rng.choice(_EDGE_CASE_NUMBER_STRINGS)
            if rng.random() < 0.15
            else str(rng.randint(-20, 99))
        )
        for _ in range(11)
    ]
    line = ",".join(
        [*numbers[:2], month, rng.choice(["mon", "TUE ", ""]), *numbers[2:]]
    )
    return rng.choice([line, line, line, line[:20], ""])
