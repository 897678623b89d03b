"""Tests comparing repairs of delivered lines with a brute-force search over all single faults."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tradesift.plans.cleaning import repair_rejected_lines

TRIM_CHARS = "".join(map(chr, range(0x21)))
WORDS, NUMBERS = (0, 4, 7, 9), (5, 6, 8)


def split(line):
    parts = line.split('"')
    delimited_parts = [
        part if i % 2 else part.replace(";", "\n") for i, part in enumerate(parts)
    ]
    return "".join(delimited_parts).split("\n")


def text(field):
    return field.strip(TRIM_CHARS).replace(";", " ") or None


def number(field):
    normalized = field.strip(TRIM_CHARS).replace(",", ".")
    is_decimal = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", normalized, re.ASCII
    )
    return (
        float(normalized) if is_decimal and math.isfinite(float(normalized)) else None
    )


def record(fields):
    year_match = len(fields) == 10 and re.fullmatch(
        r"[+-]?[0-9]+", fields[1].strip(TRIM_CHARS)
    )
    if not year_match or not 1900 <= int(year_match[0]) <= 2100:
        return None
    values = [
        (number if i in NUMBERS else text)(field) for i, field in enumerate(fields)
    ]
    return (values[0], int(year_match[0]), *values[2:])


def generate_candidate_parses(line):
    fields = split(line)
    yield "tabs", split(line.replace("\t", ";"))
    if line.count('"') % 2:
        for quote in re.finditer('"', line):
            yield "quote", split(line[: quote.start()] + line[quote.end() :])
    for i, field in enumerate(fields):
        for offset in range(len(field) + 1 if len(fields) == 9 else 0):
            yield "lost", [
                *fields[:i],
                field[:offset],
                field[offset:],
                *fields[i + 1 :],
            ]
        if not field and 0 < i < 10:
            yield "doubled", fields[:i] + fields[i + 1 :]
    if len(fields) > 10:
        yield "surplus", fields[:-1]
        yield "commodity", [*fields[:3], ";".join(fields[3:-6]), *fields[-6:]]
    if len(fields) == 19:
        for offset in range(len(fields[9]) + 1):
            yield "glued", [
                *fields[:9],
                fields[9][:offset],
                fields[9][offset:],
                *fields[10:],
            ]


def reference_repair(line, known_values):
    """Return (records, fault) if the line has exactly one plausible parse, otherwise None."""
    candidates = {}
    for fault, fields in generate_candidate_parses(line):
        parts = [fields[:10], fields[10:]] if fault == "glued" else [fields]
        records = tuple(map(record, parts))
        if all(
            parsed and all((i, parsed[i]) in known_values for i in WORDS)
            for parsed in records
        ):
            candidates[records] = fault
    candidates = {
        key: fault for key, fault in candidates.items() if fault == "glued"
    } or candidates
    return candidates.popitem() if len(candidates) == 1 else None


def test_repair_matches_reference_for_unambiguous_lines(spark, medium_data):
    known_values, malformed_lines = set(), {}
    for row in pq.read_table(f"{medium_data}/trade_lines.parquet").to_pylist():
        line = row["line"]
        if (
            not line
            or line.split(";")[0].replace('"', "").strip(TRIM_CHARS).lower()
            == "country"
        ):
            continue
        if valid_record := record(split(line)):
            known_values.update((i, valid_record[i]) for i in WORDS)
        else:
            malformed_lines[row["line_id"]] = line
    repaired = defaultdict(tuple)
    for row in sorted(repair_rejected_lines(spark, medium_data).collect()):
        repaired[row.line_id] += (row[4:],)
    assert repaired.keys() == malformed_lines.keys()

    expected = {
        line_id: result
        for line_id, line in malformed_lines.items()
        if (result := reference_repair(line, known_values))
    }
    assert len({fault for _, fault in expected.values()}) == 7
    assert not Counter(
        fault
        for line_id, (records, fault) in expected.items()
        if repaired[line_id] != records
    )
