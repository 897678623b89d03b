"""Property-based tests comparing column expressions with Python reference implementations."""

import math
import re
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_arrow_table
from tradesift.functions.fields import (
    count_fields,
    is_header,
    split_plain_fields,
    quoted_fields,
)
from tradesift.functions.numbers import format_number, parse_integer, parse_number
from tradesift.functions.text import trim

TRIM_CHARS = "".join(map(chr, range(0x21)))
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def text_batches(alphabet, max_size=8):
    return st.lists(st.text(alphabet, max_size=max_size), min_size=150, max_size=200)


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        create_arrow_table([(value,) for value in values], f"value {data_type}")
    )
    return [
        row[0] for row in df.coalesce(1).select(column_fn(F.col("value"))).collect()
    ]


def reference_split(line):
    """Split on semicolons preceded by an even number of quotes, then remove the quotes."""
    separator_positions = [
        i for i, char in enumerate(line) if char == ";" and line[:i].count('"') % 2 == 0
    ]
    spans = zip([-1, *separator_positions], [*separator_positions, len(line)])
    return [line[start + 1 : end].replace('"', "") for start, end in spans]


def reference_parse_number(text):
    text = text.strip(TRIM_CHARS).replace(",", ".")
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def reference_parse_integer(text):
    text = text.strip(TRIM_CHARS)
    is_integer = re.fullmatch("[+-]?[0-9]+", text)
    return int(text) if is_integer and -(2**31) <= int(text) < 2**31 else None


@batch_settings
@given(values=text_batches("\x00\t !a\x7f\xa0é𝐳"))
def test_trim_strips_only_spaces_and_c0_control_characters(spark, values):
    assert evaluate(spark, trim, values) == [
        value.strip(TRIM_CHARS) for value in values
    ]


@batch_settings
@given(values=text_batches("0019.,+-eE \t", max_size=6))
@example(
    values=[
        "1d",
        "2F",
        "0x1p3",
        "NaN",
        "-Infinity",
        "+inf",
        "1e999",
        "1_0",
        "７",
        "\x001\x1f",
    ]
)
def test_parse_number_accepts_only_finite_decimals(spark, values):
    assert evaluate(spark, parse_number, values) == [
        reference_parse_number(value) for value in values
    ]


@batch_settings
@given(values=text_batches("0019.+- \t\x7f", max_size=5))
@example(
    values=["2147483647", "2147483648", "-2147483648", "0" * 30 + "7", "٣", "1e3", "5L"]
)
def test_parse_integer_accepts_only_ascii_32_bit_integers(spark, values):
    assert evaluate(spark, parse_integer, values) == [
        reference_parse_integer(value) for value in values
    ]


@batch_settings
@given(lines=text_batches(';;""a$\\é ', max_size=14))
@example(lines=['"' + "a;" * 100_000 + '";b', 'a"b"' * 100_000 + ";c"])
def test_quoted_fields_splits_only_outside_quotes(spark, lines):
    assert evaluate(spark, quoted_fields, lines) == [
        reference_split(line) for line in lines
    ]


@batch_settings
@given(lines=text_batches('||"é.'))
def test_plain_split_and_field_count_treat_separator_as_literal(spark, lines):
    split_lines = evaluate(spark, lambda line: split_plain_fields(line, "|"), lines)
    field_counts = evaluate(spark, lambda line: count_fields(line, "|"), lines)
    assert split_lines == [line.split("|") for line in lines]
    assert field_counts == [len(line.split("|")) if line else 0 for line in lines]


def test_is_header_checks_text_before_first_semicolon(spark):
    headers = [
        "Country;Year",
        ' "COUNTRY" ;x',
        "country",
        '"Country;Year";x',
        'coun"try;',
    ]
    non_headers = ["Country name;Year", "Brazil;Country", "", "country\xa0;"]
    assert evaluate(spark, is_header, headers + non_headers) == [True] * 5 + [False] * 4


def test_format_number_uses_scientific_notation_for_small_and_large_values(spark):
    expected = [
        "100.0",
        "-1.0",
        "0.0",
        "0.001",
        "4.5E-4",
        "9999999.5",
        "1.0E7",
        "2.0E23",
    ]
    numbers = [*map(float, expected), None]
    assert evaluate(spark, format_number, numbers, "double") == [*expected, None]


@batch_settings
@given(
    numbers=st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=150,
    )
)
def test_format_number_uses_fewest_digits_that_round_trip(spark, numbers):
    formatted = evaluate(spark, format_number, numbers, "double")
    assert [Decimal(text) for text in formatted] == [
        Decimal(repr(number)) for number in numbers
    ]
