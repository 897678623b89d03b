"""Parse numbers from dirty strings and format numbers as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradesift.functions.text import replace

# Jackson, which ships with Spark, formats doubles the same way as Java 19 and later.
_DOUBLE_WRITER = "com.fasterxml.jackson.core.io.NumberOutput"


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer, or return null if invalid."""
    return F.when(_is_cast_candidate(text, barred="\x7f"), text.try_cast("int"))


def parse_number(text: Column, decimal_comma: bool = True) -> Column:
    """Parse a finite decimal such as ``12``, ``-.75`` or ``2.5E3``, or return null if invalid.

    With ``decimal_comma``, every comma is treated as a decimal point, so ``1,234`` is 1.234 and
    ``1.234,5`` is null.
    """
    normalized = replace(text, ",", ".") if decimal_comma else text
    number = F.when(
        _is_cast_candidate(text, barred="dDfFxX"), normalized.try_cast("double")
    )
    return finite_or_null(number)


def _is_cast_candidate(text: Column, barred: str) -> Column:
    """Pre-filter strings before a cast, at a fraction of the cost of a regular expression.

    Failed casts are slow, so strings that are blank or start with a letter, quote or similar are
    rejected early. ``barred`` lists characters that identify invalid input a cast would accept:
    ``1d``, ``0x1p3``, or DEL as padding.
    """
    trimmed = F.ltrim(text)
    is_candidate = (trimmed > "") & (trimmed < ":") & ~trimmed.between("!", "+")
    for character in barred:
        is_candidate &= ~text.contains(character)
    return is_candidate


def format_number(number: Column) -> Column:
    """Format a double as its shortest round-trip string, such as ``100.0`` or ``4.5E-4``.

    Casting to string is not enough: Java 17 formats 2.0E23 as 1.9999999999999998E23. The cast is
    only used for whole numbers that need no exponent, where it is correct and faster.
    """
    shortest = F.java_method(
        F.lit(_DOUBLE_WRITER), F.lit("toString"), number, F.lit(True)
    )
    is_small_integer = (F.abs(number) < 1e7) & (F.rint(number) == number)
    return F.when(is_small_integer, number.cast("string")).when(
        number.isNotNull(), shortest
    )
