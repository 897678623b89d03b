"""Parse a ``line`` column into a ``fields`` array, then into named and typed columns.

All transformations are row-level, support batch and streaming input, and preserve other columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.functions.fields import is_header, split_plain_fields, quoted_fields
from tradesift.functions.numbers import parse_integer, parse_number
from tradesift.functions.text import trim_to_null
from tradesift.operators.filters import require
from tradesift.schema import FIELDS, FIELD_TYPES, HEADER_WORD, SEPARATOR, FIELD_COUNT


def compute_once(frame: DataFrame, *existing: str, **added: Column) -> DataFrame:
    """Evaluate expensive columns once per row, even if several downstream filters use them.

    Predicate pushdown inlines a column's expression into every filter on that column, unless the
    column is produced by a generator such as ``explode``.
    """
    pushdown_barriers = {name: F.explode(F.array(name)) for name in (*existing, *added)}
    return frame.withColumns(added).withColumns(pushdown_barriers)


def drop_headers(
    lines: DataFrame,
    position: int = 0,
    header_word: str = HEADER_WORD,
    unquote: bool = True,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Drop headers anywhere in the input, identified by ``header_word`` at field ``position``."""
    is_header_line = is_header(F.col("line"), position, header_word, unquote, separator)
    return (
        compute_once(lines, header=is_header_line)
        .filter(~F.col("header"))
        .drop("header")
    )


def split_plain(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add a ``fields`` array by splitting each line on every separator."""
    return compute_once(lines, fields=split_plain_fields(F.col("line"), separator))


def split_quoted(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add a ``fields`` array by splitting on unquoted separators and stripping the quotes."""
    return compute_once(lines, fields=quoted_fields(F.col("line"), separator))


def filter_width(
    rows: DataFrame, width: int = FIELD_COUNT, exact: bool = True
) -> DataFrame:
    """Keep rows with exactly ``width`` fields, or at least that many if ``exact`` is false."""
    n_fields = F.size("fields")
    return rows.filter(n_fields == width if exact else n_fields >= width)


def name_fields(rows: DataFrame, names: Sequence[str] = FIELDS) -> DataFrame:
    """Add a string column for each field, by position. Missing trailing fields become null."""
    return rows.withColumns(
        {name: F.get("fields", index) for index, name in enumerate(names)}
    )


def type_fields(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    types: Mapping[str, str] = FIELD_TYPES,
    decimal_comma: bool = True,
) -> DataFrame:
    """Add a typed column for each field, or only for those in ``columns``.

    ``types`` maps every field name to its type, in positional order. Strings are trimmed, and
    blank or unparsable values become null.
    """

    def parse_field(name: str) -> Column:
        raw_value = F.get("fields", list(types).index(name))
        if types[name] == "int":
            return parse_integer(raw_value)
        if types[name] == "double":
            return parse_number(raw_value, decimal_comma)
        return trim_to_null(raw_value)

    return rows.withColumns({name: parse_field(name) for name in columns or types})


def project_required(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the required columns and drop rows where any is null. Other fields are not checked."""
    return require(compute_once(type_fields(rows, columns), *columns), *columns).drop(
        "fields"
    )
