"""Column expressions for splitting delimited lines into fields.

Spark's CSV reader is unsuitable here because it pads short rows and truncates long ones, and the
jobs need the original field count.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradesift.functions.text import is_in_ignore_case, replace, trim
from tradesift.schema import HEADER_WORD, SEPARATOR


def split_plain_fields(line: Column, separator: str = SEPARATOR) -> Column:
    """Split on every separator, treating quotes as literals and preserving empty fields."""
    return F.split(line, re.escape(separator), -1)


def quoted_fields(line: Column, separator: str = SEPARATOR) -> Column:
    """Split on separators outside double quotes.

    Every quote toggles quoting and is removed, even mid-field. An unclosed quote extends to the end
    of the line. Unquoted separators are first replaced with newlines, which cannot occur in a line.
    """
    escaped_sep = re.escape(separator)
    newline_delimited = F.regexp_replace(
        line, rf'\G((?:[^{escaped_sep}"]++|"[^"]*+"?+)*+){escaped_sep}', "$1\n"
    )
    unquoted_fields = F.split(replace(newline_delimited, '"'), "\n", -1)
    return F.when(line.contains('"'), unquoted_fields).otherwise(
        split_plain_fields(line, separator)
    )


def get_plain_field(line: Column, position: int, separator: str = SEPARATOR) -> Column:
    """Return the plain field at a zero-based position, or null. Position 0 avoids a full split."""
    if position == 0:
        return F.substring_index(line, separator, 1)
    return F.get(split_plain_fields(line, separator), position)


def count_fields(line: Column, separator: str = SEPARATOR) -> Column:
    """Count the plain fields without splitting the line. An empty line has zero fields."""
    separator_bytes = F.octet_length(line) - F.octet_length(replace(line, separator))
    separator_count = (separator_bytes / len(separator.encode())).cast("int")
    return F.when(line == "", 0).otherwise(separator_count + 1)


def is_header(
    line: Column,
    position: int = 0,
    word: str = HEADER_WORD,
    unquote: bool = True,
    separator: str = SEPARATOR,
) -> Column:
    """Return whether the trimmed plain field at ``position`` equals ``word``, ignoring case."""
    field = get_plain_field(line, position, separator)
    if unquote:
        field = replace(field, '"')
    return F.coalesce(is_in_ignore_case(trim(field), word), F.lit(False))
