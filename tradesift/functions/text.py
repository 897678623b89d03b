"""Column functions for trimming and comparing strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to trim: the space and every control character below it.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim(text: Column) -> Column:
    """Strip all characters up to U+0020 from both ends; Spark's ``trim`` only strips spaces.

    Trimming by a character set is slow and few values need it, so the first and last bytes are
    checked beforehand.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    needs_trim = (text < "!") | (last_byte < F.lit(b"!"))
    return F.when(needs_trim, F.btrim(text, F.lit(_TRIM_CHARS))).otherwise(text)


def trim_to_null(text: Column) -> Column:
    """Trim a string, returning null if the result is empty."""
    return F.nullif(trim(text), F.lit(""))


def replace(text: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of the literal string ``old``."""
    return F.replace(text, F.lit(old), F.lit(new))


def is_in_ignore_case(text: Column, words: str | Iterable[str]) -> Column:
    """Return whether the text equals any of the given words, ignoring case.

    Lowercasing is slow outside ASCII and never shortens a string, so it is skipped for strings
    that are too long to match.
    """
    lowered = [word.lower() for word in ([words] if isinstance(words, str) else words)]
    return (F.length(text) <= max(map(len, lowered), default=0)) & F.lower(text).isin(
        lowered
    )


def sha256_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest, a collision-resistant key for shuffles and state."""
    return F.unhex(F.sha2(text, 256))
