"""Normalize typed records for downstream jobs: trim text and convert missing values to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.functions.numbers import finite_or_null
from tradesift.functions.text import trim_to_null
from tradesift.operators.filters import drop_subtotals, require
from tradesift.schema import NUMBER_FIELDS, TEXT_FIELDS


def normalize_columns(records: DataFrame, *columns: str) -> DataFrame:
    """Select columns of typed records, trimming text and converting blanks, NaN and infinities to null."""

    def normalize_column(name: str) -> Column:
        if name in TEXT_FIELDS:
            return trim_to_null(F.col(name)).alias(name)
        if name in NUMBER_FIELDS:
            return finite_or_null(F.col(name)).alias(name)
        return F.col(name)

    return records.select(
        [normalize_column(name) for name in columns or records.columns]
    )


def get_complete_details(records: DataFrame, *columns: str) -> DataFrame:
    """Return the normalized ``columns``, dropping subtotal rows and rows with a null in any of them."""
    details = drop_subtotals(
        normalize_columns(records, *dict.fromkeys([*columns, "commodity_code"]))
    )
    return require(details, *columns).select(*columns)
