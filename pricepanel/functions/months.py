"""Helpers for the month index, ``year * 12 + month - 1``, which makes month arithmetic integral.

Plans store it in a ``period`` column and convert it to year and month only in their output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    make_date,
    month,
    pmod,
    when,
)


def to_month_index(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to a month index."""
    return (F.year(timestamp) * 12 + month(timestamp) - 1).cast("long")


def make_month_index(year_col: str = "year", month_col: str = "month") -> Column:
    """Build a month index from year and month columns; null unless the month is 1 to 12."""
    return when(
        col(month_col).between(1, 12),
        col(year_col).cast("long") * 12 + col(month_col) - 1,
    )


def year_of(period: Column) -> Column:
    """Extract the calendar year from a month index."""
    return floor(period / 12).cast("int")


def month_of(period: Column) -> Column:
    """Extract the month of the year (1 to 12) from a month index."""
    return (pmod(period, lit(12)) + 1).cast("int")


def year_and_month(period_col: str = "period") -> list[Column]:
    """Split a month index column into the output columns ``year`` and ``month``."""
    return [
        year_of(col(period_col)).alias("year"),
        month_of(col(period_col)).alias("month"),
    ]


def month_start_date(period: Column) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(year_of(period), month_of(period), lit(1))


def month_range_bitmask(first: Column, last: Column, year: Column) -> Column:
    """Encode months ``first`` through ``last`` as a bitmask; bit 0 is January of ``year``."""

    def month_bit(period: Column) -> Column:
        return call_function("shiftleft", lit(1), (period - year * 12).cast("int"))

    return month_bit(last + 1) - month_bit(first)


def month_bitmask(period: Column) -> Column:
    """Encode a single month as a bitmask; bit 0 is January of the same year."""
    return month_range_bitmask(period, period, year_of(period))
