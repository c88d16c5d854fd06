"""Column expressions for the panel's month index."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, lit, pmod, sin

from rationlens.domain import FIRST_YEAR, LAST_MONTH
from rationlens.functions.columns import ColumnOrName, as_column

# Amplitude of the yearly allocation cycle, as a fraction of the mean.
SEASONAL_SWING = 0.1


def is_valid_month(month: ColumnOrName) -> Column:
    return as_column(month).between(1, LAST_MONTH)


def in_month_range(months: range) -> Column:
    return col("month").between(months.start, months.stop - 1)


def period_index(month: ColumnOrName, origin: int, length: int = 12) -> Column:
    """Return 1 for the first ``length`` months after ``origin``, 2 for the next, and so on in both directions."""
    return ceil((as_column(month).cast("long") - origin) / length).cast("int")


def year_from_month(month: ColumnOrName) -> Column:
    """Derive the calendar year from the month index, ignoring the reported year."""
    return period_index(month, 0) + (FIRST_YEAR - 1)


def month_of_year(month: ColumnOrName) -> Column:
    return pmod(as_column(month) - 1, lit(12)) + 1


def seasonal_factor(month: ColumnOrName) -> Column:
    return 1 + SEASONAL_SWING * sin(2 * math.pi * as_column(month) / 12)


def first_month(year: int) -> int:
    """Return the year's first month index. Month filters are pushed down, unlike filters on the derived year."""
    return (year - FIRST_YEAR) * 12 + 1
