"""Arithmetic on per-customer measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_column

# Wide enough for any bigint, so the quotient below is exact to 18+ places
# before the final rounding.
_EXACT = "decimal(20,0)"


def divide_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL for a zero or NULL divisor."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def round_half_up(value: Column | str, places: int = 2) -> Column:
    """Round a numeric column to ``places`` decimals, halves away from zero."""
    return F.round(as_column(value), places)


def average_half_up(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Exact ``total / count`` rounded half away from zero, as a double.

    The division is done in decimal rather than double, so 41/40 gives 1.03
    and -1/8 gives -0.13. NULL when either input is NULL or the count is 0.
    """
    quotient = F.try_divide(as_column(total).cast(_EXACT), as_column(count).cast(_EXACT))
    return F.round(quotient, places).cast("double")


def as_double(value: Column | str) -> Column:
    return as_column(value).cast("double")
