"""Positional address parsing.

A delivered address is one free-text field, normally ``number, street, city,
country``. It is split at every comma and nothing is trimmed by default, so a
part that follows ``", "`` keeps its leading space. Parts are positional: a
missing part is NULL, an empty part is ``""`` and parts after the fourth are
dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_column, blank_as_null, trim_spaces

ADDRESS_PARTS = ("streetNumber", "streetName", "city", "country")


def split_address(col: Column | str) -> Column:
    """All comma-separated parts, empty ones included; NULL for NULL or ''."""
    return F.split(blank_as_null(col), ",", -1)


def address_part(parts: Column, index: int) -> Column:
    """Zero-based lookup that yields NULL past the end instead of failing."""
    return F.get(parts, index)


def part_count(col: Column | str) -> Column:
    """One more than the number of commas; NULL for a NULL or empty address."""
    return F.when(blank_as_null(col).isNotNull(), F.size(split_address(col)).cast("int"))


def address_columns(col: Column | str = "address", trim: bool = False) -> dict[str, Column]:
    """The four named parts of an address column, optionally space-trimmed."""
    parts = split_address(as_column(col))
    out = {}
    for i, name in enumerate(ADDRESS_PARTS):
        part = address_part(parts, i)
        out[name] = trim_spaces(part) if trim else part
    return out
