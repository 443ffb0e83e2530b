"""Address parsing: a narrow, row-for-row projection with no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.address import ADDRESS_PARTS, address_columns, address_part, part_count, split_address


def parse_addresses(addresses: DataFrame, trim: bool = False) -> DataFrame:
    """Address rows as parsed addresses, row for row.

    Columns: customerID, streetNumber, streetName, city, country. The address
    is split once and the four parts are read from the one array. With
    ``trim=True`` each part loses leading and trailing U+0020 spaces.
    """
    parts = address_columns("address", trim=trim)
    return addresses.select("customerID", *[parts[name].alias(name) for name in ADDRESS_PARTS])


def with_address_parts(addresses: DataFrame, trim: bool = False) -> DataFrame:
    """The address table with the four parts appended as columns."""
    return addresses.withColumns(address_columns("address", trim=trim))


def address_split_report(addresses: DataFrame) -> DataFrame:
    """``(addressID, n_parts, parts_joined)``: the split laid out for review."""
    parts = split_address("address")
    return addresses.select("addressID", part_count("address").alias("n_parts"), F.array_join(parts, ";").alias("parts_joined"))


def address_part_lookup(addresses: DataFrame, indexes: tuple[int, ...] = (0, 3)) -> DataFrame:
    """``addressID`` and zero-based parts ``part<i>``; NULL past the end."""
    parts = split_address("address")
    return addresses.select("addressID", *[address_part(parts, i).alias(f"part{i}") for i in indexes])


def place_columns(addresses: DataFrame) -> DataFrame:
    """``customerID, city, country`` with parts trimmed, for place reports."""
    parts = address_columns("address", trim=True)
    return addresses.select("customerID", parts["city"].alias("city"), parts["country"].alias("country"))
