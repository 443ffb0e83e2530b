"""Reusable column expressions (Spark built-ins only)."""

from .address import ADDRESS_PARTS, address_columns, address_part, part_count, split_address
from .arith import as_double, average_half_up, divide_or_null, round_half_up
from .text import blank_as_null, decimal_digit_fold, parse_int_text, trim_spaces

__all__ = [
    "ADDRESS_PARTS",
    "address_columns",
    "address_part",
    "as_double",
    "average_half_up",
    "blank_as_null",
    "decimal_digit_fold",
    "divide_or_null",
    "parse_int_text",
    "part_count",
    "round_half_up",
    "split_address",
    "trim_spaces",
]
