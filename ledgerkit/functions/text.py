"""Column expressions for delivered text fields.

Everything here is a plain ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole-text integer: optional sign, then one or more ASCII digits (after
# other scripts' digits have been folded to ASCII).
INT_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"


@functools.cache
def decimal_digit_fold() -> tuple[str, str]:
    """Return ``(digits, ascii)`` for ``translate``: every non-ASCII Unicode
    decimal digit (category Nd) and the ASCII digit of the same value.

    The table is derived from the Unicode database rather than written out, so
    it covers every script Python's ``unicodedata`` knows.
    """
    src: list[str] = []
    dst: list[str] = []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_as_null(col: Column | str) -> Column:
    """Delivered feeds use the empty string for 'no value'; map it to NULL."""
    c = as_column(col)
    return F.when(c != F.lit(""), c)


def parse_int_text(col: Column | str) -> Column:
    """Parse delivered integer text into a 32-bit int, NULL where it is not one.

    Accepted: the whole text is an optional ``+``/``-`` followed by one or more
    decimal digits of any script, with a value in the int range. Anything else
    (spaces, decimal points, thousands separators, exponents, hex, overflow,
    empty, NULL) gives NULL, and the row is kept.
    """
    src, dst = decimal_digit_fold()
    text = as_column(col)
    folded = F.translate(text, src, dst)
    # Most balances are plain ASCII; only the rest pay for the digit fold.
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast("int")).when(
        folded.rlike(INT_TEXT_PATTERN), folded.try_cast("int")
    )


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(as_column(col), F.lit(" "))
