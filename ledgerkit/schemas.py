"""Record schemas and the schema check used at every stage boundary.

Column names and their order are part of the contract of each record, so
every operator returns its columns in exactly this order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

# Inputs: one row per delivered record.
ACCOUNT = T.StructType(
    [T.StructField("customerID", S), T.StructField("accountID", S), T.StructField("balance", T.IntegerType())]
)
CUSTOMER = T.StructType([T.StructField("customerID", S), T.StructField("forename", S), T.StructField("surname", S)])
ADDRESS = T.StructType([T.StructField("addressID", S), T.StructField("customerID", S), T.StructField("address", S)])

# Intermediate: an address split into its four positional parts.
PARSED_ADDRESS = T.StructType(
    [
        T.StructField("customerID", S),
        T.StructField("streetNumber", S),
        T.StructField("streetName", S),
        T.StructField("city", S),
        T.StructField("country", S),
    ]
)

# Outputs.
SUMMARY = T.StructType(
    [
        T.StructField("customerID", S),
        T.StructField("forename", S),
        T.StructField("surname", S),
        T.StructField("accounts", T.ArrayType(S)),
        T.StructField("totalBalance", T.LongType()),
        T.StructField("numberAccounts", T.LongType()),
        T.StructField("averageBalance", T.DoubleType()),
    ]
)
DOCUMENT = T.StructType(
    [
        T.StructField("customerID", S),
        T.StructField("forename", S),
        T.StructField("surname", S),
        T.StructField("accounts", T.ArrayType(S)),
        T.StructField("streetNumber", S),
        T.StructField("streetName", S),
        T.StructField("city", S),
        T.StructField("country", S),
    ]
)


def text_schema(schema: T.StructType) -> T.StructType:
    """The same column names with every type as string, for reading raw text."""
    return T.StructType([T.StructField(f.name, S) for f in schema.fields])


class SchemaMismatch(ValueError):
    """A table does not fit the record type it is supposed to hold."""


# Lossless numeric widenings; everything else must match exactly.
_NUMERIC_RANK = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 3,
    T.LongType: 4,
}
_FLOATING_RANK = {T.FloatType: 1, T.DoubleType: 2}


def can_widen(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` converts to ``dst`` without loss."""
    if src == dst or isinstance(src, T.NullType):
        return True
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return can_widen(src.elementType, dst.elementType)
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        if len(src.fields) != len(dst.fields):
            return False
        return all(
            a.name.lower() == b.name.lower() and can_widen(a.dataType, b.dataType)
            for a, b in zip(src.fields, dst.fields)
        )
    s_int, d_int = _NUMERIC_RANK.get(type(src)), _NUMERIC_RANK.get(type(dst))
    if s_int and d_int:
        return s_int <= d_int
    s_fp, d_fp = _FLOATING_RANK.get(type(src)), _FLOATING_RANK.get(type(dst))
    if s_fp and d_fp:
        return s_fp <= d_fp
    # Integers up to int are exact in a double; a bigint is not.
    if s_int and d_fp == 2:
        return s_int <= 3
    if isinstance(dst, T.DecimalType) and s_int:
        digits = {1: 3, 2: 5, 3: 10, 4: 20}[s_int]
        return dst.precision - dst.scale >= digits
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` in exactly ``schema``: names matched without regard to
    case, columns in schema order, extra columns dropped, lossless widenings
    applied.

    Raises ``SchemaMismatch`` when a column is missing, a name is ambiguous, or
    a column would need a narrowing cast. Only the schema is inspected; no job
    runs.
    """
    by_name: dict[str, list[T.StructField]] = {}
    for field in df.schema.fields:
        by_name.setdefault(field.name.lower(), []).append(field)
    problems = []
    cols = []
    for want in schema.fields:
        found = by_name.get(want.name.lower(), [])
        if not found:
            problems.append(f"missing column {want.name!r} ({want.dataType.simpleString()})")
            continue
        if len(found) > 1:
            problems.append(f"ambiguous column {want.name!r}: {[f.name for f in found]}")
            continue
        have = found[0]
        if not can_widen(have.dataType, want.dataType):
            problems.append(
                f"column {want.name!r} is {have.dataType.simpleString()}, "
                f"which does not widen to {want.dataType.simpleString()}"
            )
            continue
        c = F.col(f"`{have.name}`")
        if have.dataType != want.dataType:
            c = c.cast(want.dataType)
        cols.append(c.alias(want.name))
    if problems:
        raise SchemaMismatch("table does not fit the record schema: " + "; ".join(problems))
    return df.select(*cols)


def same_shape(actual: T.StructType, expected: T.StructType) -> bool:
    """Names, order and types equal; nullability ignored."""
    def shape(schema: T.StructType) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    return shape(actual) == shape(expected)
