"""Latest-row-per-account snapshot, maintained by upserting batches.

The winner among an account ID's rows is the one with the latest as_of
(NULL as_of is older than any time), then the latest loaded_at, then the
smallest customerID (NULL last), then the smallest balance (NULL last).
Choosing it is a ``min_by`` over one all-ascending sort key, which is
associative, commutative and idempotent: merging batches in any order, in
any grouping, or twice, yields the same table. The aggregate is partial in
every task, so repeats collapse before the exchange on accountID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.versioned import VersionedTable

SNAPSHOT = T.StructType(
    [
        T.StructField("accountID", T.StringType()),
        T.StructField("customerID", T.StringType()),
        T.StructField("balance", T.IntegerType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def preference_key() -> F.Column:
    """Smaller is better; see the module docstring for the order."""
    return F.struct(
        F.col("as_of").isNull(),
        -F.unix_micros("as_of"),
        -F.unix_micros("loaded_at"),
        F.col("customerID").isNull(),
        F.col("customerID"),
        F.col("balance").isNull(),
        F.col("balance"),
    )


def latest_per_account(rows: DataFrame) -> DataFrame:
    """One winning row per non-null accountID."""
    cols = SNAPSHOT.fieldNames()
    best = F.min_by(F.struct(*cols), preference_key()).alias("w")
    return rows.select(*cols).where(F.col("accountID").isNotNull()).groupBy("accountID").agg(best).select("w.*")


def merge_batch(table: VersionedTable, batch: DataFrame, batch_id: str) -> None:
    """Upsert ``batch`` into the snapshot table. Merging a batch again changes
    nothing but for rows that it has gained since."""
    merged = latest_per_account(table.current(SNAPSHOT).unionByName(batch.select(*SNAPSHOT.fieldNames())))
    table.commit(merged, batch_id)
