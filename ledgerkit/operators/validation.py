"""Account feed validation: every row kept, each marked valid or quarantined
with the first rule it breaks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_as_null, parse_int_text

VALID, QUARANTINED = "valid", "quarantined"


def quarantine_reason() -> F.Column:
    """First rule that fails, or NULL: missing owner, missing account ID, a
    balance that is present but not a 32-bit integer (empty counts as absent)."""
    balance = blank_as_null("balance")
    return (
        F.when(blank_as_null("customerID").isNull(), F.lit("missing_customer_id"))
        .when(blank_as_null("accountID").isNull(), F.lit("missing_account_id"))
        .when(balance.isNotNull() & parse_int_text(balance).isNull(), F.lit("bad_balance"))
    )


def validate_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Delivered account rows with ``status`` and ``reason``."""
    reason = quarantine_reason()
    return raw_accounts.select(
        "customerID",
        "accountID",
        "balance",
        "loaded_at",
        F.when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias("status"),
        reason.alias("reason"),
    )


def write_validated(raw_accounts: DataFrame, path: str) -> None:
    """Write the valid and the quarantined rows as two tables in one pass:
    ``<path>/status=valid`` and ``<path>/status=quarantined``."""
    validate_accounts(raw_accounts).write.mode("overwrite").partitionBy("status").parquet(path)


def read_validated(spark: SparkSession, path: str, status: str) -> DataFrame:
    """One of the two tables, with its status restored as a column. A status
    no row had (so no folder was written) reads as an empty table."""
    schema = "customerID string, accountID string, balance string, loaded_at timestamp, reason string"
    try:
        table = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/status={status}")
    except AnalysisException:
        table = spark.createDataFrame([], schema)
    return table.select("customerID", "accountID", "balance", "loaded_at", F.lit(status).alias("status"), "reason")
