"""A stored customer summary that account rows are applied to batch by batch.

A batch replaces the summary rows of the customers it touches and no others:
their new measures are the stored ones plus what the batch adds. The table is a
change log with one change for each batch, numbered by it. So the log itself
tells which batches are applied, and a batch that is repeated after a stop
starts from the state before it and replaces itself.

Customers are read whole with every batch. The measures of an owner without a
name are kept unseen; the rows appear with the owner's first batch after the
name has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arith import average_half_up
from ..schemas import SUMMARY
from ..sources.changelog import ChangeLog
from ..sources.feeds import utc_day_number
from .measures import account_count_agg, account_list_agg, total_balance_agg

DAY_SECONDS = 86_400
STORED = T.StructType([*SUMMARY.fields, T.StructField("named", T.BooleanType())])


def stored_summary(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, STORED, "customerID", bucketed=True)


def current_summary(summary: ChangeLog) -> DataFrame:
    """The customer summary over all batches applied so far."""
    return summary.latest().where("named").select(*SUMMARY.fieldNames())


def apply_batch(summary: ChangeLog, accounts: DataFrame, names: DataFrame, batch: int) -> None:
    """Apply one batch of account rows; ``names`` are the distinct customer name rows.

    Batches are numbered in the order in which they are applied.
    """
    added = (
        summary.dealt(accounts.where(F.col("customerID").isNotNull()).select("customerID", "accountID", "balance"))
        .groupBy("customerID")
        .agg(account_list_agg(), account_count_agg(), total_balance_agg())
    )
    # Rows of one customer under several names hold equal measures.
    before = summary.latest(batch).groupBy("customerID").agg(
        F.first("accounts").alias("had"), F.first("numberAccounts").alias("count"), F.first("totalBalance").alias("total")
    )
    merged = added.join(before, "customerID", "left").select(
        "customerID",
        F.array_sort(F.concat(F.coalesce("had", F.array().cast("array<string>")), "accounts")).alias("accounts"),
        (F.coalesce("count", F.lit(0)) + F.col("numberAccounts")).alias("numberAccounts"),
        F.coalesce(F.col("total") + F.col("totalBalance"), "total", "totalBalance").alias("totalBalance"),
    )
    rows = merged.join(names.withColumn("named", F.lit(True)), "customerID", "left")
    summary.append(
        rows.withColumn("averageBalance", average_half_up("totalBalance", "numberAccounts")).withColumn(
            "named", F.coalesce("named", F.lit(False))
        ),
        batch,
    )


def pending_days(summary: ChangeLog, accounts: DataFrame) -> list[int]:
    """UTC days of loaded_at that are not applied yet, ascending; one number per day reaches the driver."""
    last = summary.last()
    if last is not None:
        accounts = accounts.where(F.col("loaded_at") >= F.timestamp_seconds(F.lit((last + 1) * DAY_SECONDS)))
    days = accounts.select(utc_day_number(F.col("loaded_at")).alias("day")).distinct().orderBy("day")
    return [r["day"] for r in days.collect()]


def refresh(summary: ChangeLog, accounts: DataFrame, names: DataFrame, days_at_once: int = 1) -> list[int]:
    """Apply all days that are not applied yet, in order; returns them.

    Refresh once a day's rows are complete. A backlog can go faster with more
    days to a batch: a customer touched on several of them is then written once.
    """
    days = pending_days(summary, accounts)
    if len(days) > days_at_once:
        names = summary.stored_alike(names, "customer-names")
    for i in range(0, len(days), days_at_once):
        group = days[i : i + days_at_once]
        apply_batch(summary, rows_of_days(accounts, group), names, group[-1])
    return days


def rows_of_days(accounts: DataFrame, days: list[int]) -> DataFrame:
    """Account rows loaded from the first to the last of ``days``, as a range that reaches the Parquet scan."""
    start, end = (F.timestamp_seconds(F.lit(day * DAY_SECONDS)) for day in (days[0], days[-1] + 1))
    return accounts.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
