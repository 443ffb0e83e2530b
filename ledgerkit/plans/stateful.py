"""Stored, stateful and iterative jobs over a feed folder: customer groups
through joint accounts, feed validation into two tables, the latest-row
snapshot per account, the incrementally refreshed summary and the history of
customer names.

Stored tables go under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph, incremental, name_history, snapshot, validation
from ..operators.customers import customer_names
from ..sources.feeds import FeedFolder, utc_day_number
from ..sources.versioned import VersionedTable
from ..sources.workspace import scratch_path
from .reference_sql import int_text_sql, with_feeds


def joint_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped through shared account IDs, with group size."""
    return graph.customer_groups(FeedFolder(spark, folder).account_records())


def account_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every account row with status and reason; the valid and quarantined
    rows are stored as two tables and the result is their union."""
    path = scratch_path(spark, "validated-accounts")
    validation.write_validated(FeedFolder(spark, folder).raw("accounts"), path)
    return validation.read_validated(spark, path, validation.VALID).unionByName(
        validation.read_validated(spark, path, validation.QUARANTINED)
    )


ACCOUNT_FEED_VALIDATION_SQL = f"""
SELECT customerID, accountID, balance, loaded_at,
       CASE WHEN r IS NULL THEN 'valid' ELSE 'quarantined' END AS status, r AS reason
FROM (SELECT *, CASE WHEN nullif(customerID, '') IS NULL THEN 'missing_customer_id'
                     WHEN nullif(accountID, '') IS NULL THEN 'missing_account_id'
                     WHEN nullif(balance, '') IS NOT NULL AND ({int_text_sql('balance')}) IS NULL THEN 'bad_balance'
                END AS r
      FROM accounts)"""


def delivery_quarter(loaded_at: F.Column) -> F.Column:
    """``YYYY-Qn`` of a UTC arrival time (session-zone free)."""
    day = F.date_from_unix_date(utc_day_number(loaded_at))
    return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))


def quarter_batches(accounts: DataFrame) -> list[str]:
    """Delivery quarters present in ``accounts``, ascending (a handful of
    small values reach the driver, never rows)."""
    quarters = accounts.select(delivery_quarter(F.col("loaded_at")).alias("q")).distinct().orderBy("q")
    return [r["q"] for r in quarters.collect()]


def in_quarter(quarter: str) -> F.Column:
    """Whether loaded_at lies in ``YYYY-Qn``, as a range that reaches the Parquet scan."""
    year, number = int(quarter[:4]), int(quarter[-1])
    first = [datetime(year + (3 * n) // 12, 3 * n % 12 + 1, 1, tzinfo=timezone.utc) for n in (number - 1, number)]
    start, end = (F.timestamp_seconds(F.lit(int(moment.timestamp()))) for moment in first)
    return (F.col("loaded_at") >= start) & (F.col("loaded_at") < end)


def account_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the account feed into a stored snapshot, one delivery quarter
    per batch, and return the final snapshot (one row per account ID)."""
    accounts = FeedFolder(spark, folder).accounts()
    table = VersionedTable(spark, scratch_path(spark, "account-snapshot"))
    for q in quarter_batches(accounts):
        snapshot.merge_batch(table, accounts.where(in_quarter(q)), f"quarter-{q}")
    return table.current(snapshot.SNAPSHOT)


ACCOUNT_SNAPSHOT_MERGE_SQL = f"""
SELECT accountID, customerID, balance, as_of, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY accountID
      ORDER BY as_of DESC NULLS LAST, loaded_at DESC, customerID ASC NULLS LAST, balance ASC NULLS LAST) AS rn
  FROM (SELECT nullif(accountID, '') AS accountID, nullif(customerID, '') AS customerID,
               {int_text_sql('balance')} AS balance, as_of, loaded_at FROM accounts)
  WHERE accountID IS NOT NULL)
WHERE rn = 1"""


DAYS_AT_ONCE = 31  # of a backlog


def summary_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the account feed's delivery days in order to a stored summary and return it."""
    feeds = FeedFolder(spark, folder)
    summary = incremental.stored_summary(spark, scratch_path(spark, "stored-summary"))
    names = customer_names(feeds.customer_records())
    incremental.refresh(summary, feeds.account_records_with_arrival(), names, DAYS_AT_ONCE)
    return incremental.current_summary(summary)


def customer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Extend a stored name history by one quarter's customer rows after the other."""
    customers = FeedFolder(spark, folder).customers()
    history = name_history.stored_history(spark, scratch_path(spark, "name-history"))
    for number, quarter in enumerate(quarter_batches(customers)):
        name_history.apply_delivery(history, customers.where(in_quarter(quarter)), number)
    return name_history.read_history(history)


CUSTOMER_NAME_HISTORY_SQL = with_feeds(
    """
SELECT customerID, forename, surname, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY customerID ORDER BY loaded_at) AS valid_to
FROM (
  SELECT *, lag({'f': forename, 's': surname}) OVER (PARTITION BY customerID ORDER BY loaded_at) AS earlier,
         row_number() OVER (PARTITION BY customerID ORDER BY loaded_at) AS place
  FROM (SELECT * FROM cust WHERE customerID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customerID, loaded_at
                                   ORDER BY encode(forename) NULLS LAST, encode(surname) NULLS LAST) = 1))
WHERE place = 1 OR forename IS DISTINCT FROM earlier.f OR surname IS DISTINCT FROM earlier.s"""
)
