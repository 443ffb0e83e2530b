"""Balances at month ends from balances known at odd times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTHS = 12


def month_end_balances(accounts: DataFrame, year: int) -> DataFrame:
    """Each customer's number of accounts and total balance at every month end of ``year``.

    Of each account only the last balance of a month counts, and of that only
    the change since the one before. A customer's balance at a month end is then
    the sum of all changes up to it. Balances from before the year enter with
    its first month. Rows are dealt by account first, so that a customer with
    very many accounts is spread over many tasks; what comes together by customer
    are sums, one of each task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("as_of") / 86_400_000_000).cast("int"))
    month = F.greatest((F.year(day) - year) * MONTHS + F.month(day), F.lit(1))
    newest = F.struct("as_of", "loaded_at", (-F.col("balance").cast("long")).alias("minus"))
    by_account = Window.partitionBy("customerID", "accountID").orderBy("month")
    balance = -F.col("newest.minus")
    changes = (
        accounts.where("customerID IS NOT NULL AND accountID IS NOT NULL AND balance IS NOT NULL AND as_of IS NOT NULL")
        .select("customerID", "accountID", month.alias("month"), newest.alias("newest"))
        .where(F.col("month") <= MONTHS)
        .repartition("customerID", "accountID")
        .groupBy("customerID", "accountID", "month")
        .agg(F.max("newest").alias("newest"))
        .select(
            "customerID",
            "month",
            F.lag("month").over(by_account).isNull().cast("long").alias("opened"),
            (balance - F.coalesce(F.lag(balance).over(by_account), F.lit(0))).alias("change"),
        )
    )
    until = lambda column, n: F.sum(F.when(F.col("month") <= n, F.col(column)).otherwise(0))
    ends = [
        F.struct(F.make_date(F.lit(year), F.lit(n), F.lit(1)).alias("month"), until("opened", n).alias("accounts"), until("change", n).alias("total_balance"))
        for n in range(1, MONTHS + 1)
    ]
    return changes.groupBy("customerID").agg(F.array(*ends).alias("ends")).select("customerID", F.inline("ends")).where("accounts > 0")
