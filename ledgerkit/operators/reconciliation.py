"""Accounts for every feed row: used in the stored outputs, or dropped for a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every line of the report, in order.
LINES = (
    *((source, outcome) for source in ("accounts", "customers", "addresses") for outcome in ("no_id", "unmatched", "used")),
    ("summary", "written"),
    ("documents", "written"),
)


def reconcile(accounts: DataFrame, customers: DataFrame, addresses: DataFrame, summary: DataFrame, documents: DataFrame) -> DataFrame:
    """``source, outcome, rows, total_balance``: always the same eleven lines.

    All tables are counted by customer in one pass, in every task first, so that
    no customer's rows come together. A customer's counts then tell what became
    of its rows.
    """
    tables = {"accounts": accounts, "customers": customers, "addresses": addresses, "summary": summary, "documents": documents}
    balances = {"accounts": "balance", "summary": "totalBalance"}
    rows = None
    for name, table in tables.items():
        part = table.select("customerID", F.lit(name).alias("source"), F.expr(f"CAST({balances.get(name, 'NULL')} AS BIGINT)").alias("amount"))
        rows = part if rows is None else rows.unionByName(part)
    of = lambda name, value: F.when(F.col("source") == name, F.col(value))
    by_customer = rows.groupBy("customerID").agg(
        *[F.count(of(name, "source")).alias(name) for name in tables],
        F.sum(of("accounts", "amount")).alias("accounts_total"),
        F.max(of("summary", "amount")).alias("summary_total"),  # the same in all rows of a customer
    )
    no_id = F.col("customerID").isNull()
    outcome = lambda other: F.when(no_id, "no_id").when(F.col(other) == 0, "unmatched").otherwise("used")
    known = {"accounts": outcome("customers"), "customers": outcome("accounts"), "addresses": outcome("summary")}
    totals = {"accounts": "accounts_total", "summary": "summary_total"}
    sums = []
    for source, line in LINES:
        here = known.get(source, F.lit("written")) == line
        total = F.sum(F.when(here, F.col(totals[source]))) if source in totals else F.lit(None)
        sums.append(
            F.struct(
                F.lit(source).alias("source"),
                F.lit(line).alias("outcome"),
                F.coalesce(F.sum(F.when(here, F.col(source))), F.lit(0)).cast("long").alias("rows"),
                total.cast("long").alias("total_balance"),
            )
        )
    return by_customer.agg(F.array(*sums).alias("lines")).select(F.inline("lines"))
