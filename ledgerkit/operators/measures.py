"""Per-customer account measures.

All measures come from ONE grouped aggregate over the account rows, keyed by
customerID: the account list, the account count, the balance total and the
average. Spark plans it as a partial aggregate in every scan task followed by
one shuffle of the partial results, so a customer that owns a large share of
the rows is pre-aggregated before it reaches the exchange (count, sum) and no
measure needs a second pass or a self-join.

Rules (shared by every job that reports these measures):

* aggregates skip NULL values and keep repeats: a repeated account row counts
  twice, a NULL accountID adds its balance but does not count;
* the total is a bigint sum of the parsed balances, NULL when none parsed;
* the average is total / count, rounded to two places halves away from zero,
  NULL for a zero count or a NULL total;
* the account list holds every non-null accountID with repeats. It is sorted
  so output is repeatable; the order carries no meaning.

The account list of one customer must fit in one row; that bound comes with
the summary's record type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arith import as_double, average_half_up, divide_or_null


def account_list_agg() -> Column:
    return F.array_sort(F.collect_list("accountID")).alias("accounts")


def account_count_agg() -> Column:
    return F.count("accountID").alias("numberAccounts")


def total_balance_agg() -> Column:
    return F.sum("balance").cast("bigint").alias("totalBalance")


def _non_null_key(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("customerID").isNotNull())


def account_count(accounts: DataFrame) -> DataFrame:
    """``(customerID, numberAccounts)``; the NULL key keeps its own row."""
    return accounts.groupBy("customerID").agg(account_count_agg())


def total_balance(accounts: DataFrame) -> DataFrame:
    """``(customerID, totalBalance)``; the NULL key keeps its own row."""
    return accounts.groupBy("customerID").agg(total_balance_agg())


def account_list(accounts: DataFrame) -> DataFrame:
    """``(customerID, accounts)``; the NULL key keeps its own row."""
    return accounts.groupBy("customerID").agg(account_list_agg())


def count_and_total(accounts: DataFrame) -> DataFrame:
    """``(customerID, numberAccounts, totalBalance)`` per non-null key."""
    return _non_null_key(accounts).groupBy("customerID").agg(account_count_agg(), total_balance_agg())


def average_balance(accounts: DataFrame) -> DataFrame:
    """``(customerID, averageBalance)`` per non-null key."""
    return count_and_total(accounts).select(
        "customerID", average_half_up("totalBalance", "numberAccounts").alias("averageBalance")
    )


def balance_ratio(accounts: DataFrame) -> DataFrame:
    """``(customerID, ratio)``: unrounded total / count as a double."""
    return count_and_total(accounts).select(
        "customerID", divide_or_null("totalBalance", "numberAccounts").alias("ratio")
    )


def rounded_ratio(accounts: DataFrame) -> DataFrame:
    """``(customerID, rounded)``: the exact quotient rounded half away from zero."""
    return count_and_total(accounts).select(
        "customerID", average_half_up("totalBalance", "numberAccounts").alias("rounded")
    )


def total_as_double(accounts: DataFrame) -> DataFrame:
    """``(customerID, total_double)``: the integer total as a double."""
    return count_and_total(accounts).select("customerID", as_double("totalBalance").alias("total_double"))


def account_measures(accounts: DataFrame) -> DataFrame:
    """All four measures in one row per non-null customerID.

    Columns: customerID, accounts, numberAccounts, totalBalance,
    averageBalance.
    """
    return (
        _non_null_key(accounts)
        .groupBy("customerID")
        .agg(account_list_agg(), account_count_agg(), total_balance_agg())
        .withColumn("averageBalance", average_half_up("totalBalance", "numberAccounts"))
    )


def join_measures(*tables: DataFrame) -> DataFrame:
    """Line up per-customer measure tables (one row per key each) by customerID."""
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, "customerID", "inner")
    return out
