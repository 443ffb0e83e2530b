"""Monthly statements: a customer's name, address, balance entries and the balances around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.feeds import utc_day_number


def _entries(accounts: DataFrame) -> DataFrame:
    """The balance entries with their day, month and change from the account's entry before.

    Of entries equal in customer, account and time the latest delivery counts,
    on ties the smallest balance. Everything here is dealt by customer and
    account, so a customer with very many accounts is spread over many tasks.
    """
    newest = F.max(F.struct("loaded_at", (-F.col("balance").cast("long")).alias("minus")))
    day = F.date_from_unix_date(utc_day_number(F.col("as_of")))
    earlier = F.lag("balance").over(Window.partitionBy("customerID", "accountID").orderBy("as_of"))
    return (
        accounts.where("customerID IS NOT NULL AND accountID IS NOT NULL AND as_of IS NOT NULL AND balance IS NOT NULL")
        .repartition("customerID", "accountID")
        .groupBy("customerID", "accountID", "as_of")
        .agg((-newest["minus"]).cast("int").alias("balance"))
        .select("*", day.alias("day"), (F.col("balance").cast("long") - F.coalesce(earlier, F.lit(0))).alias("change"))
        .withColumn("month", F.trunc("day", "month"))
    )


def _latest(*columns: str) -> Column:
    """The values of the latest delivered row; of several, the smallest, NULL last."""
    order = [part for name in columns for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    return F.min(F.struct((-F.unix_micros("loaded_at")).alias("age"), *order))


def recipients(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each customer that has an address, with the name and address delivered last."""
    names = customers.where("customerID IS NOT NULL").groupBy("customerID").agg(_latest("forename", "surname").alias("name"))
    places = addresses.where("customerID IS NOT NULL AND address IS NOT NULL").groupBy("customerID").agg(_latest("address").alias("place"))
    return names.join(places, "customerID").select("customerID", "name.forename", "name.surname", "place.address")


def customer_statements(accounts: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One statement per customer and month with balance entries.

    An account's balance holds until its next entry, so a closing balance is the
    running total of all changes, and opens the next statement. The totals are
    worked out on one small row per customer and month; the lists of entries
    join them last and are moved once.
    """
    entries = _entries(accounts)
    so_far = F.sum("change").over(Window.partitionBy("customerID").orderBy("month"))
    balances = (
        entries.groupBy("customerID", "month")
        .agg(F.sum("change").alias("change"))
        .select("customerID", "month", so_far.alias("closing_balance"), (so_far - F.col("change")).alias("opening_balance"))
        .join(recipients(customers, addresses), "customerID")
    )
    listed = F.array_sort(F.collect_list(F.struct("as_of", "accountID", "day", "balance")))
    lists = entries.groupBy("customerID", "month").agg(listed.alias("entries"))
    shown = F.transform("entries", lambda entry: F.struct(entry["day"].alias("day"), entry["accountID"].alias("accountID"), entry["balance"].alias("balance")))
    return lists.join(balances, ["customerID", "month"]).select(
        "customerID", "month", "forename", "surname", "address", "opening_balance", shown.alias("entries"), "closing_balance"
    )
