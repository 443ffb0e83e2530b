"""Customer summary and customer documents.

The summary has one row per distinct customer name row whose customerID owns
account rows, with that customer's account measures. It is computed as

    distinct names (one shuffle, keyed by customerID)
        JOIN account measures (one grouped aggregate, keyed by customerID)

Both sides come out hash-partitioned on customerID, so the join adds no
further exchange. All joins are inner equi-joins on customerID compared as
exact text; NULL keys match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import DOCUMENT, SUMMARY
from .addresses import parse_addresses
from ..sources.workspace import shared_folder
from .measures import account_list, account_measures

NAME_COLUMNS = ("customerID", "forename", "surname")


def customer_names(customers: DataFrame) -> DataFrame:
    """Distinct ``(customerID, forename, surname)`` rows with a non-null ID.

    Repartitioning on customerID first lets the distinct and the later join
    on customerID share one exchange.
    """
    return (
        customers.select(*NAME_COLUMNS)
        .where(F.col("customerID").isNotNull())
        .repartition("customerID")
        .distinct()
    )


def summarize(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer account summary (``SUMMARY`` columns).

    Two names under one ID give two rows with equal measures; customers
    without account rows and account rows without a customer drop out.
    """
    measures = account_measures(accounts)
    return customer_names(customers).join(measures, "customerID", "inner").select(*SUMMARY.fieldNames())


def summarize_only(ids: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """The summary of the customers in ``ids``.

    Account lists are built for these customers alone. Their IDs are
    checkpointed first, so that Spark joins a plain table of known size and can
    split a customer with very many rows.
    """
    shared_folder(ids.sparkSession)
    chosen = ids.select("customerID").checkpoint()
    return summarize(*[rows.join(chosen, "customerID", "left_semi") for rows in (accounts, customers)])


def accounts_with_owners(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Each account row paired with every customer row of its owner.

    Columns: customerID, accountID, balance, forename, surname. Repeats on
    either side multiply. A hot owner's rows are spread by adaptive skew-join
    splitting, since the customer side holds few rows per key.
    """
    owners = customers.select(*NAME_COLUMNS).where(F.col("customerID").isNotNull())
    return (
        accounts.select("customerID", "accountID", "balance")
        .where(F.col("customerID").isNotNull())
        .join(owners, "customerID", "inner")
        .select("customerID", "accountID", "balance", "forename", "surname")
    )


def names_with_account_lists(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct ``(customerID, forename, surname, accounts)`` rows.

    The account list depends only on customerID, so de-duplicating the names
    before the join gives the same rows as de-duplicating after it, without
    hashing account lists.
    """
    lists = account_list(accounts.where(F.col("customerID").isNotNull()))
    return customer_names(customers).join(lists, "customerID", "inner").select(*NAME_COLUMNS, "accounts")


def documents(summary: DataFrame, addresses: DataFrame, trim: bool = False) -> DataFrame:
    """One customer document per pair of address row and summary row.

    Repeats on either side multiply; customers without an address and
    addresses without a summary row give nothing.
    """
    parsed = parse_addresses(addresses.where(F.col("customerID").isNotNull()), trim=trim)
    names = summary.select("customerID", "forename", "surname", "accounts")
    return parsed.join(names, "customerID", "inner").select(*DOCUMENT.fieldNames())
