"""The landed banking feeds, stored as Parquet tables in one folder.

A feed folder holds ``accounts``, ``customers``, ``addresses`` and
``feed_lines`` (each ``<name>.parquet``). Text columns hold the field text
exactly as delivered. The readers here apply the load rules every job shares:
the empty string means "no value", and balance text becomes a 32-bit int
where it is one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_as_null, parse_int_text


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def typed_accounts(raw: DataFrame) -> DataFrame:
    """Account rows in the account record shape, plus the arrival columns.

    Columns: customerID, accountID, balance (int), as_of, loaded_at.
    """
    return raw.select(
        blank_as_null("customerID").alias("customerID"),
        blank_as_null("accountID").alias("accountID"),
        parse_int_text("balance").alias("balance"),
        "as_of",
        "loaded_at",
    )


def typed_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        blank_as_null("customerID").alias("customerID"),
        blank_as_null("forename").alias("forename"),
        blank_as_null("surname").alias("surname"),
        "loaded_at",
    )


def typed_addresses(raw: DataFrame) -> DataFrame:
    return raw.select(
        blank_as_null("addressID").alias("addressID"),
        blank_as_null("customerID").alias("customerID"),
        blank_as_null("address").alias("address"),
        "loaded_at",
    )


@dataclass(frozen=True)
class FeedFolder:
    """Typed access to the feed tables under ``folder``.

    Reads are lazy; Catalyst prunes unused columns and pushes filters into
    the Parquet scans.
    """

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def accounts(self) -> DataFrame:
        return typed_accounts(self.raw("accounts"))

    def customers(self) -> DataFrame:
        return typed_customers(self.raw("customers"))

    def addresses(self) -> DataFrame:
        return typed_addresses(self.raw("addresses"))

    def feed_lines(self) -> DataFrame:
        return self.raw("feed_lines")

    def account_records(self) -> DataFrame:
        """Accounts in exactly the account record schema."""
        return self.accounts().select("customerID", "accountID", "balance")

    def account_records_with_arrival(self) -> DataFrame:
        """Account records plus loaded_at, for batching by arrival."""
        return self.accounts().select("customerID", "accountID", "balance", "loaded_at")

    def customer_records(self) -> DataFrame:
        return self.customers().select("customerID", "forename", "surname")

    def address_records(self) -> DataFrame:
        return self.addresses().select("addressID", "customerID", "address")


def utc_day_number(ts) -> F.Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar day (session-zone free)."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
