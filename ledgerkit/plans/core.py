"""The customer summary, customer documents and their building blocks, run
over a feed folder (see ``ledgerkit.sources.feeds``).

Every function takes ``(spark, folder)`` and returns a lazy DataFrame over
the whole tables. The ``*_SQL`` constants state the same results in DuckDB
SQL over the raw feed tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_int_text
from ..operators import addresses as addr_ops
from ..operators import customers as cust_ops
from ..operators import measures as m
from ..sources.feeds import FeedFolder
from .reference_sql import part_sql, with_feeds, half_up_sql, int_text_sql


def customer_account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer name with accounts: list, count, total, average."""
    feeds = FeedFolder(spark, folder)
    return cust_ops.summarize(feeds.account_records(), feeds.customer_records())


CUSTOMER_ACCOUNT_SUMMARY_SQL = with_feeds("SELECT * FROM summary")


def customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per address row and summary row of the same customer."""
    feeds = FeedFolder(spark, folder)
    summary = cust_ops.summarize(feeds.account_records(), feeds.customer_records())
    return cust_ops.documents(summary, feeds.address_records())


def customer_documents_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Customer documents with address parts trimmed of U+0020 spaces."""
    feeds = FeedFolder(spark, folder)
    summary = cust_ops.summarize(feeds.account_records(), feeds.customer_records())
    return cust_ops.documents(summary, feeds.address_records(), trim=True)


def _documents_sql(trim: bool) -> str:
    parts = ", ".join(
        f"{part_sql('a.address', i, trim)} AS {name}"
        for i, name in enumerate(("streetNumber", "streetName", "city", "country"))
    )
    return with_feeds(
        f"""
SELECT s.customerID, s.forename, s.surname, s.accounts, {parts}
FROM addr a JOIN summary s ON a.customerID = s.customerID"""
    )


CUSTOMER_DOCUMENTS_SQL = _documents_sql(trim=False)
CUSTOMER_DOCUMENTS_TRIMMED_SQL = _documents_sql(trim=True)


def account_count(spark: SparkSession, folder: str) -> DataFrame:
    return m.account_count(FeedFolder(spark, folder).account_records())


ACCOUNT_COUNT_SQL = with_feeds("SELECT customerID, count(accountID) AS numberAccounts FROM acc GROUP BY customerID")


def total_balance(spark: SparkSession, folder: str) -> DataFrame:
    return m.total_balance(FeedFolder(spark, folder).account_records())


TOTAL_BALANCE_SQL = with_feeds(
    "SELECT customerID, CAST(sum(balance) AS BIGINT) AS totalBalance FROM acc GROUP BY customerID"
)


def account_list(spark: SparkSession, folder: str) -> DataFrame:
    return m.account_list(FeedFolder(spark, folder).account_records())


ACCOUNT_LIST_SQL = with_feeds(
    """
SELECT customerID, coalesce(list_sort(list(accountID) FILTER (WHERE accountID IS NOT NULL)), []) AS accounts
FROM acc GROUP BY customerID"""
)


def average_balance(spark: SparkSession, folder: str) -> DataFrame:
    return m.average_balance(FeedFolder(spark, folder).account_records())


AVERAGE_BALANCE_SQL = with_feeds(
    f"SELECT customerID, {half_up_sql('totalBalance', 'numberAccounts')} AS averageBalance FROM measures"
)


def account_measures(spark: SparkSession, folder: str) -> DataFrame:
    return m.account_measures(FeedFolder(spark, folder).account_records())


ACCOUNT_MEASURES_SQL = with_feeds(
    f"""
SELECT customerID, accounts, numberAccounts, totalBalance,
       {half_up_sql('totalBalance', 'numberAccounts')} AS averageBalance
FROM measures"""
)


def join_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Account count and total per customer key, lined up in one row."""
    accounts = FeedFolder(spark, folder).account_records().where(F.col("customerID").isNotNull())
    return m.join_measures(m.account_count(accounts), m.total_balance(accounts))


JOIN_AGGREGATES_SQL = with_feeds("SELECT customerID, numberAccounts, totalBalance FROM measures")


def divide_or_null(spark: SparkSession, folder: str) -> DataFrame:
    return m.balance_ratio(FeedFolder(spark, folder).account_records())


DIVIDE_OR_NULL_SQL = with_feeds(
    "SELECT customerID, CAST(totalBalance AS DOUBLE) / nullif(numberAccounts, 0) AS ratio FROM measures"
)


def round_half_up(spark: SparkSession, folder: str) -> DataFrame:
    return m.rounded_ratio(FeedFolder(spark, folder).account_records())


ROUND_HALF_UP_SQL = with_feeds(
    f"SELECT customerID, {half_up_sql('totalBalance', 'numberAccounts')} AS rounded FROM measures"
)


def cast_double(spark: SparkSession, folder: str) -> DataFrame:
    return m.total_as_double(FeedFolder(spark, folder).account_records())


CAST_DOUBLE_SQL = with_feeds("SELECT customerID, CAST(totalBalance AS DOUBLE) AS total_double FROM measures")


def join_account_customer(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return cust_ops.accounts_with_owners(feeds.account_records(), feeds.customer_records())


JOIN_ACCOUNT_CUSTOMER_SQL = with_feeds(
    """
SELECT a.customerID, a.accountID, a.balance, c.forename, c.surname
FROM acc a JOIN cust c ON a.customerID = c.customerID"""
)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return cust_ops.names_with_account_lists(feeds.account_records(), feeds.customer_records())


DISTINCT_ROWS_SQL = with_feeds("SELECT customerID, forename, surname, accounts FROM summary")


def parse_address(spark: SparkSession, folder: str) -> DataFrame:
    return addr_ops.parse_addresses(FeedFolder(spark, folder).address_records())


def parse_address_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    return addr_ops.parse_addresses(FeedFolder(spark, folder).address_records(), trim=True)


def _parsed_sql(trim: bool, keep: str = "customerID") -> str:
    parts = ", ".join(
        f"{part_sql('address', i, trim)} AS {name}"
        for i, name in enumerate(("streetNumber", "streetName", "city", "country"))
    )
    return with_feeds(f"SELECT {keep}, {parts} FROM addr")


PARSE_ADDRESS_SQL = _parsed_sql(trim=False)
PARSE_ADDRESS_TRIMMED_SQL = _parsed_sql(trim=True)


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    return addr_ops.with_address_parts(FeedFolder(spark, folder).address_records())


DERIVE_COLUMNS_SQL = _parsed_sql(trim=False, keep="addressID, customerID, address")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return FeedFolder(spark, folder).address_records().select("address", "customerID")


PROJECT_COLUMNS_SQL = with_feeds("SELECT address, customerID FROM addr")


def string_split(spark: SparkSession, folder: str) -> DataFrame:
    return addr_ops.address_split_report(FeedFolder(spark, folder).address_records())


STRING_SPLIT_SQL = with_feeds(
    """
SELECT addressID, CAST(len(string_split(address, ',')) AS INTEGER) AS n_parts,
       array_to_string(string_split(address, ','), ';') AS parts_joined
FROM addr"""
)


def array_element(spark: SparkSession, folder: str) -> DataFrame:
    return addr_ops.address_part_lookup(FeedFolder(spark, folder).address_records(), (0, 3))


ARRAY_ELEMENT_SQL = with_feeds(
    f"SELECT addressID, {part_sql('address', 0)} AS part0, {part_sql('address', 3)} AS part3 FROM addr"
)


def balance_text_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered balance text next to its parsed 32-bit value."""
    raw = FeedFolder(spark, folder).raw("accounts")
    return raw.select("accountID", "balance", parse_int_text("balance").alias("balance_int"))


BALANCE_TEXT_TO_INT_SQL = f"SELECT accountID, balance, {int_text_sql('balance')} AS balance_int FROM accounts"
