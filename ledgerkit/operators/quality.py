"""Data-quality reports on the delivered feeds.

They explain what the summary and documents silently drop (rows without a
match, late rows) and where the feeds disagree with themselves (repeated
rows, conflicting names, account IDs under several owners). Each is a
grouped aggregate or an anti/semi join keyed on the column it reports on;
none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.address import part_count
from ..functions.text import blank_as_null
from ..sources.feeds import utc_day_number
from ..sources.workspace import shared_folder
from .customers import customer_names, summarize_only

DAY_MICROS = 86_400_000_000


def _ids(df: DataFrame) -> DataFrame:
    """Distinct non-null customerIDs, the key side of a semi or anti join.

    De-duplicating first is a no-op for the join's result, but it lets each
    task pre-aggregate the keys, so an owner holding a large share of the
    rows reaches the join as one row instead of a hot partition on the side
    that adaptive skew handling cannot split.
    """
    return df.select("customerID").where(F.col("customerID").isNotNull()).distinct()


def customers_without_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customer name rows whose customerID has no account row."""
    return customer_names(customers).join(_ids(accounts), "customerID", "left_anti")


def accounts_without_customer(raw_accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Account rows, as delivered, whose owner is NULL/empty or not a customer.

    A NULL key never matches, so the anti join keeps those rows as well. The
    customer IDs are not de-duplicated: an aggregate below the join would keep
    Spark from splitting the partition of an owner with very many rows.
    """
    keyed = raw_accounts.withColumn("_owner", blank_as_null("customerID"))
    known = customers.select(F.col("customerID").alias("_owner")).where(F.col("_owner").isNotNull())
    return keyed.join(known, "_owner", "left_anti").select("customerID", "accountID", "balance", "loaded_at")


def summary_without_address(accounts: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Summary rows of customers that have no address row at all."""
    lacking = _ids(customers).join(_ids(addresses), "customerID", "left_anti")
    return summarize_only(lacking, accounts, customers)


def conflicting_names(customers: DataFrame) -> DataFrame:
    """Customer IDs delivered with two or more different (forename, surname).

    NULL names compare equal to each other, so the pair is counted as a
    struct, whose distinctness treats NULL fields as equal.
    """
    return (
        customers.where(F.col("customerID").isNotNull())
        .groupBy("customerID")
        .agg(
            F.count_distinct(F.struct("forename", "surname")).alias("name_variants"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("name_variants") >= 2)
    )


def repeated_rows(raw_accounts: DataFrame) -> DataFrame:
    """Delivered account rows that occur more than once, with their copies."""
    cols = ["customerID", "accountID", "balance", "as_of", "loaded_at"]
    return (
        raw_accounts.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def joint_account_ids(accounts: DataFrame) -> DataFrame:
    """Account IDs whose rows name two or more different owners.

    One exchange on accountID serves both the de-duplication of
    (accountID, owner) pairs and the grouping. Owners are listed once each in
    code-point order (Spark compares strings by their UTF-8 bytes).
    """
    pairs = (
        accounts.select("accountID", "customerID")
        .where(F.col("accountID").isNotNull() & F.col("customerID").isNotNull())
        .repartition("accountID")
        .distinct()
    )
    return (
        pairs.groupBy("accountID")
        .agg(F.count(F.lit(1)).alias("owners"), F.array_sort(F.collect_list("customerID")).alias("owner_ids"))
        .where(F.col("owners") >= 2)
    )


def document_fanout(accounts: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per customer: summary rows, address rows and their product, the
    number of documents the customer gets."""
    summary_rows = (
        customer_names(customers)
        .join(_ids(accounts), "customerID", "left_semi")
        .groupBy("customerID")
        .agg(F.count(F.lit(1)).alias("summary_rows"))
    )
    address_rows = (
        addresses.where(F.col("customerID").isNotNull())
        .groupBy("customerID")
        .agg(F.count(F.lit(1)).alias("address_rows"))
    )
    return summary_rows.join(address_rows, "customerID", "inner").select(
        "customerID",
        "summary_rows",
        "address_rows",
        (F.col("summary_rows") * F.col("address_rows")).alias("documents"),
    )


def address_part_counts(addresses: DataFrame) -> DataFrame:
    """How many address rows have each number of comma-separated parts."""
    return (
        addresses.select(part_count("address").alias("n_parts"))
        .groupBy("n_parts")
        .agg(F.count(F.lit(1)).alias("addresses"))
    )


def days_late(as_of, loaded_at) -> F.Column:
    """Whole days from the end of as_of's UTC day to loaded_at, rounded down."""
    day_end = (utc_day_number(as_of).cast("bigint") + 1) * DAY_MICROS
    return F.floor((F.unix_micros(loaded_at) - day_end) / F.lit(DAY_MICROS)).cast("int")


def late_account_rows(raw_accounts: DataFrame, grace_days: int = 2) -> DataFrame:
    """Account rows that arrived ``grace_days`` or more after their balance
    day ended (loaded_at at or after day end + grace)."""
    late = days_late(F.col("as_of"), F.col("loaded_at"))
    return (
        raw_accounts.where(F.col("as_of").isNotNull())
        .select("customerID", "accountID", "as_of", "loaded_at", late.alias("days_late"))
        .where(F.col("days_late") >= grace_days)
    )


def balance_history(accounts: DataFrame) -> DataFrame:
    """Per account, its distinct balance snapshots in as_of order with the
    change from the previous snapshot.

    Repeated deliveries of one snapshot (same account, owner, as_of and
    balance) count once. Snapshots of one account are ordered by as_of, then
    owner, then balance (NULLs last), so ties order the same way every run.
    The window is partitioned by accountID, which no owner can make hot: an
    account has only the rows of its own snapshots.
    """
    snapshots = (
        accounts.select("accountID", "customerID", "as_of", "balance")
        .where(F.col("accountID").isNotNull() & F.col("as_of").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("accountID").orderBy(
        "as_of", F.col("customerID").asc_nulls_last(), F.col("balance").asc_nulls_last()
    )
    previous = F.lag("balance").over(order)
    return snapshots.select(
        "accountID",
        "customerID",
        "as_of",
        "balance",
        previous.alias("previous_balance"),
        (F.col("balance").cast("bigint") - previous).alias("change"),
        F.row_number().over(order).cast("int").alias("snapshot_no"),
    )


def folded_id(column: str) -> F.Column:
    """An ID without outer spaces and with A-Z in lower case; NULL if nothing is left."""
    return F.nullif(F.translate(F.trim(column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def repaired_owners(raw_accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Account rows whose owner is unknown but alike to exactly one customer, with that customer's ID.

    IDs are alike if they differ in outer spaces and the case of A-Z alone. The
    lookup takes each unknown ID once. Its result is checkpointed, so that Spark
    joins a plain table to the account rows and can split an ID with very many.
    """
    shared_folder(customers.sparkSession)
    known = _ids(customers)
    alike = known.groupBy(folded_id("customerID").alias("folded")).agg(F.min("customerID").alias("repaired_customerID"), F.count("*").alias("n"))
    wrong = raw_accounts.select(blank_as_null("customerID").alias("customerID"))
    wrong = _ids(wrong).join(known, "customerID", "left_anti").withColumn("folded", folded_id("customerID"))
    lookup = wrong.join(alike.where("n = 1"), "folded").select("customerID", "repaired_customerID").checkpoint()
    return raw_accounts.join(lookup, "customerID").select("customerID", "accountID", "balance", "loaded_at", "repaired_customerID")
