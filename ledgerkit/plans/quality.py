"""Data-quality reports over a feed folder, each a function of (spark, folder),
with DuckDB reference SQL beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as q
from ..operators.address_repair import repaired_addresses
from ..operators.deliveries import address_changes
from ..operators.reconciliation import reconcile
from ..sources.feeds import FeedFolder
from ..sources.workspace import scratch_path
from .jobs import write_documents, write_summary
from .reference_sql import with_feeds


def customers_without_accounts(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return q.customers_without_accounts(feeds.account_records(), feeds.customer_records())


CUSTOMERS_WITHOUT_ACCOUNTS_SQL = with_feeds(
    """
SELECT DISTINCT customerID, forename, surname FROM cust
WHERE customerID IS NOT NULL
  AND customerID NOT IN (SELECT customerID FROM acc WHERE customerID IS NOT NULL)"""
)


def accounts_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return q.accounts_without_customer(feeds.raw("accounts"), feeds.customer_records())


ACCOUNTS_WITHOUT_CUSTOMER_SQL = with_feeds(
    """
SELECT a.customerID, a.accountID, a.balance, a.loaded_at FROM accounts a
WHERE nullif(a.customerID, '') IS NULL
   OR nullif(a.customerID, '') NOT IN (SELECT customerID FROM cust WHERE customerID IS NOT NULL)"""
)


def customers_without_address(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return q.summary_without_address(feeds.account_records(), feeds.customer_records(), feeds.address_records())


CUSTOMERS_WITHOUT_ADDRESS_SQL = with_feeds(
    """
SELECT * FROM summary
WHERE customerID NOT IN (SELECT customerID FROM addr WHERE customerID IS NOT NULL)"""
)


def conflicting_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    return q.conflicting_names(FeedFolder(spark, folder).customer_records())


CONFLICTING_CUSTOMER_NAMES_SQL = with_feeds(
    """
SELECT customerID, count(DISTINCT (coalesce(forename, chr(0)) || chr(1) || coalesce(surname, chr(0))
                                  || chr(1) || CAST(forename IS NULL AS INT) || CAST(surname IS NULL AS INT))) AS name_variants,
       count(*) AS rows
FROM cust WHERE customerID IS NOT NULL
GROUP BY customerID
HAVING name_variants >= 2"""
)


def repeated_account_rows(spark: SparkSession, folder: str) -> DataFrame:
    return q.repeated_rows(FeedFolder(spark, folder).raw("accounts"))


REPEATED_ACCOUNT_ROWS_SQL = """
SELECT customerID, accountID, balance, as_of, loaded_at, count(*) AS copies
FROM accounts GROUP BY ALL HAVING count(*) >= 2"""


def joint_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    return q.joint_account_ids(FeedFolder(spark, folder).account_records())


JOINT_ACCOUNT_IDS_SQL = with_feeds(
    """
SELECT accountID, count(DISTINCT customerID) AS owners, list_sort(list(DISTINCT customerID)) AS owner_ids
FROM acc WHERE accountID IS NOT NULL AND customerID IS NOT NULL
GROUP BY accountID HAVING count(DISTINCT customerID) >= 2"""
)


def document_fanout(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return q.document_fanout(feeds.account_records(), feeds.customer_records(), feeds.address_records())


DOCUMENT_FANOUT_SQL = with_feeds(
    """
SELECT s.customerID, s.n AS summary_rows, a.n AS address_rows, s.n * a.n AS documents
FROM (SELECT customerID, count(*) AS n FROM summary GROUP BY customerID) s
JOIN (SELECT customerID, count(*) AS n FROM addr WHERE customerID IS NOT NULL GROUP BY customerID) a
  ON s.customerID = a.customerID"""
)


def address_part_counts(spark: SparkSession, folder: str) -> DataFrame:
    return q.address_part_counts(FeedFolder(spark, folder).address_records())


ADDRESS_PART_COUNTS_SQL = with_feeds(
    """
SELECT CAST(len(string_split(address, ',')) AS INTEGER) AS n_parts, count(*) AS addresses
FROM addr GROUP BY 1"""
)


def late_account_rows(spark: SparkSession, folder: str) -> DataFrame:
    return q.late_account_rows(FeedFolder(spark, folder).raw("accounts"))


LATE_ACCOUNT_ROWS_SQL = """
SELECT customerID, accountID, as_of, loaded_at,
       CAST(floor((epoch_us(loaded_at) - (floor(epoch_us(as_of) / 86400000000) + 1) * 86400000000) / 86400000000) AS INTEGER) AS days_late
FROM accounts
WHERE as_of IS NOT NULL
  AND epoch_us(loaded_at) >= (floor(epoch_us(as_of) / 86400000000) + 3) * 86400000000"""


def account_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's balance snapshots in as_of order, with the change from
    the previous snapshot."""
    return q.balance_history(FeedFolder(spark, folder).accounts())


ACCOUNT_BALANCE_HISTORY_SQL = with_feeds(
    """
SELECT accountID, customerID, as_of, balance,
       lag(balance) OVER w AS previous_balance,
       CAST(balance AS BIGINT) - lag(balance) OVER w AS change,
       CAST(row_number() OVER w AS INTEGER) AS snapshot_no
FROM (SELECT DISTINCT accountID, customerID, as_of, balance FROM acc
      WHERE accountID IS NOT NULL AND as_of IS NOT NULL)
WINDOW w AS (PARTITION BY accountID ORDER BY as_of, customerID ASC NULLS LAST, balance ASC NULLS LAST)"""
)


def account_owner_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows whose owner is misspelt in case or spaces, with the ID that is meant."""
    feeds = FeedFolder(spark, folder)
    return q.repaired_owners(feeds.raw("accounts"), feeds.customer_records())


ACCOUNT_OWNER_REPAIR_SQL = with_feeds(
    """,
ids AS (SELECT DISTINCT customerID AS id, translate(trim(customerID, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM cust WHERE customerID IS NOT NULL),
single AS (SELECT folded, min(id) AS id FROM ids WHERE folded != '' GROUP BY folded HAVING count(*) = 1)
SELECT a.customerID, a.accountID, a.balance, a.loaded_at, s.id AS repaired_customerID
FROM accounts a JOIN single s
  ON translate(trim(a.customerID, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = s.folded
WHERE a.customerID NOT IN (SELECT id FROM ids)"""
)


def address_changes_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses added or removed from one full delivery to the next."""
    return address_changes(FeedFolder(spark, folder).raw("address_deliveries"))


ADDRESS_CHANGES_PER_CUSTOMER_SQL = """
WITH deliveries AS (
  SELECT loaded_at, lead(loaded_at) OVER (ORDER BY loaded_at) AS next_at FROM (SELECT DISTINCT loaded_at FROM address_deliveries)),
held AS (SELECT DISTINCT customerID, address, loaded_at FROM address_deliveries WHERE customerID != '' AND address != ''),
steps AS (SELECT * FROM deliveries WHERE next_at IS NOT NULL)
SELECT h.customerID, s.next_at AS delivered_at, h.address, 'removed' AS change
FROM held h JOIN steps s USING (loaded_at)
WHERE NOT EXISTS (SELECT 1 FROM held n WHERE n.loaded_at = s.next_at AND n.customerID = h.customerID AND n.address = h.address)
UNION ALL
SELECT h.customerID, s.next_at, h.address, 'added'
FROM held h JOIN steps s ON h.loaded_at = s.next_at
WHERE NOT EXISTS (SELECT 1 FROM held b WHERE b.loaded_at = s.loaded_at AND b.customerID = h.customerID AND b.address = h.address)"""


def full_job_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Store summary and documents, then account for every feed row in them."""
    feeds = FeedFolder(spark, folder)
    accounts, customers, addresses = feeds.account_records(), feeds.customer_records(), feeds.address_records()
    path = scratch_path(spark, "reconciled-summary")
    summary = write_summary(spark, accounts, customers, path)
    documents = write_documents(spark, path, addresses, scratch_path(spark, "reconciled-documents"))
    return reconcile(accounts, customers, addresses, summary, documents)


FULL_JOB_RECONCILIATION_SQL = with_feeds(
    """,
lines(source, outcome) AS (VALUES
  ('accounts', 'no_id'), ('accounts', 'unmatched'), ('accounts', 'used'), ('customers', 'no_id'), ('customers', 'unmatched'),
  ('customers', 'used'), ('addresses', 'no_id'), ('addresses', 'unmatched'), ('addresses', 'used'), ('summary', 'written'),
  ('documents', 'written')),
found AS (
  SELECT 'accounts' AS source, CASE WHEN customerID IS NULL THEN 'no_id'
    WHEN customerID IN (SELECT customerID FROM cust WHERE customerID IS NOT NULL) THEN 'used' ELSE 'unmatched' END AS outcome, balance AS amount FROM acc
  UNION ALL SELECT 'customers', CASE WHEN customerID IS NULL THEN 'no_id'
    WHEN customerID IN (SELECT customerID FROM acc WHERE customerID IS NOT NULL) THEN 'used' ELSE 'unmatched' END, NULL FROM cust
  UNION ALL SELECT 'addresses', CASE WHEN customerID IS NULL THEN 'no_id'
    WHEN customerID IN (SELECT customerID FROM summary) THEN 'used' ELSE 'unmatched' END, NULL FROM addr
  UNION ALL SELECT 'summary', 'written', CASE WHEN row_number() OVER (PARTITION BY customerID) = 1 THEN totalBalance END FROM summary
  UNION ALL SELECT 'documents', 'written', NULL FROM summary s JOIN addr USING (customerID))
SELECT l.source, l.outcome, count(f.source) AS rows, CAST(sum(f.amount) AS BIGINT) AS total_balance
FROM lines l LEFT JOIN found f ON f.source = l.source AND f.outcome = l.outcome GROUP BY l.source, l.outcome"""
)


def shifted_address_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses whose extra parts push city and country out of place, put right."""
    return repaired_addresses(FeedFolder(spark, folder).raw("addresses"))


SHIFTED_ADDRESS_REPAIR_SQL = """
WITH split AS (
  SELECT *, row_number() OVER () AS n, list_transform(string_split(address, ','), lambda x: trim(x, ' ')) AS p FROM addresses),
places AS (SELECT DISTINCT p[3] AS city, p[4] AS country FROM split WHERE len(p) = 4 AND p[3] != '' AND p[4] != ''),
starts AS (SELECT n, p, unnest(range(3, len(p))) AS i FROM split WHERE len(p) > 4),
found AS (SELECT n, min(i) AS i FROM starts JOIN places ON p[i] = city AND p[i + 1] = country GROUP BY n HAVING count(*) = 1)
SELECT addressID, customerID, address, p[1] AS streetNumber, array_to_string(p[2:i - 1], ', ') AS streetName, p[i] AS city, p[i + 1] AS country
FROM split JOIN found USING (n) WHERE i > 3"""
