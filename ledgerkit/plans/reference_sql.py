"""Shared pieces of the DuckDB reference SQL kept beside each query.

Reference SQL states what a query returns in another engine's dialect, over
the raw feed tables registered as views named ``accounts``, ``customers``,
``addresses`` and ``feed_lines``. Tests run it and compare with the Spark
result. ``with_feeds`` prefixes a query body with CTEs that apply the load
rules: ``acc``, ``cust`` and ``addr`` are the typed feeds, and ``summary`` is
the customer account summary with its list as a sorted DuckDB list.
"""

from __future__ import annotations

from ..functions.text import decimal_digit_fold


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def int_text_sql(col: str) -> str:
    """DuckDB form of ``parse_int_text``."""
    src, dst = decimal_digit_fold()
    folded = f"translate({col}, {_sql_text(src)}, {_sql_text(dst)})"
    return f"CASE WHEN regexp_full_match({folded}, '[+-]?[0-9]+') THEN TRY_CAST({folded} AS INTEGER) END"


def half_up_sql(total: str, count: str) -> str:
    """Exact total/count rounded half away from zero, in integer arithmetic."""
    t, n = f"CAST({total} AS HUGEINT)", f"CAST({count} AS HUGEINT)"
    return f"CAST(sign({t}) * ((abs({t}) * 200 + {n}) // nullif(2 * {n}, 0)) AS DOUBLE) / 100"


def part_sql(col: str, i: int, trim: bool = False) -> str:
    """Zero-based part ``i`` of an address split at every comma."""
    p = f"string_split({col}, ',')[{i + 1}]"
    return f"trim({p}, ' ')" if trim else p


def feeds_cte() -> str:
    return f"""
acc AS (
  SELECT nullif(customerID, '') AS customerID, nullif(accountID, '') AS accountID,
         {int_text_sql('balance')} AS balance, balance AS balance_text, as_of, loaded_at
  FROM accounts),
cust AS (
  SELECT nullif(customerID, '') AS customerID, nullif(forename, '') AS forename,
         nullif(surname, '') AS surname, loaded_at
  FROM customers),
addr AS (
  SELECT nullif(addressID, '') AS addressID, nullif(customerID, '') AS customerID,
         nullif(address, '') AS address, loaded_at
  FROM addresses),
measures AS (
  SELECT customerID,
         coalesce(list_sort(list(accountID) FILTER (WHERE accountID IS NOT NULL)), []) AS accounts,
         CAST(sum(balance) AS BIGINT) AS totalBalance,
         count(accountID) AS numberAccounts
  FROM acc WHERE customerID IS NOT NULL GROUP BY customerID),
summary AS (
  SELECT c.customerID, c.forename, c.surname, m.accounts, m.totalBalance, m.numberAccounts,
         {half_up_sql('m.totalBalance', 'm.numberAccounts')} AS averageBalance
  FROM (SELECT DISTINCT customerID, forename, surname FROM cust WHERE customerID IS NOT NULL) c
  JOIN measures m ON c.customerID = m.customerID)"""


def with_feeds(body: str) -> str:
    """Prefix a query body with the typed-feed CTEs."""
    return "WITH " + feeds_cte().strip() + "\n" + body.strip()
