"""Reports on month ends, deliveries, owners and the full job against their reference SQL and small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerkit.operators import quality as checks
from ledgerkit.operators.address_repair import repaired_addresses
from ledgerkit.operators.deliveries import address_changes
from ledgerkit.operators.exposure import group_exposure
from ledgerkit.operators.month_ends import month_end_balances
from ledgerkit.operators.reconciliation import LINES
from ledgerkit.operators.statements import customer_statements
from ledgerkit.plans import quality
from ledgerkit.sources.feeds import FeedFolder


def test_reconciliation_adds_up(spark, sf0001):
    found = {(r.source, r.outcome): (r.rows, r.total_balance) for r in quality.full_job_reconciliation(spark, sf0001).collect()}
    assert found.keys() == set(LINES)
    assert found["accounts", "used"][1] == found["summary", "written"][1]


def test_month_ends_of_accounts_with_ties_and_old_balances(spark):
    at = lambda month, day, year=2026: dt.datetime(year, month, day)
    # Made-up balances: one from the year before, a tie, an account that starts in March, one after the year.
    rows = [
        ("C1", "A1", 5, at(6, 1, 2025), at(1, 1)),
        ("C1", "A1", 8, at(2, 28), at(3, 9)),
        ("C1", "A1", 7, at(2, 28), at(3, 9)),
        ("C1", "A2", 100, at(3, 31), at(4, 1)),
        ("C2", "A2", -1, at(12, 31), at(12, 31)),
        ("C3", "A3", 1, at(1, 1, 2027), at(1, 1, 2027)),
        (None, "A1", 1, at(1, 1), at(1, 1)),
        ("C4", None, 1, at(1, 1), at(1, 1)),
        ("C4", "A4", None, at(1, 1), at(1, 1)),
        ("C4", "A4", 1, None, at(1, 1)),
    ]
    accounts = spark.createDataFrame(rows, "customerID string, accountID string, balance int, as_of timestamp, loaded_at timestamp")
    got = {(r.customerID, r.month.month): (r.accounts, r.total_balance) for r in month_end_balances(accounts, 2026).collect()}
    want = {("C1", 1): (1, 5), ("C1", 2): (1, 7), ("C2", 12): (1, -1)}
    assert got == want | {("C1", month): (2, 107) for month in range(3, 13)}


def test_addresses_that_go_and_come_back(spark):
    day = lambda n: dt.datetime(2026, n, 1)
    rows = [("C1", "here", 1), ("C1", "here", 1), ("C1", "here", 3), ("C1", "there", 2), ("C2", "here", 1), ("", "x", 2), ("C3", None, 4), ("C1", "there", 4)]
    found = address_changes(spark.createDataFrame([(c, a, day(n)) for c, a, n in rows], "customerID string, address string, loaded_at timestamp"))
    got = sorted((r.customerID, r.delivered_at.month, r.address, r.change) for r in found.collect())
    assert got == [
        ("C1", 2, "here", "removed"), ("C1", 2, "there", "added"), ("C1", 3, "here", "added"), ("C1", 3, "there", "removed"),
        ("C1", 4, "here", "removed"), ("C1", 4, "there", "added"), ("C2", 2, "here", "removed"),
    ]


def test_only_single_matches_repair_an_owner(spark):
    customers = spark.createDataFrame([("IND1",), ("IND1",), ("Ind2 ",), ("ind2",), (" ",), (None,)], "customerID string")
    ids = ["ind1 ", "ind1 ", "IND1", "IND2", " ", "", None, "other"]
    accounts = spark.createDataFrame([(i, "A", "1", dt.datetime(2026, 1, 1)) for i in ids], "customerID string, accountID string, balance string, loaded_at timestamp")
    assert [(r.customerID, r.repaired_customerID) for r in checks.repaired_owners(accounts, customers).collect()] == [("ind1 ", "IND1")] * 2


ACCOUNTS = "customerID string, accountID string, balance int, as_of timestamp, loaded_at timestamp"


def test_statements_carry_balances_from_month_to_month(spark):
    at = lambda month, day: dt.datetime(2026, month, day)
    # Made-up balances: a correction delivered later, a tie, a month without entries, a customer without address.
    accounts = [
        ("C1", "A2", 10, at(1, 31), at(2, 1)),
        ("C1", "A1", 99, at(1, 31), at(2, 1)),
        ("C1", "A1", 5, at(1, 31), at(2, 2)),
        ("C1", "A1", 6, at(1, 31), at(2, 2)),
        ("C1", "A1", -7, at(3, 1), at(3, 1)),
        ("C2", "A3", 1, at(1, 1), at(1, 1)),
        ("C1", None, 1, at(1, 1), at(1, 1)),
    ]
    customers = [("C1", "Ann", None, at(1, 1)), ("C1", "Ann", "Lee", at(1, 1)), ("C2", "Bo", "Ray", at(1, 1))]
    addresses = [("C1", "new", at(2, 1)), ("C1", "old", at(1, 1)), ("C1", None, at(3, 1)), ("C2", None, at(1, 1))]
    found = customer_statements(
        spark.createDataFrame(accounts, ACCOUNTS),
        spark.createDataFrame(customers, "customerID string, forename string, surname string, loaded_at timestamp"),
        spark.createDataFrame(addresses, "customerID string, address string, loaded_at timestamp"),
    )
    day = dt.date
    assert [tuple(row) for row in found.orderBy("month").collect()] == [
        ("C1", day(2026, 1, 1), "Ann", "Lee", "new", 0, [(day(2026, 1, 31), "A1", 5), (day(2026, 1, 31), "A2", 10)], 15),
        ("C1", day(2026, 3, 1), "Ann", "Lee", "new", 15, [(day(2026, 3, 1), "A1", -7)], 3),
    ]


def exposure_by_hand(rows):
    """Groups by repeated merging, accounts by a plain scan."""
    rows = [row for row in rows if row.customerID is not None]
    group = {row.customerID: {row.customerID} for row in rows}
    owners, newest = {}, {}
    for row in rows:
        if row.accountID is None:
            continue
        other = owners.setdefault(row.accountID, row.customerID)
        if group[other] is not group[row.customerID]:
            merged = group[other] | group[row.customerID]
            group.update(dict.fromkeys(merged, merged))
        if row.balance is not None:
            key = (row.as_of is not None, row.as_of or row.loaded_at, row.loaded_at, -row.balance)
            key = key if row.as_of else (False, dt.datetime.min, row.loaded_at, -row.balance)
            newest[row.accountID] = max(newest.get(row.accountID, key), key)
    found = {min(members): [len(members), 0, 0, 0] for members in group.values()}
    for account, (*_, minus) in newest.items():
        line = found[min(group[owners[account]])]
        line[1] += 1
        line[2] += max(-minus, 0)
        line[3] += min(-minus, 0)
    return {(name, *line) for name, line in found.items()}


def test_group_exposure_by_hand(spark, sf0001):
    accounts = FeedFolder(spark, sf0001).accounts()
    # Made-up joint accounts: a chain of three customers, a balance without a time, one without a value.
    at = dt.datetime(2026, 1, 1)
    odd = [("X1", "J1", 5, None, at), ("X2", "J1", 3, at, at), ("X2", "J2", -4, at, at), ("X3", "J2", None, at, at), ("X4", None, 9, at, at), (None, "J1", 1, at, at)]
    accounts = accounts.unionByName(spark.createDataFrame(odd, ACCOUNTS))
    found = {tuple(row) for row in group_exposure(accounts).collect()}
    assert {("X1", 3, 2, 3, -4), ("X4", 1, 0, 0, 0)} <= found
    assert found == exposure_by_hand(accounts.collect())


def test_addresses_are_repaired_only_where_one_known_place_stands_late(spark):
    texts = [
        "1, Low Road, Varno, Xia",
        "12, Flat 3, Kelm Road, Varno, Xia",
        "12, Flat 3, Kelm Road, Varno, Xia",
        "5, Low Road, Varno, Xia, left",  # in place already
        "5, a, b, Varno, Xia, Varno, Xia",  # two places
        "5, a, b, varno, Xia",
        "7,,,, Varno , Xia,",
        ",,,,",
        "",
        None,
    ]
    rows = spark.createDataFrame([(str(n), "C", text) for n, text in enumerate(texts)], "addressID string, customerID string, address string")
    found = {row.addressID: tuple(row)[3:] for row in repaired_addresses(rows).collect()}
    flat = ("12", "Flat 3, Kelm Road", "Varno", "Xia")
    assert found == {"1": flat, "2": flat, "6": ("7", ", , ", "Varno", "Xia")}
