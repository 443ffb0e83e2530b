"""Property tests: on random small feeds full of awkward values, the summary
and documents equal a plain-Python brute force, and do not depend on how
the input is partitioned.

All generated IDs, names, balances and addresses are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerkit.operators.customers import documents, summarize
from ledgerkit.sources.feeds import typed_accounts, typed_addresses, typed_customers

from .conftest import rows_of

IDS = st.sampled_from(["C1", "C2", "c1", "C1 ", "C3", "", None])
ACCOUNT_IDS = st.sampled_from(["A1", "A2", "A3", "", None])
BALANCES = st.sampled_from(
    ["0", "7", "-7", "+15", "2147483647", "-2147483648", "2147483648", " 40", "12.50", "1,200", "oops", "", None, "٣", "０７"]
)
NAMES = st.sampled_from(["Ada", "ada", " Ada", "Bo", "", None])
ADDRESSES = st.sampled_from(["1, A St, Oslo, Norway", "2,B St,Rome,Italy", "3 C St", "4,,X,", "5, F, G St, H, I", "", None])


def _blank(v):
    return None if v == "" else v


def _balance(text):
    if text is None or not re.fullmatch(r"[+-]?\d+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _average(total, count):
    if total is None or count == 0:
        return None
    return float((Decimal(total) / Decimal(count)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def brute_force_summary(accounts, customers):
    per = {}
    for cid, aid, bal in accounts:
        cid, aid = _blank(cid), _blank(aid)
        if cid is None:
            continue
        ids, total = per.setdefault(cid, ([], [None]))
        if aid is not None:
            ids.append(aid)
        b = _balance(_blank(bal))
        if b is not None:
            total[0] = b if total[0] is None else total[0] + b
    names = {(_blank(c), _blank(f), _blank(s)) for c, f, s in customers}
    out = Counter()
    for cid, f, s in names:
        if cid is None or cid not in per:
            continue
        ids, (total,) = per[cid]
        out[(cid, f, s, tuple(sorted(ids)), total, len(ids), _average(total, len(ids)))] += 1
    return out


def brute_force_documents(summary_rows, addresses):
    out = Counter()
    for _, cid, address in addresses:
        cid, address = _blank(cid), _blank(address)
        parts = address.split(",") if address is not None else []
        padded = [parts[i] if i < len(parts) else None for i in range(4)]
        for row in summary_rows:
            if cid is not None and row[0] == cid:
                out[(row[0], row[1], row[2], row[3], *padded)] += 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    accounts=st.lists(st.tuples(IDS, ACCOUNT_IDS, BALANCES), max_size=25),
    customers=st.lists(st.tuples(IDS, NAMES, NAMES), max_size=10),
    addresses=st.lists(st.tuples(st.just("D"), IDS, ADDRESSES), max_size=10),
    parts=st.integers(min_value=1, max_value=5),
)
def test_summary_and_documents_match_brute_force(spark, accounts, customers, addresses, parts):
    acc = typed_accounts(
        spark.createDataFrame(
            [(c, a, b, None, None) for c, a, b in accounts],
            "customerID string, accountID string, balance string, as_of timestamp, loaded_at timestamp",
        ).repartition(parts)
    ).select("customerID", "accountID", "balance")
    cust = typed_customers(
        spark.createDataFrame([(c, f, s, None) for c, f, s in customers], "customerID string, forename string, surname string, loaded_at timestamp")
    ).select("customerID", "forename", "surname")
    addr = typed_addresses(
        spark.createDataFrame([(i, c, a, None) for i, c, a in addresses], "addressID string, customerID string, address string, loaded_at timestamp")
    ).select("addressID", "customerID", "address")

    summary = summarize(acc, cust)
    expected = brute_force_summary(accounts, customers)
    assert rows_of(summary) == expected
    for row in summary.collect():
        assert len(row["accounts"]) == row["numberAccounts"]
    assert rows_of(documents(summary, addr)) == brute_force_documents(list(expected), addresses)
