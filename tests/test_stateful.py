"""Stored and iterative jobs: validation, snapshot merge, incremental summary
refresh and customer groups through joint accounts."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.operators import graph, incremental, name_history, snapshot, validation
from ledgerkit.operators.customers import summarize
from ledgerkit.plans import core, stateful
from ledgerkit.sources.changelog import ChangeLog
from ledgerkit.sources.feeds import FeedFolder
from ledgerkit.sources.versioned import VersionedTable

from .conftest import assert_same_rows, duck_rows, rows_of


def test_validation_matches_sql(spark, sf001):
    assert_same_rows(stateful.account_feed_validation(spark, sf001), sf001, stateful.ACCOUNT_FEED_VALIDATION_SQL)


def test_snapshot_matches_sql(spark, sf001):
    assert_same_rows(stateful.account_snapshot_merge(spark, sf001), sf001, stateful.ACCOUNT_SNAPSHOT_MERGE_SQL)


def test_snapshot_is_order_and_replay_independent(spark, sf0001, workdir):
    accounts = FeedFolder(spark, sf0001).accounts()
    month = stateful.delivery_quarter(F.col("loaded_at"))
    months = stateful.quarter_batches(accounts)
    forward = VersionedTable(spark, f"{workdir}/fwd")
    backward = VersionedTable(spark, f"{workdir}/bwd")
    for m in months:
        snapshot.merge_batch(forward, accounts.where(month == m), m)
    for m in reversed(months):
        snapshot.merge_batch(backward, accounts.where(month == m), m)
    # A batch merged again, as after a stop, changes nothing.
    snapshot.merge_batch(forward, accounts.where(month == months[0]), months[0])
    assert rows_of(forward.current(snapshot.SNAPSHOT)) == rows_of(backward.current(snapshot.SNAPSHOT))
    # Merging everything at once gives the same table.
    assert rows_of(forward.current(snapshot.SNAPSHOT)) == rows_of(snapshot.latest_per_account(accounts))


def test_rows_added_to_a_merged_quarter_reach_the_snapshot(spark, sf0001, workdir):
    accounts = FeedFolder(spark, sf0001).accounts()
    quarter = accounts.where(stateful.in_quarter(stateful.quarter_batches(accounts)[0]))
    table = VersionedTable(spark, f"{workdir}/late")
    snapshot.merge_batch(table, quarter.where("accountID < 'ACC00000000000020'"), "first")
    snapshot.merge_batch(table, quarter, "first")
    assert rows_of(table.current(snapshot.SNAPSHOT)) == rows_of(snapshot.latest_per_account(quarter))


def test_quarter_ranges_match_the_calendar(spark, sf0001):
    accounts = FeedFolder(spark, sf0001).accounts()
    for name in stateful.quarter_batches(accounts):
        by_name = stateful.delivery_quarter(F.col("loaded_at")) == name
        assert accounts.where(by_name != stateful.in_quarter(name)).isEmpty()


def test_empty_feed_validates_to_no_rows(spark, sf0001, workdir):
    validation.write_validated(FeedFolder(spark, sf0001).raw("accounts").limit(0), f"{workdir}/none")
    for status in (validation.VALID, validation.QUARANTINED):
        assert validation.read_validated(spark, f"{workdir}/none", status).count() == 0


def test_incremental_refresh_equals_summary(spark, sf001):
    assert_same_rows(stateful.summary_incremental_refresh(spark, sf001), sf001, core.CUSTOMER_ACCOUNT_SUMMARY_SQL)


def _account_rows(spark, *rows):
    schema = "customerID string, accountID string, balance int, loaded_at timestamp"
    return spark.createDataFrame([(c, a, b, datetime(2026, 1, day, 12)) for c, a, b, day in rows], schema)


def test_incremental_refresh_replaces_only_touched_customers(spark, workdir):
    names = lambda *ids: spark.createDataFrame([(i, "Ada", i) for i in ids], "customerID string, forename string, surname string")
    summary = incremental.stored_summary(spark, f"{workdir}/summary")
    state = lambda: {
        r.customerID: (r.accounts, r.numberAccounts, r.totalBalance, r.averageBalance) for r in incremental.current_summary(summary).collect()
    }
    first = [("C1", "A1", 10, 1), ("C2", "A2", 5, 1), (None, "A9", 1, 1), ("C3", None, None, 1)]
    (day,) = incremental.refresh(summary, _account_rows(spark, *first), names("C1", "C3"))
    assert state() == {"C1": (["A1"], 1, 10, 10.0), "C3": ([], 0, None, None)}
    # C2's name arrives a day after its first account; C1 is not written again.
    second = [*first, ("C2", "A3", 7, 2), ("C3", "A4", 0, 3)]
    assert incremental.refresh(summary, _account_rows(spark, *second), names("C1", "C2", "C3")) == [day + 1, day + 2]
    expected = {"C1": (["A1"], 1, 10, 10.0), "C2": (["A2", "A3"], 2, 12, 6.0), "C3": (["A4"], 1, 0, 0.0)}
    assert state() == expected
    changes = spark.read.parquet(f"{workdir}/summary/changes/*")
    assert {(r[0], r[1]) for r in changes.select("customerID", "_seq").collect()} == {
        ("C1", day), ("C2", day), ("C3", day), ("C2", day + 1), ("C3", day + 2)
    }
    assert incremental.refresh(summary, _account_rows(spark, *second), names("C1", "C2", "C3")) == []
    assert state() == expected


def test_incremental_refresh_goes_on_after_a_stop(spark, workdir, monkeypatch):
    rows = _account_rows(spark, ("C1", "A1", 10, 1), ("C1", "A2", 5, 2), ("C2", "A3", 1, 2), ("C1", "A4", 1, 3))
    names = spark.createDataFrame([("C1", "Ada", "L"), ("C2", None, "M")], "customerID string, forename string, surname string")
    summary = incremental.stored_summary(spark, f"{workdir}/stopped")
    write = ChangeLog._write

    def stopped_write(log, changed, kind, seq):
        # The second day's data files arrive, but the write never commits.
        changed.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(log._folder(kind, seq))
        raise RuntimeError("stopped")

    days = incremental.pending_days(summary, rows)
    incremental.apply_batch(summary, incremental.rows_of_days(rows, days[:1]), names, days[0])
    monkeypatch.setattr(ChangeLog, "_write", stopped_write)
    with pytest.raises(RuntimeError):
        incremental.refresh(summary, rows, names)
    monkeypatch.setattr(ChangeLog, "_write", write)
    again = incremental.stored_summary(spark, f"{workdir}/stopped")
    assert again.last() == days[0]
    assert incremental.refresh(again, rows, names) == days[1:]
    # The last day applied once more, as after a stop, counts once.
    incremental.apply_batch(again, incremental.rows_of_days(rows, days[2:]), names, days[2])
    assert rows_of(incremental.current_summary(again)) == rows_of(summarize(rows, names))


def test_stored_summary_is_read_without_shuffling_it(spark, workdir):
    rows = _account_rows(spark, ("C1", "A1", 10, 1), ("C1", "A2", 5, 2), ("C2", "A3", 1, 2), ("C1", "A4", 1, 3))
    names = spark.createDataFrame([("C1", "Ada", "L"), ("C2", None, "M")], "customerID string, forename string, surname string")
    summary = incremental.stored_summary(spark, f"{workdir}/in-buckets")
    incremental.refresh(summary, rows, names)
    current = incremental.current_summary(summary)
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    assert rows_of(current) == rows_of(summarize(rows, names))
    # The log keeps its number of buckets, whatever a later session has.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = incremental.stored_summary(spark, f"{workdir}/in-buckets")
        later = rows.unionByName(_account_rows(spark, ("C2", "A5", 2, 4)))
        assert len(incremental.refresh(again, later, names)) == 1
        assert rows_of(incremental.current_summary(again)) == rows_of(summarize(later, names))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


LOGGED = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])


@pytest.mark.parametrize("stop", ["none", "before the base commits", "before files are deleted"])
def test_compaction_survives_a_stop(spark, workdir, monkeypatch, stop):
    log = ChangeLog(spark, f"{workdir}/log", LOGGED, "key")
    change = lambda seq, **values: log.append(spark.createDataFrame(list(values.items()), LOGGED), seq)
    state = lambda of: dict(map(tuple, of.latest().collect()))
    change(0, a=1, b=1)
    change(1, b=2, c=2)
    if stop == "before the base commits":
        log._newest(None).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(log._folder("base", 1))
    elif stop == "before files are deleted":
        log._write(log._newest(None), "base", 1)
    assert state(log) == {"a": 1, "b": 2, "c": 2}
    log.compact()
    assert sorted(os.listdir(f"{workdir}/log/changes")) == [] and len(os.listdir(f"{workdir}/log/base")) == 1
    assert state(log) == {"a": 1, "b": 2, "c": 2}
    change(1, b=9)  # repeated although it is part of the base
    change(2, a=3)
    reopened = ChangeLog(spark, f"{workdir}/log", LOGGED, "key")
    assert state(reopened) == {"a": 3, "b": 2, "c": 2} and reopened.last() == 2
    reopened.compact()
    # What another run wrote is passed over, not deleted.
    assert len(os.listdir(f"{workdir}/log/base")) == 2
    assert state(reopened) == state(log) == {"a": 3, "b": 2, "c": 2}
    assert reopened.latest(before=0).count() == 0


def test_name_history_matches_sql(spark, sf001):
    assert_same_rows(stateful.customer_name_history(spark, sf001), sf001, stateful.CUSTOMER_NAME_HISTORY_SQL)


def test_name_history_does_not_depend_on_deliveries(spark, workdir):
    # Made-up names that come back, share a moment or are missing.
    draw = random.Random(3)
    names = [("Ada", "L"), ("ada", "L"), ("Ada", None), (None, "L"), (None, None)]
    rows = sorted(
        ((draw.choice(["C1", "C2", "C3", None]), *draw.choice(names), datetime(2026, 1, draw.randint(1, 9))) for _ in range(60)), key=lambda r: r[3]
    )
    frame = lambda part: spark.createDataFrame(part, "customerID string, forename string, surname string, loaded_at timestamp")

    def history(label, *deliveries):
        log = name_history.stored_history(spark, f"{workdir}/{label}")
        for number, part in enumerate(deliveries):
            name_history.apply_delivery(log, frame(part), number)
        return rows_of(name_history.read_history(log))

    chosen = {}
    for customer, forename, surname, at in rows:
        if customer:
            ranked = (forename is None, forename or "", surname is None, surname or ""), (forename, surname)
            chosen[customer, at] = min(chosen.get((customer, at), ranked), ranked, key=lambda x: x[0])
    periods = {}
    for (customer, at), (_, name) in sorted(chosen.items()):
        if not periods.get(customer) or periods[customer][-1][0] != name:
            periods.setdefault(customer, []).append((name, at))
    expected = [
        (customer, *name, start, following[1])
        for customer, found in periods.items()
        for (name, start), following in zip(found, [*found[1:], (None, None)])
    ]
    want = rows_of(spark.createDataFrame(expected, "c string, f string, s string, a timestamp, b timestamp"))
    assert history("whole", rows) == want
    # Cut within one moment, and with deliveries that come again.
    assert history("parts", rows[:20], rows[20:41], rows[20:41], rows[:20], rows[41:], rows[41:]) == want


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for account, customer in pairs:
        parent.setdefault(customer, customer)
        if account is not None:
            owners.setdefault(account, []).append(customer)
    for customers in owners.values():
        for c in customers[1:]:
            a, b = find(customers[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    out = {}
    for group in members.values():
        # Code-point order: compare the UTF-8 bytes, as Spark does.
        root = min(group, key=lambda s: s.encode("utf-8"))
        for c in group:
            out[c] = (root, len(group))
    return out


def test_customer_groups_match_union_find(spark, sf001):
    pairs = [
        (a, c)
        for (a, c) in duck_rows(
            sf001,
            "SELECT nullif(accountID, '') AS a, nullif(customerID, '') AS c FROM accounts WHERE nullif(customerID, '') IS NOT NULL",
        )
    ]
    expected = _union_find_groups(pairs)
    got = {r["customerID"]: (r["group_id"], r["group_size"]) for r in stateful.joint_account_groups(spark, sf001).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_components_on_a_long_chain(spark):
    # A path graph has a large diameter; Large-Star/Small-Star still
    # converges in a few rounds. Made-up IDs for the test.
    n = 200
    rows = [(f"A{i:04d}", f"C{i:04d}") for i in range(n)] + [(f"A{i:04d}", f"C{i + 1:04d}") for i in range(n)]
    accounts = spark.createDataFrame(rows, "accountID string, customerID string")
    groups = graph.customer_groups(accounts).collect()
    assert {r["group_id"] for r in groups} == {"C0000"}
    assert {r["group_size"] for r in groups} == {n + 1}


def test_one_large_star(spark):
    # One account with very many owners, next to small groups.
    rows = [("A1", f"C{i:05d}") for i in range(5000)] + [(f"B{i // 2}", f"D{i:05d}") for i in range(400)]
    groups = graph.customer_groups(spark.createDataFrame(rows, "accountID string, customerID string"))
    sizes = {r["group_id"]: r["group_size"] for r in groups.collect()}
    assert sizes.pop("C00000") == 5000
    assert len(sizes) == 200 and set(sizes.values()) == {2}
