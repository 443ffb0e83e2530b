"""Streaming jobs on small made-up feeds landed as files in arrival order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from ledgerkit.streaming import jobs as streams
from ledgerkit.streaming.intake import NUMBERED_LINES, FileIntake, split_fields
from ledgerkit.streaming.overdrafts import ALERTS, OverdraftAlerts

from .conftest import rows_of

RAW = "customerID string, accountID string, balance string, as_of timestamp, loaded_at timestamp"


def _land(spark, root, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"slice={i:03d}"))


def test_daily_totals_drop_late_rows_and_close_open_days(spark, workdir):
    d = dt.datetime
    # Made-up rows, landed in three files in loaded_at order.
    batches = [
        [
            ("C1", "A1", "10", d(2026, 3, 1, 9), d(2026, 3, 1, 10)),
            ("C1", "A2", "oops", d(2026, 3, 1, 11), d(2026, 3, 1, 12)),  # counted, no balance
            ("C2", "A3", "5", None, d(2026, 3, 1, 12)),  # no as_of: never counted
            ("C5", "A8", "3", d(2026, 3, 20, 9), d(2026, 3, 1, 13)),  # dated ahead: must not close the days before
        ],
        [
            ("C2", "A4", "7", d(2026, 3, 2, 8), d(2026, 3, 3, 23)),  # day 2, in time
            ("C3", "A5", "100", d(2026, 3, 1, 23), d(2026, 3, 4, 0)),  # day 1, exactly at its close: late
        ],
        [
            ("C3", "A6", "1", d(2026, 3, 9, 8), d(2026, 3, 9, 9)),  # moves the watermark past days 1 and 2
            ("C4", "A7", "2", d(2026, 3, 9, 10), d(2026, 3, 9, 11)),
        ],
    ]
    root = os.path.join(workdir, "landing")
    _land(spark, root, batches)
    days = lambda rows: rows_of(spark.createDataFrame(rows, streams.DAILY_TOTALS))
    one, two = (dt.date(2026, 3, 1), 2, 10), (dt.date(2026, 3, 2), 1, 7)
    nine, ahead = (dt.date(2026, 3, 9), 2, 3), (dt.date(2026, 3, 20), 1, 3)
    totals = streams.DailyTotals(spark, os.path.join(workdir, "daily"))
    totals.start(streams.account_stream(spark, f"{root}/*", 1), os.path.join(workdir, "ckpt")).awaitTermination()
    assert rows_of(totals.days.latest()) == days([one, two])  # the others have not closed
    written = spark.read.parquet(os.path.join(workdir, "daily/days/changes/*"))
    assert rows_of(written.select("day", "_seq")) == rows_of(spark.createDataFrame([(one[0], 1), (two[0], 2)], "day date, n long"))
    for _ in range(2):  # closing the feed again changes nothing
        assert rows_of(totals.finish()) == days([one, two, nine, ahead])


def stopping(action):
    """``action`` done, and then a stop before its micro-batch is finished."""

    def stop(*args):
        action(*args)
        raise RuntimeError("stopped")

    return stop


def test_overdraft_alerts_do_not_depend_on_batches_or_stops(spark, workdir):
    at = lambda minute: dt.datetime(2026, 3, 1, 23, minute)
    row = lambda customer, balance, minute: (customer, "A", balance, None, at(minute))
    # Made-up rows. C1 falls, recovers within the same moment but in the next file, and falls later; C2 falls at once.
    batches = [
        [row("C1", "5", 1), row("C2", "-1", 1), row("C1", "-6", 2), row("C3", "-9", 2)],
        [row("C1", "1", 2), row("C2", "oops", 3), row("C2", "4", 4), row("C1", "-1", 5)],
        [row("C2", "-4", 5), row("", "-9", 6), row("C1", "-1", 6), row("C2", "-1", 59), row("C4", "1", 59), row("C4", "-2", 59)],
    ]
    root = os.path.join(workdir, "landing")
    _land(spark, root, batches)
    alerts = lambda: OverdraftAlerts(spark, os.path.join(workdir, "alerts"), os.path.join(workdir, "ckpt"))
    stream = lambda: streams.account_stream(spark, f"{root}/*", 1)
    expected = [("C2", at(1), -1), ("C3", at(2), -9), ("C1", at(5), -1), ("C2", at(5), -1), ("C4", at(59), -1)]
    stopped = alerts()
    stopped.alerts.append = stopping(stopped.alerts.append)
    with pytest.raises(StreamingQueryException):
        stopped.start(stream()).awaitTermination()
    resumed = alerts()
    resumed.start(stream()).awaitTermination()
    rows = lambda found: rows_of(spark.createDataFrame(found, ALERTS))
    assert rows_of(resumed.alerts.latest()) == rows(expected[:4])  # the last moment may still get rows
    for _ in range(2):
        assert rows_of(resumed.finish()) == rows(expected)


def test_delivered_fields(spark):
    lines = {
        "a,b,c": ["a", "b", "c"],
        ",, ": ["", "", " "],
        '"a, b","",c,': ["a, b", "", "c", ""],
        r'x,"say \"hi\", \\ ",y': ["x", r'say "hi", \ ', "y"],
        '"open,b': ['"open', "b"],
        '"': ['"'],
    }
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", split_fields("line").alias("fields"))
    assert {row.line: row.fields for row in found.collect()} == lines


def test_files_are_loaded_once_and_whole(spark, workdir):
    # Made-up files; the first arrives again, later and together with its copy.
    files = {
        "accounts_1.csv": ["customerId,accountId,balance", "C1,A1,5", "", "C2,A2,oops", ",A3,", "C4"],
        "addresses_1.csv": ["addressId,customerId,address", 'D1,C1,"1, Road"', "D2,C2,2, Road"],
        "customers_1.csv": ["customerId,forename,surname", "C1,Ann, Lee"],
    }
    number = {name: 100 * n for n, name in enumerate(files)}
    root = os.path.join(workdir, "landing")

    def land(folder, *names):
        rows = [(number[name] + n, name, n, line) for name in names for n, line in enumerate(files[name], 1)]
        spark.createDataFrame(rows, NUMBERED_LINES).coalesce(1).write.parquet(os.path.join(root, folder))

    intake = lambda: FileIntake(spark, os.path.join(workdir, "tables"))
    run = lambda target: target.start(f"{root}/*", os.path.join(workdir, "ckpt")).awaitTermination()
    land("1", "accounts_1.csv")
    land("2", "accounts_1.csv", "addresses_1.csv")
    stopped = intake()
    stopped.files.append = stopping(lambda *_: None)
    with pytest.raises(StreamingQueryException):
        run(stopped)
    assert intake().report().count() == 0  # written, but not recorded
    run(intake())
    land("3", "accounts_1.csv", "customers_1.csv")
    run(intake())
    loaded = intake()
    assert {tuple(row)[1:] for row in loaded.files.latest().select("landed", "file_name").collect()} == {(name,) for name in files}
    table = lambda feed: sorted((tuple(row)[2:] for row in loaded.table(feed).collect()), key=lambda row: row[0])
    assert table("accounts") == [
        (2, None, "C1", "A1", 5),
        (4, "bad_balance", "C2", "A2", None),
        (5, None, None, "A3", None),
        (6, "missing_fields", "C4", None, None),
    ]
    assert table("addresses") == [(2, None, "D1", "C1", "1, Road"), (3, "extra_fields", "D2", "C2", "2")]
    assert table("customers") == [(2, None, "C1", "Ann", " Lee")]
