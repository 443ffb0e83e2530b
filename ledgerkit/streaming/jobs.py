"""Structured Streaming jobs over landed feed files.

Feeds land as Parquet files in a folder, in arrival order; a stream reads
what has landed since its last micro-batch.
Every query keeps its source offsets and operator state in a checkpoint
folder, so a stopped query restarts where it left off.

Sinks:

* row-for-row outputs (parsed addresses, documents) append to a Parquet file
  sink, which commits each micro-batch exactly once through its metadata log;
* keyed aggregates (measures, summary, daily totals) go through
  ``foreachBatch`` into a ``ChangeLog``: a micro-batch stores the complete new
  rows of exactly the keys it changed, under its own number. Readers take each
  key's newest rows; a micro-batch repeated after a stop replaces itself.

Stream state grows with the number of keys (customers, days), not with the
number of rows. On a cluster, run these with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state lives off-heap.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.arith import average_half_up
from ..operators.addresses import parse_addresses
from ..operators.customers import customer_names
from ..operators.incremental import apply_batch
from ..operators.measures import account_count_agg, total_balance_agg
from ..operators.quality import DAY_MICROS
from ..schemas import DOCUMENT
from ..sources.feeds import typed_accounts, typed_addresses, utc_day_number
from ..sources.changelog import ChangeLog
from ..plans.reference_sql import half_up_sql, with_feeds

RAW_ACCOUNTS = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("accountID", T.StringType()),
        T.StructField("balance", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RAW_ADDRESSES = T.StructType(
    [
        T.StructField("addressID", T.StringType()),
        T.StructField("customerID", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
MEASURES = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("numberAccounts", T.LongType()),
        T.StructField("totalBalance", T.LongType()),
        T.StructField("averageBalance", T.DoubleType()),
    ]
)
DAILY_TOTALS = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()), T.StructField("total_balance", T.LongType())]
)
DAY_PROGRESS = T.StructType([*DAILY_TOTALS.fields, T.StructField("arrived", T.TimestampType())])
LOGGED_MEASURES = T.StructType([*MEASURES.fields[:3], T.StructField("last_loaded_at", T.TimestampType())])


def read_landed(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files landing under ``path``.

    A micro-batch takes every file that has landed. Give a number of files only
    if each single file holds later arrivals than the one before.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(path)


def account_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return typed_accounts(read_landed(spark, path, RAW_ACCOUNTS, files_per_trigger))


def address_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return typed_addresses(read_landed(spark, path, RAW_ADDRESSES, files_per_trigger))


def run_query(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def measures_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, MEASURES, "customerID")


def measure_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, LOGGED_MEASURES, "customerID")


def start_account_measures(
    accounts: DataFrame, table: ChangeLog, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-customer count, total and average over the account stream.

    No watermark: a late row still updates its customer. Update mode hands
    each micro-batch only the customers whose measures changed.
    """
    measures = (
        accounts.where(F.col("customerID").isNotNull())
        .groupBy("customerID")
        .agg(account_count_agg(), total_balance_agg())
        .withColumn("averageBalance", average_half_up("totalBalance", "numberAccounts"))
    )
    writer = (
        measures.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.writer())
    )
    return run_query(writer, available_now)


def start_measure_log(accounts: DataFrame, table: ChangeLog, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """A change log of per-customer count, total and latest arrival; compact it between runs."""
    measures = (
        accounts.where(F.col("customerID").isNotNull())
        .groupBy("customerID")
        .agg(account_count_agg(), total_balance_agg(), F.max("loaded_at").alias("last_loaded_at"))
    )
    writer = measures.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return run_query(writer.foreachBatch(table.writer()), available_now)


def start_account_summary(
    accounts: DataFrame, customers: DataFrame, table: ChangeLog, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """The customer account summary kept current as account rows stream in.

    The running measures live in the stored summary itself, not in the stream's
    state: each micro-batch replaces the rows of the customers it touches, and
    ``current_summary`` gives the whole summary after any of them. The checkpoint
    keeps the stream's progress; a micro-batch repeated after a stop starts from
    the summary before it. The distinct names are computed once.
    """
    names = table.stored_alike(customer_names(customers), "customer-names")
    writer = accounts.writeStream.option("checkpointLocation", checkpoint)
    return run_query(writer.foreachBatch(lambda batch, number: apply_batch(table, batch, names, number)), available_now)


def start_address_parse(addresses: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parsed addresses appended to a Parquet sink, row for row."""
    writer = (
        parse_addresses(addresses).writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, available_now)


def start_documents(
    addresses: DataFrame, summary: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Customer documents appended as address rows stream in, joined to the
    stored summary (a stream-static join: no state is kept)."""
    parsed = parse_addresses(addresses.where(F.col("customerID").isNotNull()))
    names = summary.select("customerID", "forename", "surname", "accounts")
    docs = parsed.join(names, "customerID", "inner").select(*DOCUMENT.fieldNames())
    writer = (
        docs.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, available_now)


def counted(grace_hours: int = 48) -> F.Column:
    """Whether a row counts toward its balance day: as_of is set, and loaded_at
    lies before the end of as_of's UTC day plus the grace period."""
    day_end = (utc_day_number(F.col("as_of")).cast("bigint") + 1) * DAY_MICROS
    return F.col("as_of").isNotNull() & (F.unix_micros("loaded_at") < day_end + grace_hours * 3_600_000_000)


class DailyTotals:
    """Row count and balance total per UTC balance day, each day stored once, when it closes.

    A day closes as soon as a row has arrived a grace period or more after its
    end. Rows come in loaded_at order, so every row that counts toward the day
    is there by then. ``progress`` holds the running totals of each day and, in a
    row without a day, the latest arrival; ``days`` holds the closed days.
    """

    def __init__(self, spark: SparkSession, path: str, grace_hours: int = 48):
        self.grace_hours = grace_hours
        self.progress = ChangeLog(spark, f"{path}/progress", DAY_PROGRESS, "day")
        self.days = ChangeLog(spark, f"{path}/days", DAILY_TOTALS, "day")

    def start(self, accounts: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Follow the account stream; its state is one row for each balance day."""
        counts = counted(self.grace_hours)
        day = F.when(counts, F.date_from_unix_date(utc_day_number(F.col("as_of"))))
        # Each row stands once for its day and once for the clock; tasks add both up before the exchange.
        totals = (
            accounts.select(F.explode(F.array_distinct(F.array(day, F.lit(None).cast("date")))).alias("day"), "balance", "loaded_at")
            .groupBy("day")
            .agg(F.count("*").alias("rows"), F.sum("balance").cast("bigint").alias("total_balance"), F.max("loaded_at").alias("arrived"))
        )
        writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        return run_query(writer.foreachBatch(self._follow), available_now)

    def _follow(self, changed: DataFrame, batch: int) -> None:
        self.progress.append(changed, batch)
        before, now = (self._clock(self.progress.latest(limit)) for limit in (batch, batch + 1))
        self.days.append(self._closing(self.progress.latest(batch + 1), before, now), batch)

    def _clock(self, progress: DataFrame) -> datetime.datetime | None:
        return progress.where("day IS NULL").agg(F.max("arrived")).first()[0]

    def _closing(self, progress: DataFrame, after: datetime.datetime | None, until: datetime.datetime | None) -> DataFrame:
        """Days that close later than ``after``, and by ``until`` if that is given."""
        closes = F.timestamp_seconds((F.unix_date("day") + 1) * 86_400 + self.grace_hours * 3_600)
        rows = progress.where("day IS NOT NULL")
        rows = rows if after is None else rows.where(closes > F.lit(after))
        return (rows if until is None else rows.where(closes <= F.lit(until))).select(*DAILY_TOTALS.fieldNames())

    def finish(self) -> DataFrame:
        """At the end of the feed, close the days still open; returns all days.

        Doing it again stores the same rows.
        """
        progress = self.progress.latest()
        self.days.append(self._closing(progress, self._clock(progress), None), END_OF_FEED)
        return self.days.latest()


# Number of the change that the end of a feed adds: after any micro-batch.
END_OF_FEED = 2**62


# What the streams' final tables equal, over the whole feeds (DuckDB).
ACCOUNT_STREAM_MEASURES_SQL = with_feeds(
    f"""
SELECT customerID, numberAccounts, totalBalance,
       {half_up_sql('totalBalance', 'numberAccounts')} AS averageBalance
FROM measures"""
)
MEASURE_LOG_SQL = with_feeds(
    """
SELECT customerID, count(accountID) AS numberAccounts, CAST(sum(balance) AS BIGINT) AS totalBalance, max(loaded_at) AS last_loaded_at
FROM acc WHERE customerID IS NOT NULL GROUP BY customerID"""
)
DAILY_BALANCE_TOTALS_SQL = with_feeds(
    """
SELECT CAST(as_of AS DATE) AS day, count(*) AS rows, CAST(sum(balance) AS BIGINT) AS total_balance
FROM acc
WHERE as_of IS NOT NULL
  AND epoch_us(loaded_at) < (floor(epoch_us(as_of) / 86400000000) + 3) * 86400000000
GROUP BY 1"""
)
