"""Alerts for customers whose total balance falls below zero while account rows stream in.

Rows come in loaded_at order, but a micro-batch may end between rows of the same
moment. A moment is therefore judged once a later row has arrived, or at the end
of the feed, and the result doesn't depend on how the rows are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.reference_sql import with_feeds
from ..sources.changelog import ChangeLog
from ..sources.workspace import shared_folder
from .jobs import END_OF_FEED, run_query

ALERTS = T.StructType(
    [T.StructField("customerID", T.StringType()), T.StructField("alerted_at", T.TimestampType()), T.StructField("total_balance", T.LongType())]
)
# A customer's total before its latest moment, that moment, and what it added.
# The row without a customer holds the latest moment of the feed.
TOTALS = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("before", T.LongType()),
        T.StructField("moment", T.TimestampType()),
        T.StructField("added", T.LongType()),
    ]
)


def running_totals(moves: DataFrame) -> DataFrame:
    """``moves`` (customerID, before, moment, added) with ``before`` as the total ahead of each moment.

    Only a customer's first move brings a total along. Hours are added up first
    and moments within their hour, so that a customer with very many moments is
    spread over many tasks.
    """
    moves = moves.withColumn("hour", F.floor(F.unix_micros("moment") / 3_600_000_000))
    step = F.col("before") + F.col("added")
    hours = moves.groupBy("customerID", "hour").agg(F.sum(step).alias("step"))
    ahead = F.sum("step").over(Window.partitionBy("customerID").orderBy("hour")) - F.col("step")
    within = F.sum(step).over(Window.partitionBy("customerID", "hour").orderBy("moment"))
    return (
        moves.withColumn("within", within)
        .join(hours.select("customerID", "hour", ahead.alias("ahead")), ["customerID", "hour"])
        .select("customerID", (F.col("ahead") + F.col("within") - F.col("added")).alias("before"), "moment", "added")
    )


def fallen(totals: DataFrame) -> DataFrame:
    """The moments at which a total falls below zero."""
    total = F.col("before") + F.col("added")
    return totals.where((F.col("before") >= 0) & (total < 0)).select("customerID", F.col("moment").alias("alerted_at"), total.alias("total_balance"))


class OverdraftAlerts:
    """Alerts under ``path``; progress and running totals stay in the folder ``checkpoint``.

    Both are stored by micro-batch, and one repeated after a stop replaces itself,
    so no alert is lost or repeated.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint.rstrip("/")
        self.alerts = ChangeLog(spark, path, ALERTS, "customerID", "alerted_at")
        self.totals = ChangeLog(spark, f"{self.checkpoint}/totals", TOTALS, "customerID")

    def start(self, accounts: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Follow the account stream."""
        shared_folder(self.spark)
        writer = accounts.select("customerID", "balance", "loaded_at").writeStream
        return run_query(writer.option("checkpointLocation", f"{self.checkpoint}/stream").foreachBatch(self._follow), available_now)

    def _clock(self, totals: DataFrame) -> int | None:
        """The latest moment of the feed, in microseconds."""
        return totals.where("customerID IS NULL").agg(F.max(F.unix_micros("moment"))).first()[0]

    def _follow(self, rows: DataFrame, batch: int) -> None:
        stored = self.totals.latest(batch)
        before = self._clock(stored)
        # Rows without a customer or balance move the clock alone.
        owner = F.when(F.col("balance").isNotNull(), F.col("customerID"))
        added = (
            rows.groupBy(owner.alias("customerID"), F.col("loaded_at").alias("moment"))
            .agg(F.coalesce(F.sum("balance"), F.lit(0)).alias("added"))
            .checkpoint()
        )
        now = max(filter(None, [before, added.agg(F.max(F.unix_micros("moment"))).first()[0]]), default=None)
        if now is None:
            return
        moves = added.where("customerID IS NOT NULL").select("customerID", F.lit(0).cast("long").alias("before"), "moment", "added")
        moment = F.unix_micros("moment")
        touched = moves.select("customerID").distinct().withColumn("touched", F.lit(True))
        # Totals of customers with new rows, and those whose latest moment is still to be judged.
        open_ones = stored.join(touched, "customerID", "left").where(F.col("touched") | (moment == F.lit(before))).where("customerID IS NOT NULL")
        moves = open_ones.select(*TOTALS.fieldNames()).unionByName(moves).groupBy("customerID", "moment")
        totals = running_totals(moves.agg(F.sum("before").alias("before"), F.sum("added").alias("added"))).checkpoint()
        judged = totals.where(moment < now)
        self.alerts.append(fallen(judged if before is None else judged.where(moment >= before)), batch)
        latest = totals.groupBy("customerID").agg(F.max(F.struct("moment", "before", "added")).alias("last")).select("customerID", "last.*")
        clock = self.spark.range(1).select(
            F.lit(None).cast("string").alias("customerID"), F.timestamp_micros(F.lit(now)).alias("moment"), F.lit(0).alias("before"), F.lit(0).alias("added")
        )
        self.totals.append(latest.unionByName(clock), batch)

    def finish(self) -> DataFrame:
        """At the end of the feed, judge its last moment too; returns all alerts."""
        totals = self.totals.latest()
        last = totals.where("customerID IS NOT NULL").where(F.unix_micros("moment") == F.lit(self._clock(totals)))
        self.alerts.append(fallen(last), END_OF_FEED)
        return self.alerts.latest()


# What all alerts equal, over the whole feed (DuckDB).
OVERDRAFT_ALERTS_SQL = with_feeds(
    """,
steps AS (SELECT customerID, loaded_at, sum(balance) AS added FROM acc WHERE customerID IS NOT NULL AND balance IS NOT NULL GROUP BY ALL),
totals AS (SELECT *, sum(added) OVER (PARTITION BY customerID ORDER BY loaded_at) AS total FROM steps)
SELECT customerID, loaded_at AS alerted_at, CAST(total AS BIGINT) AS total_balance FROM totals WHERE total < 0 AND total - added >= 0"""
)
