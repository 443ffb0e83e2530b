"""Stored-table round trips over a feed folder: the summary written and read
back with its schema checked, overwrite semantics, single-file output.

Tables are written under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.customers import summarize
from ..schemas import ACCOUNT, SUMMARY
from ..sources.feeds import FeedFolder
from ..sources.parquet import read_parquet, write_parquet
from ..sources.workspace import scratch_path


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    feeds = FeedFolder(spark, folder)
    return summarize(feeds.account_records(), feeds.customer_records())


def parquet_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary, then read it back checked against the summary schema."""
    path = scratch_path(spark, "summary")
    write_parquet(_summary(spark, folder), path)
    return read_parquet(spark, path, SUMMARY)


def parquet_sink_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write all account rows, then only the overdrawn ones to the same path;
    the second write replaces the first."""
    accounts = FeedFolder(spark, folder).account_records()
    path = scratch_path(spark, "accounts")
    write_parquet(accounts, path)
    write_parquet(accounts.where(F.col("balance") < 0), path)
    return read_parquet(spark, path, ACCOUNT)


def parquet_sink_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary as exactly one Parquet data file and read it back."""
    path = scratch_path(spark, "summary-single")
    write_parquet(_summary(spark, folder), path, single_file=True)
    return read_parquet(spark, path, SUMMARY)
