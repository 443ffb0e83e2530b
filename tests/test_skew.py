"""A hot owner holding a third of the account rows: aggregates pre-aggregate
it before the exchange, and the row-level account/customer join splits its
partition (adaptive skew-join handling) instead of sending it to one task.

The rows are made up for the test; thresholds are lowered so a small input
counts as skewed.
"""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.customers import accounts_with_owners, summarize

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture()
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _feeds(spark, n=30_000):
    ids = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 997).cast("string"))).alias("customerID"),
        F.concat(F.lit("A"), F.col("id").cast("string")).alias("accountID"),
        (F.col("id") % 50).cast("int").alias("balance"),
    )
    customers = spark.range(997).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("customerID"))
    customers = customers.unionByName(spark.createDataFrame([("HOT",)], "customerID string")).select(
        "customerID", F.lit("F").alias("forename"), F.lit("S").alias("surname")
    )
    return ids, customers


def _final_plan(df) -> str:
    df.collect()  # small test input; runs this DataFrame's own plan
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_row_join_splits_the_hot_owner(spark, skew_conf):
    accounts, customers = _feeds(spark)
    joined = accounts_with_owners(accounts, customers)
    assert joined.count() == 30_000
    plan = _final_plan(joined)
    assert "isFinalPlan=true" in plan
    assert "skew=true" in plan


def test_summary_pre_aggregates_the_hot_owner(spark, skew_conf):
    accounts, customers = _feeds(spark)
    summary = summarize(accounts, customers)
    hot = summary.where("customerID = 'HOT'").first()
    assert hot["numberAccounts"] == 10_000 and len(hot["accounts"]) == 10_000
    plan = _final_plan(summary)
    assert "partial_count" in plan and "partial_sum" in plan
