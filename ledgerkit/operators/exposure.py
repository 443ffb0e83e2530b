"""Deposits and overdrafts of groups of customers who hold accounts together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import group_labels


def group_exposure(accounts: DataFrame) -> DataFrame:
    """Per group of customers linked by joint accounts: its size, accounts, deposits and overdrafts.

    All owners of an account are in one group, so the account is counted with
    one of them, its smallest. What meets the groups is one row per owner, so a
    customer with very many accounts needs no more room there than any other.
    """
    owned = accounts.where("customerID IS NOT NULL")
    newest = F.max(F.struct("as_of", "loaded_at", (-F.col("balance").cast("long")).alias("minus")))
    held = (
        owned.where("accountID IS NOT NULL AND balance IS NOT NULL")
        .groupBy("accountID")
        .agg(F.min("customerID").alias("customerID"), (-newest["minus"]).alias("balance"))
        .groupBy("customerID")
        .agg(
            F.count("*").alias("accounts"),
            F.sum(F.greatest("balance", F.lit(0))).alias("deposits"),
            F.sum(F.least("balance", F.lit(0))).alias("overdrafts"),
        )
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return (
        group_labels(owned)
        .join(held, "customerID", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("customers"), total("accounts"), total("deposits"), total("overdrafts"))
    )
