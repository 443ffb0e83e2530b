"""Changes between full lists that are delivered again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def address_changes(addresses: DataFrame) -> DataFrame:
    """Addresses that a customer gained or lost from one delivery to the next.

    All rows with one loaded_at are a delivery, and deliveries are numbered in
    order. A (customer, address) pair was added where a run of consecutive
    numbers starts, and removed after the number where one ends; so each pair's
    own numbers tell all its changes, and no delivery is joined to another. What
    the first list holds was not added, and what the last one holds not removed.
    """
    in_order = Window.orderBy("loaded_at")
    # One row for each delivery, however long the lists are.
    deliveries = addresses.select("loaded_at").distinct().select(
        "loaded_at", F.row_number().over(in_order).alias("number"), F.lead("loaded_at").over(in_order).alias("next_at")
    )
    held = (
        addresses.where((F.col("customerID") != "") & (F.col("address") != ""))
        .select("customerID", "address", "loaded_at")
        .distinct()
        .join(F.broadcast(deliveries), "loaded_at")
    )
    of_pair = Window.partitionBy("customerID", "address").orderBy("number")
    starts = F.coalesce(F.lag("number").over(of_pair), F.lit(0)) != F.col("number") - 1
    ends = F.coalesce(F.lead("number").over(of_pair), F.lit(0)) != F.col("number") + 1
    change = lambda when, at, name: F.when(when, F.struct(F.col(at).alias("delivered_at"), F.lit(name).alias("change")))
    changes = F.array(
        change(starts & (F.col("number") > 1), "loaded_at", "added"), change(ends & F.col("next_at").isNotNull(), "next_at", "removed")
    )
    return (
        held.select("customerID", "address", F.array_compact(changes).alias("changes"))
        .select("customerID", "address", F.explode("changes").alias("found"))
        .select("customerID", "found.delivered_at", "address", "found.change")
    )
