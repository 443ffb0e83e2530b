"""The names each customer has had, with the period in which each was valid.

The history is stored as a change log: a delivery writes the periods of the
customers it names again and leaves all others alone. A period is stored with
the first and the last time its name was delivered; where it ends follows from
the next one. Deliveries come in loaded_at order, so whatever is older than the
last stored sighting of a customer is a repeat and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.changelog import ChangeLog

NAME = ("forename", "surname")
PERIODS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("customerID", *NAME)]
    + [T.StructField(c, T.TimestampType()) for c in ("valid_from", "last_seen")]
)


def stored_history(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, PERIODS, "customerID")


def apply_delivery(history: ChangeLog, customers: DataFrame, delivery: int) -> None:
    """Extend the history by typed customer rows with their loaded_at."""
    delivered = customers.where(F.col("customerID").isNotNull()).select("customerID", *NAME, F.col("loaded_at").alias("seen"))
    known = history.latest(delivery).join(delivered.select("customerID").distinct(), "customerID", "left_semi")
    sightings = known.select("customerID", *NAME, F.explode(F.array("valid_from", "last_seen")).alias("seen"), "last_seen")
    by_customer = Window.partitionBy("customerID")
    # Of several names at one moment the smallest counts, nulls last.
    order = F.struct(*[part for c in NAME for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    names = (
        sightings.unionByName(delivered, allowMissingColumns=True)
        .withColumn("stored", F.max("last_seen").over(by_customer))
        .where("last_seen IS NOT NULL OR stored IS NULL OR seen >= stored")
        .groupBy("customerID", "seen")
        .agg(F.min(order).alias("name"))
    )
    in_order = by_customer.orderBy("seen")
    changed = ~F.col("name").eqNullSafe(F.lag("name").over(in_order))
    periods = (
        names.withColumn("changed", changed.cast("int"))
        .withColumn("period", F.sum("changed").over(in_order))
        .groupBy("customerID", "period", "name")
        .agg(F.min("seen").alias("valid_from"), F.max("seen").alias("last_seen"))
    )
    history.append(periods.select("customerID", "name.forename", "name.surname", "valid_from", "last_seen"), delivery)


def read_history(history: ChangeLog) -> DataFrame:
    """``customerID, forename, surname, valid_from, valid_to``; the open period has no end."""
    following = F.lead("valid_from").over(Window.partitionBy("customerID").orderBy("valid_from"))
    return history.latest().select("customerID", *NAME, "valid_from", following.alias("valid_to"))
