"""Addresses whose extra parts push city and country out of their places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.address import split_address
from ..functions.text import trim_spaces
from ..sources.workspace import shared_folder

FIRST = 3  # part at which the city stands in an address of four parts


def repaired_addresses(addresses: DataFrame) -> DataFrame:
    """Address rows of more than four parts with the four parts that are meant.

    The city and country pairs of well-formed addresses tell where a longer one
    has its own: it is repaired if exactly one such pair stands in it, and later
    than usual. Each different text is looked up once. Known pairs and repairs are
    checkpointed, so that Spark joins plain tables and can split frequent values.
    """
    shared_folder(addresses.sparkSession)
    parts = F.transform(split_address("address"), trim_spaces)
    known = (
        addresses.select(parts.alias("parts"))
        .where("size(parts) = 4 AND parts[2] != '' AND parts[3] != ''")
        .select(F.col("parts")[2].alias("city"), F.col("parts")[3].alias("country"))
        .distinct()
        .checkpoint()
    )
    long_ones = addresses.select("addressID", "customerID", "address").where(F.size(F.split("address", ",", -1)) > 4)
    starts = F.explode(F.sequence(F.lit(FIRST), F.size("parts") - 1))
    pairs = (
        long_ones.select("address")
        .distinct()
        .select("address", parts.alias("parts"))
        .select("address", "parts", starts.alias("start"))
        .select("address", "start", F.element_at("parts", F.col("start")).alias("city"), F.element_at("parts", F.col("start") + 1).alias("country"))
    )
    repairs = (
        pairs.join(known, ["city", "country"])
        .groupBy("address")
        .agg(F.count("*").alias("places"), F.min("start").alias("start"))
        .where((F.col("places") == 1) & (F.col("start") > FIRST))
        .select("address", "start")
        .checkpoint()
    )
    return (
        long_ones.join(repairs, "address")
        .withColumn("parts", parts)
        .select(
            "addressID",
            "customerID",
            "address",
            F.col("parts")[0].alias("streetNumber"),
            F.array_join(F.slice("parts", 2, F.col("start") - 2), ", ").alias("streetName"),
            F.element_at("parts", F.col("start")).alias("city"),
            F.element_at("parts", F.col("start") + 1).alias("country"),
        )
    )
