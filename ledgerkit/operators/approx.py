"""Approximate statistics from mergeable sketches.

Each sketch (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) is built per task and merged after one small exchange, so its
memory is fixed by the accuracy setting rather than by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .addresses import place_columns

# HyperLogLog++ relative standard deviation. Per-group sketches use 1%
# (2^14 registers, about 12 KiB each, well inside a 5% bound); the single
# whole-feed sketch asks for 0.7% (2^15 registers, 0.61% expected error),
# keeping a 2% bound more than three standard errors away.
DISTINCT_RSD = 0.01
GLOBAL_DISTINCT_RSD = 0.007
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_account_ids(accounts: DataFrame) -> DataFrame:
    """One row: estimated number of distinct non-null account IDs."""
    return accounts.agg(F.approx_count_distinct("accountID", GLOBAL_DISTINCT_RSD).alias("accounts"))


def distinct_customers_by_country(addresses: DataFrame) -> DataFrame:
    """Per address country (trimmed part 4): estimated distinct customers."""
    return (
        place_columns(addresses)
        .groupBy("country")
        .agg(F.approx_count_distinct("customerID", DISTINCT_RSD).alias("customers"))
    )


def total_balance_quantiles(totals: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """``(q, value)``: approximate quantiles of per-customer totals; every
    value is one of the actual totals."""
    qs = F.percentile_approx("totalBalance", list(quantiles), QUANTILE_ACCURACY)
    return (
        totals.where(F.col("totalBalance").isNotNull())
        .agg(qs.alias("v"))
        .select(F.posexplode("v").alias("i", "value"))
        .select(F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1).alias("q"), "value")
    )


def frequent_cities(addresses: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities (trimmed part 3) holding at least ``share`` of the address rows
    that have a city, with their row counts.

    Counts are exact: a grouped count is pre-aggregated in every task, so it
    costs no more than a frequency sketch, and the row total is a scalar
    subquery rather than a driver round trip.
    """
    cities = place_columns(addresses).where(F.col("city").isNotNull()).select("city")
    total = cities.select(F.count(F.lit(1))).scalar()
    return (
        cities.groupBy("city")
        .agg(F.count(F.lit(1)).alias("addresses"))
        .where(F.col("addresses") >= F.lit(share) * total)
    )
