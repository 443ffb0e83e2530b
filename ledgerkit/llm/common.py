"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.workspace import scratch_path

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A stored table is broadcast only up to this many bytes; beyond it the same join shuffles.
BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Cuts the lineage so that a lost executor costs no recomputation, fixes
    whatever depends on how rows were dealt to tasks, and lets the optimizer
    plan with real sizes.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame) -> DataFrame:
    """A stored table marked for broadcast if its files are small enough."""
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def sampled_texts(rows: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of up to ``most`` distinct texts, the same ones in every run.

    Only hashes are sorted, so no task sees more texts than its share of the
    sample. A text with several labels comes once with each.
    """
    keyed = rows.select(F.xxhash64("text").alias("turn"), "text", label)
    chosen = keyed.select("turn").distinct().orderBy("turn").limit(most)
    return keyed.join(F.broadcast(chosen), "turn", "left_semi").dropDuplicates(["turn", label]).select("text", label)


def sampled_per_label(rows: DataFrame, label: str, most: int) -> DataFrame:
    """Like ``sampled_texts``, but every label has an equal share, and one text at least.

    What rare labels leave of their shares goes to the others.
    """
    keyed = rows.select(F.xxhash64("text").alias("turn"), "text", label)
    counts = keyed.select("turn", label).distinct().groupBy(label).count().orderBy("count", label).collect()
    shares, left = [], most
    for i, (value, count) in enumerate(counts):
        share = min(count, max(1, left // (len(counts) - i)))
        left -= share
        # Hashes are spread evenly, so the share's lowest ones are below this; only these are sorted.
        part = min(1.0, (share + 6 * share**0.5 + 10) / count)
        shares.append((value, share, min(int(part * 2**64) - 2**63, 2**63 - 1)))
    kind = rows.schema[label].dataType.simpleString()
    limits = rows.sparkSession.createDataFrame(shares, f"`{label}` {kind}, share long, last long")
    low = keyed.select("turn", label).join(F.broadcast(limits), label).where("turn <= last").distinct()
    place = F.row_number().over(Window.partitionBy(label).orderBy("turn"))
    chosen = low.withColumn("place", place).where("place <= share").select("turn", label)
    return keyed.join(F.broadcast(chosen), ["turn", label], "left_semi").dropDuplicates(["turn", label]).select("text", label)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is.

    ``lower`` is many times faster and does the same on pure ASCII text.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column, pattern: str = WORD) -> Column:
    """All matches of ``pattern``; no words for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    The optimizer may copy a column's definition into a lambda, which then
    computes it again for every element; a lambda's own variable is safe.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def ngram_hashes(hashes: Column, n: int) -> Column:
    """Hash of every ``n`` consecutive elements of an array of hashes."""
    if n == 1:
        return hashes
    return let(
        hashes,
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - n + 1, F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, n)]),
        ),
    )


def packed(rows: DataFrame) -> Column:
    """The whole input row in one column, so that no name can clash."""
    return F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")


def unpacked(rows: DataFrame, columns: Sequence[str], *added: str) -> DataFrame:
    """The packed row's columns, then the added ones, which replace columns of the same name."""
    taken = {a.lower() for a in added}
    kept = [F.col(f"row.`{c}`").alias(c) for c in columns if c.lower() not in taken]
    return rows.select(*kept, *added)


def running_totals(rows: DataFrame, order: Sequence[str], size: str) -> DataFrame:
    """Adds ``position`` (0, 1, ...), ``before`` (sum of ``size`` ahead) and ``overall`` (sum of all), in ``order``.

    Rows are dealt to tasks by range and stored with their range's number;
    each range needs only the totals of the ranges ahead of it, so no task
    sees more than one range. The row number breaks ties, so equal keys are
    spread over ranges too.
    """
    numbered = rows.withColumn("tie", F.monotonically_increasing_id())
    ranges = stored(numbered.repartitionByRange(*order, "tie").withColumn("range", F.spark_partition_id()), "ranges")
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy("range")
        .agg(F.count("*").alias("n"), F.sum(size).alias("total"))
        .select(
            "range",
            F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("first_position"),
            F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("first_before"),
            F.sum("total").over(Window.partitionBy()).alias("overall"),
        )
    )
    inside = Window.partitionBy("range").orderBy(*order, "tie").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("n", F.count("*").over(inside))
        .withColumn("total", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(F.broadcast(starts), "range")  # one row per task of the range exchange
        .withColumn("position", F.col("first_position") + F.col("n"))
        .withColumn("before", F.col("first_before") + F.col("total"))
        .drop("range", "tie", "n", "total", "first_position", "first_before")
    )
