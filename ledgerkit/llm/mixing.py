"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a number of words to contribute. Every document first gets
the whole copies that its source's target certainly allows. The rest is drawn
by Pareto order sampling: documents are ranked by their random odds divided by
their inclusion odds, and the front of that ranking is taken up to the words
still wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import packed, read_table, small_side, stored, unpacked, words

WEIGHTS = (5, 2, 1)  # repeating over the sources in code-point order
SHARE = 1.5  # words in the mix per word in the corpus
MOST_COPIES = 2
FULL_LENGTH = 100  # words from which a document has full inclusion odds
BINS = 4096  # of the ranking key, to find where each source's draw ends


def count_words(text: str = "text") -> Column:
    return F.size(words(F.col(text))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Words each source is to contribute; ``sizes`` has ``source`` and ``source_size``.

    Targets are shares by weight, limited to ``most`` times the source's size;
    the excess goes to the other sources by weight. With the sources sorted by
    limit per weight, the level that the unlimited ones reach is the highest
    of the levels found by taking 0, 1, 2, ... sources as limited.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    everyone = Window.partitionBy()
    ahead = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everyone) * share
    level = (total - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(ahead), F.lit(0))
    )
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.max("level").over(everyone))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def mix(
    rows: DataFrame,
    size: Column,
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
    odds: Column | None = None,
    seed: int = 17,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """``rows`` with ``copies`` (0 to ``most``), ``source_size`` and ``target``.

    ``size`` is a document's number of words and ``odds`` its relative
    inclusion odds (equal if left out). The words taken of a source miss its
    target by about half a document at most. The draw depends on ``key``,
    ``size`` and ``seed`` alone, so that reruns agree; rows that repeat a key
    are taken or left together. A null source is a source of its own, and a document
    without words is never taken. An empty table gives an empty result.
    """
    measures = {
        "key": F.col(f"`{key}`"),
        "source": F.col(f"`{source}`"),
        "size": size,
        "odds": F.lit(1.0) if odds is None else odds.cast("double"),
    }
    # The passes below need no texts; only the last one reads them again.
    measured = stored(rows.select(*[c.alias(name) for name, c in measures.items()]), "document-words")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    aims = small_side(stored(_with_draw(source_targets(sizes, weights, share, most)), "source-targets"))
    last = small_side(stored(_last_drawn(_ranked(measured, aims, seed)), "last-drawn"))
    drawn = _ranked(rows.select(packed(rows), *[c.alias(name) for name, c in measures.items()]), aims, seed).join(
        last.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left"
    )
    extra = F.coalesce((F.col("rank") <= F.col("last_rank")).cast("int"), F.lit(0))
    copies = F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0)
    return unpacked(drawn.withColumn("copies", copies), rows.columns, "copies", "source_size", "target")


def _with_draw(targets: DataFrame) -> DataFrame:
    """Splits each target into whole copies of the source and words still to draw."""
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return (
        targets.withColumn("whole", F.floor(ratio + 1e-9).cast("int"))
        .withColumn("wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("chance", F.coalesce(F.try_divide("wanted", "source_size"), F.lit(0.0)))
    )


def _ranked(rows: DataFrame, aims: DataFrame, seed: int) -> DataFrame:
    """Rows with their source's aims and their place in its Pareto order (null: not drawn)."""
    # 52 random bits, shifted by a half so that neither 0 nor 1 comes up.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "size"), 12) + 0.5) / float(1 << 52)
    inclusion_odds = F.col("odds") * F.col("chance") / (1 - F.col("chance"))
    rank = F.when((F.col("chance") > 0) & (F.col("size") > 0), F.try_divide(draw / (1 - draw), inclusion_odds))
    return (
        rows.join(aims.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("rank", rank)
    )


def _last_drawn(ranked: DataFrame) -> DataFrame:
    """Per source, the highest rank drawn: where the running words come nearest to those wanted.

    Word totals by bin of the rank show in which bin that is, so that only one
    bin's documents are put in order, however large the source.
    """
    binned = ranked.where("rank IS NOT NULL").withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS))
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    by_bin = Window.partitionBy("source").orderBy("bin")
    ends = small_side(
        stored(
            bins.withColumn("ahead", F.sum("words").over(by_bin) - F.col("words"))
            .withColumn("final", F.lead("bin").over(by_bin).isNull())
            .where("ahead < wanted AND (ahead + words >= wanted OR final)")
            .select(F.col("source").alias("of"), F.col("bin").alias("last_bin"), "ahead"),
            "last-bins",
        )
    )
    by_rank = Window.partitionBy("source").orderBy("rank")  # equal ranks are summed together
    inside = binned.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("last_bin")))
    reached = F.col("ahead") + F.sum("size").over(by_rank) - F.col("size") / 2
    # With no document of the last bin drawn, the ranking ends where that bin begins.
    return (
        inside.withColumn("drawn", reached <= F.col("wanted"))
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("drawn"), F.col("rank"))), F.min("rank") * (1 - 1e-12)).alias("last_rank"))
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", count_words().alias("size"))
    mixed = mix(stored(documents, "word-counts"), F.col("size"), odds=length_odds(F.col("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def length_odds(size: Column) -> Column:
    """Inclusion odds that fall in proportion to the length of texts below full length."""
    return F.least(size / FULL_LENGTH, F.lit(1.0))
