"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest k-gram hash of every run of consecutive
k-grams. Two texts that share a long enough span share that span's smallest
hash, so a join of fingerprints misses no such pair. Only documents that share
a fingerprint with a benchmark item are then compared window by window, which
extends each hit to every word that the two have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import let, lower_ascii, ngram_hashes, packed, read_table, small_side, stored, unpacked, words

# Letters, digits and everything beyond ASCII. Ranges spelled out, since a
# negated class of several ranges runs ten times slower.
ITEM_WORD = r"[0-9a-z\x80-\x{10FFFF}]+"
WINDOW = 13  # consecutive words that count as a copy of an item
GRAM = 6  # words of a k-gram, at most
LEAST_PERCENT = 5  # of a document's words, for it to count as contaminated


def _hashed_words(text: str) -> Column:
    return F.transform(words(lower_ascii(F.col(text)), ITEM_WORD), lambda w: F.xxhash64(w))


def _prints(hashes: Column, window: int) -> Column:
    """The fingerprints that any shared span of ``window`` words must share."""
    gram = min(GRAM, window)
    span = window - gram + 1
    if span == 1:
        return F.array_distinct(ngram_hashes(hashes, gram))
    smallest = lambda grams: F.transform(
        F.slice(grams, 1, F.greatest(F.size(grams) - span + 1, F.lit(0))),
        lambda x, i: F.least(x, *[F.get(grams, i + j) for j in range(1, span)]),
    )
    return F.array_distinct(let(ngram_hashes(hashes, gram), smallest))


def _each_length(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Fingerprints of every row, one per row, for each window length in use.

    Outer, since a plain explode would first filter by the array's size, and
    so compute the array twice.
    """
    each = F.array(*[F.struct(F.lit(n).alias("length"), _prints(F.col("hashes"), n).alias("of")) for n in lengths])
    return (
        rows.withColumn("each", F.explode_outer(each))
        .drop("hashes")
        .select("*", F.col("each.length").alias("length"), F.explode_outer("each.of").alias("print"))
        .drop("each")
    )


def find_copies(texts: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which texts contain windows of which items.

    ``texts`` has ``text``; ``items`` has ``item_id`` and ``text``. A window is
    ``window`` consecutive words of an item, or all words of a shorter one.
    Returns one row per distinct text with a hit: ``text_key`` (its MD5),
    ``n_hit`` (words inside a window) and ``items`` (sorted IDs as strings).
    Items without words or ID match nothing, nor do texts without words.
    """
    spark = texts.sparkSession
    hashed = items.select(F.col("item_id").cast("string").alias("item_id"), _hashed_words("text").alias("hashes"))
    hashed = stored(
        hashed.where("item_id IS NOT NULL AND size(hashes) > 0").withColumn("n", F.least(F.size("hashes"), F.lit(window))),
        "benchmark-words",
    )
    lengths = [r.n for r in hashed.select("n").distinct().orderBy("n").collect()]  # ``window`` values at most
    if not lengths:
        return spark.createDataFrame([], "text_key string, n_hit long, items array<string>")

    # Texts that share a fingerprint with an item ...
    prints = _each_length(hashed, lengths).where("length = n").select("length", "print").distinct()
    searched = texts.select(F.xxhash64("text").alias("text_hash"), _hashed_words("text").alias("hashes"))
    sharing = (
        _each_length(searched, lengths)
        .join(small_side(stored(prints, "benchmark-prints")), ["length", "print"], "left_semi")
        .select("text_hash")
        .distinct()
    )
    sharing = small_side(stored(sharing, "texts-sharing-prints"))

    # ... are compared with the items window by window.
    suspects = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .join(sharing, "text_hash", "left_semi")
        .select(F.md5("text").alias("text_key"), _hashed_words("text").alias("hashes"))
    )
    windows = _windows(hashed, lengths).where("length = n").select("length", "window_hash", "item_id").distinct()
    hits = stored(
        _windows(suspects, lengths)
        .join(small_side(stored(windows, "benchmark-windows")), ["length", "window_hash"])
        .select("text_key", "start", "length", "item_id")
        .distinct(),
        "benchmark-hits",
    )
    # Words inside any window: what each window adds past the end of those before it.
    before = Window.partitionBy("text_key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("start"), F.coalesce(F.max(F.col("start") + F.col("length")).over(before), F.lit(0)))
    covered = (
        hits.select("text_key", "start", "length")
        .distinct()
        .withColumn("added", F.greatest(F.col("start") + F.col("length") - reached, F.lit(0)))
        .groupBy("text_key")
        .agg(F.sum("added").alias("n_hit"))
    )
    found = hits.groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return covered.join(found, "text_key")


def _windows(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Every window of every row with its start, for each window length in use."""
    each = F.array(*[F.struct(F.lit(n).alias("length"), ngram_hashes(F.col("hashes"), n).alias("of")) for n in lengths])
    return (
        rows.withColumn("each", F.explode_outer(each))
        .select("*", F.posexplode_outer("each.of").alias("start", "window_hash"))
        .withColumn("length", F.col("each.length"))
        .drop("hashes", "each")
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A document is contaminated if it has a hit and at least ``percent`` of its
    words are hits. A null or empty text has no words and is clean. Existing
    columns of these names are replaced.
    """
    hits = small_side(stored(find_copies(docs.select("text"), items, window), "contaminated-texts"))
    marked = (
        docs.select(packed(docs), F.md5("text").alias("text_key"))
        .join(hits, "text_key", "left")
        .withColumn("n_words", F.size(words(lower_ascii(F.col("row.text")), ITEM_WORD)).cast("long"))
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
    )
    return unpacked(marked, docs.columns, "n_words", "n_hit", "items", "contaminated")


def contaminated_texts(docs: DataFrame, items: DataFrame, window: int = WINDOW, percent: int = LEAST_PERCENT) -> DataFrame:
    """Keys (MD5) of the texts that count as contaminated."""
    hits = small_side(stored(find_copies(docs.select("text"), items, window), "contaminated-texts"))
    return (
        docs.select("text", F.md5("text").alias("text_key"))
        .join(hits, "text_key")
        .where(100 * F.col("n_hit") >= percent * F.size(words(lower_ascii(F.col("text")), ITEM_WORD)))
        .select("text_key")
        .distinct()
    )


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it is copied from the benchmark, and from which items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return contamination(documents, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
