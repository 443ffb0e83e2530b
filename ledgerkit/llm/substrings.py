"""Removal of passages that an earlier document already has.

Rabin-Karp hashes cover every window of a fixed number of words. Windows that
share their smallest k-gram are consecutive and are counted as one span first:
a span seen in an earlier document settles all its windows. Only where spans
around one k-gram differ are the single windows counted. Repeated windows then
merge into the intervals to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, packed, read_table, small_side, stored, unpacked, words

WINDOW = 50  # words
GRAM = 10  # words of the k-grams that bind windows into spans
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """The same values with their bits spread evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """Hashes of any span of a sequence of word hashes, from running sums."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        power = np.cumprod(np.full(n + 1, BASE, np.uint64))
        self.back = np.cumprod(np.full(n + 1, INVERSE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.astype(np.uint64) * power[:n])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def window_spans(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their smallest k-gram: its hash, the run's hash, first window, windows."""
    rolling, gram = RollingHash(hashes), min(GRAM, window)
    at = np.arange(len(hashes) - gram + 1)
    grams = rolling.of(at, at + gram)
    lowest = sliding_window_view(grams, window - gram + 1).argmin(1)
    lowest += np.arange(len(lowest))
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    count = np.diff(first, append=len(lowest))
    whole = rolling.of(first, first + count - 1 + window)
    return grams[lowest[first]], mixed(whole + count.astype(np.uint64) * np.uint64(BASE)), first, count


def _spans_of(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [window_spans(np.asarray(h, np.int64).view(np.uint64), window) for h in batch["hashes"]]
            sizes = [len(f[0]) for f in found]
            if sum(sizes):
                gram, span, first, count = (np.concatenate([f[i] for f in found]) for i in range(4))
                yield pd.DataFrame(
                    {
                        "id": np.repeat(batch["id"].to_numpy(), sizes),
                        "text_key": np.repeat(batch["text_key"].to_numpy(), sizes),
                        "gram": gram.view(np.int64),
                        "span": span.view(np.int64),
                        "first": first.astype(np.int32),
                        "count": count.astype(np.int32),
                    }
                )

    return run


def _windows_of(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for id_, key, hashes, runs in zip(batch["id"], batch["text_key"], batch["hashes"], batch["runs"]):
                starts = np.concatenate([np.arange(r["first"], r["first"] + r["count"]) for r in runs])
                found = RollingHash(np.asarray(hashes, np.int64).view(np.uint64)).of(starts, starts + window)
                yield pd.DataFrame({"id": id_, "text_key": key, "window": found.view(np.int64), "first": starts.astype(np.int32)})

    return run


def repeated_intervals(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document (``id``, ``text_key``), ``cuts``: intervals [first, last) of words seen in a smaller ID."""
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("text_key"),
        F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"),
    )
    long_texts = texts.where(F.size("hashes") >= window)
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = stored(
        long_texts.mapInPandas(
            _spans_of(window), f"id {kind}, text_key long, gram long, span long, first int, count int"
        ),
        "window-spans",
    )
    firsts = stored(spans.groupBy("span").agg(F.min("id").alias("first_id"), F.min("gram").alias("of_gram")), "first-spans")
    differing = firsts.groupBy("of_gram").count().where("count > 1").select(F.col("of_gram").alias("gram"))
    judged = stored(spans.join(firsts.drop("of_gram"), "span").withColumn("repeated", F.col("id") > F.col("first_id")), "judged-spans")
    whole = judged.where("repeated").select("id", "text_key", "first", (F.col("first") + F.col("count") - 1 + window).alias("last"))

    # A span's first document stands for all its copies when windows are counted singly.
    open_spans = judged.where("NOT repeated").join(small_side(stored(differing, "differing-grams")), "gram", "left_semi")
    runs = stored(open_spans.groupBy("id", "text_key").agg(F.collect_set(F.struct("first", "count")).alias("runs")), "open-spans")
    windows = stored(
        texts.join(small_side(runs), ["id", "text_key"]).mapInPandas(
            _windows_of(window), f"id {kind}, text_key long, window long, first int"
        ),
        "single-windows",
    )
    first_windows = windows.groupBy("window").agg(F.min("id").alias("first_id"))
    single = windows.join(first_windows, "window").where("id > first_id").select(
        "id", "text_key", "first", (F.col("first") + window).alias("last")
    )
    cuts = whole.unionByName(single).groupBy("id", "text_key")
    return stored(cuts.agg(F.collect_set(F.struct("first", "last")).alias("cuts")), "repeated-intervals")


def _kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    word = re.compile(WORD)
    for texts, cuts in batches:
        rows = []
        for text, found in zip(texts, cuts):
            split = word.findall(text or "")
            if found is not None and len(found):
                keep = np.ones(len(split), bool)
                for cut in found:
                    keep[cut["first"] : cut["last"]] = False
                rows.append((len(split), int((~keep).sum()), " ".join(np.array(split, dtype=object)[keep])))
            else:
                rows.append((len(split), 0, " ".join(split)))
        yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of ``window`` words that also starts in
    a document with a smaller ID. Null texts have no words; documents with a
    null ID lose nothing and take nothing from others. Existing columns of the
    new names are replaced.
    """
    cuts = small_side(repeated_intervals(docs.select("doc_id", "text"), window))
    kept = F.pandas_udf(_kept, "n_words long, n_removed long, kept_text string")
    marked = (
        docs.select(packed(docs), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
        .join(cuts, ["id", "text_key"], "left")
        .select("row", kept(F.col("row.text"), F.col("cuts")).alias("kept"))
        .select("row", "kept.*")
    )
    return unpacked(marked, docs.columns, "kept_text", "n_words", "n_removed")


def dedup_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words it loses, and a checksum of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
