"""Language identification with a byte-level convolutional network.

Filters of several widths slide over the UTF-8 bytes of a fixed-length window;
each filter's highest response goes into a softmax over the languages. A text
is cut into such windows from start to end, and its windows' probabilities are
averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import packed, read_table, sampled_per_label, unpacked
from .toxicity import held_out

WINDOW = 192  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
LEARN_ROWS = 2_000  # distinct texts that the network learns from, at most
LEARN_WINDOWS = 4  # of each of them
EPOCHS = 12
BLOCK = 2_048  # windows in memory at a time
UNKNOWN = "und"


class ByteNetwork:
    """A filter of width w is w tables of one weight per byte value."""

    def __init__(self, labels: list[str], seed: int = 5):
        draw = np.random.default_rng(seed)
        self.labels = labels
        self.tables = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype("float32") for w in WIDTHS]
        self.out = draw.normal(0, 0.3, (FILTERS * len(WIDTHS), len(labels))).astype("float32")
        self.bias = np.zeros(len(labels), "float32")

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's highest response in each window, and where it was."""
        tops, places = [], []
        for table in self.tables:
            n = x.shape[1] - len(table) + 1
            response = table[0][x[:, :n]]
            for j in range(1, len(table)):
                response += table[j][x[:, j : j + n]]
            place = response.argmax(1)
            places.append(place)
            tops.append(np.take_along_axis(response, place[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(tops, 1), 0), places

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        logits = self.pooled(x)[0] @ self.out + self.bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)

    def fit(self, x: np.ndarray, y: np.ndarray, rate: float = 0.01, seed: int = 6) -> None:
        """Adam on the cross-entropy; only the place of the highest response learns."""
        params = [*self.tables, self.out, self.bias]
        means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        draw = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 128)):
                part, step = x[rows], step + 1
                top, places = self.pooled(part)
                logits = top @ self.out + self.bias
                error = np.exp(logits - logits.max(1, keepdims=True))
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (top > 0)
                slopes = []
                for k, (table, place) in enumerate(zip(self.tables, places)):
                    slope, own = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(table)):
                        np.add.at(slope[j], (np.take_along_axis(part, place + j, 1), np.arange(FILTERS)[None]), own)
                    slopes.append(slope)
                for p, g, m, v in zip(params, [*slopes, top.T @ error, error.sum(0)], means, squares):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def windows_of(text: str) -> np.ndarray:
    """The text's bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


def learning_windows(texts: pd.Series) -> pd.Series:
    """Up to ``LEARN_WINDOWS`` windows spread over each whole text, one after another."""

    def spread(text: str) -> bytes:
        cut = windows_of(text)
        places = np.linspace(0, len(cut) - 1, min(len(cut), LEARN_WINDOWS)).astype(int)
        return cut[places].tobytes()

    return texts.map(spread)


def train(rows: pd.DataFrame) -> ByteNetwork:
    """A network fitted on columns windows (as bytes, end to end) and lang."""
    rows = rows.sort_values(["windows", "lang"])  # the order that rows arrive in has no influence
    labels = sorted(rows["lang"].unique())
    x = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in rows["windows"]]
    y = np.repeat([labels.index(lang) for lang in rows["lang"]], [len(w) for w in x])
    network = ByteNetwork(labels)
    if len(y):
        network.fit(np.concatenate(x), y)
    return network


def _predict(texts: pd.Series, network: ByteNetwork) -> pd.DataFrame:
    """Language and probability of each text; a block of windows may span texts and texts may span blocks."""
    sums, counts = np.zeros((len(texts), len(network.labels))), np.ones(len(texts))
    block, owners, waiting = [], [], 0

    def flush() -> None:
        if block:
            owner = np.concatenate(owners)
            np.add.at(sums, owner, network.probabilities(np.concatenate(block)))
        block.clear()
        owners.clear()

    for i, text in enumerate(texts):
        if not isinstance(text, str) or not any(map(str.isalpha, text)):
            counts[i] = 0
            continue
        cut = windows_of(text)
        counts[i] = len(cut)
        for start in range(0, len(cut), BLOCK):
            piece = cut[start : start + BLOCK]
            block.append(piece)
            owners.append(np.full(len(piece), i))
            waiting += len(piece)
            if waiting >= BLOCK:
                flush()
                waiting = 0
    flush()
    means = sums / np.maximum(counts, 1)[:, None]
    named = np.array(network.labels, dtype=object)[means.argmax(1)]
    return pd.DataFrame({"lang_pred": np.where(counts > 0, named, UNKNOWN), "score": np.where(counts > 0, means.max(1), 0.0)})


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    ``labelled`` has ``text`` and ``lang``; up to ``LEARN_ROWS`` of its texts are
    learned from, some of every language. Null texts and texts without a letter are ``und`` with score
    0, as is everything if nothing is labelled. Existing columns of the new
    names are replaced.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sample = sampled_per_label(usable, "lang", LEARN_ROWS)
    rows = sample.select(F.pandas_udf(learning_windows, "binary")("text").alias("windows"), "lang").toPandas()
    if rows.empty:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    network = train(rows)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _predict(texts, network)

    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col("text")).alias("found")
    named = docs.select(packed(docs), found).select("row", "found.lang_pred", "found.score")
    return unpacked(named, docs.columns, "lang_pred", "score")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as its text tells it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify_language(docs.select("doc_id", "text"), docs.where(~held_out(4, 2))).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"
    )
