"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds the words that labelled toxic documents have and clean ones
lack. Its terms form a trie; a Levenshtein automaton of each word found in the
texts walks that trie, so that a word one edit away from a term counts as that
term. A window around each hit tells quoted terms from used ones, and a
logistic regression over these counts gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import packed, read_table, sampled_texts, small_side, stored, unpacked

LETTERS = r"[^\W\d_]+"  # a word, for Python's re
JVM_LETTERS = r"\p{L}+"
LEAST_TOXIC_DOCUMENTS = 5
LEAST_RATIO = 20.0  # of a term's rate in toxic documents to that in clean ones
CHANCE_TERMS = 1.0  # terms that chance may add to the lexicon, on average, however many words are tested
LEAST_FUZZY_LENGTH = 5  # shorter terms must be spelled exactly
LEARN_ROWS = 20_000  # distinct labelled texts that the regression learns from, at most
CONTEXT = 60  # characters on either side of a hit in which quote marks count
KNOWN_WORDS = 500_000  # words whose term a task remembers, about
QUOTES = "\"“”„«»"


class FuzzyLexicon:
    """Weighted terms in a trie, searched with a Levenshtein automaton of distance 1."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        # One edit leaves one half of a term as it is, so terms are kept in a
        # trie for each half and each length that a word one edit away can have.
        self.tries: dict[tuple[str, int], dict] = {}
        for term in weights:
            if len(term) >= LEAST_FUZZY_LENGTH:
                middle = len(term) // 2
                for half in {term[:middle], term[middle:]}:
                    for length in range(len(term) - 1, len(term) + 2):
                        node = self.tries.setdefault((half, length), {})
                        for letter in term:
                            node = node.setdefault(letter, {})
                        node[""] = term

    def find(self, word: str) -> str | None:
        """The term that ``word`` is, or is one edit away from."""
        if word in self.weights:
            return word
        size = len(word)
        for n in range(max(2, (size - 1) // 2), size // 2 + 2):
            for half in (word[:n], word[-n:]):
                trie = self.tries.get((half, size))
                if trie and (term := self._walk(trie, word, {(0, 0)})):
                    return term
        return None

    def _walk(self, node: dict, word: str, states: set[tuple[int, int]]) -> str | None:
        # A state is (letters of the word consumed, edits made).
        if "" in node and any(len(word) - at + edits <= 1 for at, edits in states):
            return node[""]
        for letter, below in node.items():
            if letter:
                after = set()
                for at, edits in states:
                    if word[at : at + 1] == letter:
                        after.add((at + 1, edits))
                    if not edits:
                        after.add((at, 1))  # the word lacks this letter
                        if at < len(word):
                            after.add((at + 1, 1))  # another letter stands here
                            if word[at + 1 : at + 2] == letter:
                                after.add((at + 2, 1))  # one letter too many
                if after and (found := self._walk(below, word, after)):
                    return found
        return None


def text_features(text: str | None, lexicon: FuzzyLexicon, known: dict[str, str | None]) -> list[float]:
    """Counts that the regression scores: terms used, terms quoted, misspelled terms and their density.

    ``known`` remembers the words looked up so far.
    """
    lowered = (text or "").lower()
    found = re.findall(LETTERS, lowered)
    terms = set()
    for word in set(found):
        if word not in known:
            known[word] = lexicon.find(word)
        if known[word]:
            terms.add(word)
    if not terms:
        return [0.0, 0.0, 0.0, 0.0, 0.0]
    used, quoted, hits = {}, {}, 0
    for match in re.finditer(LETTERS, lowered):
        if match[0] not in terms:
            continue
        before = lowered[max(0, match.start() - CONTEXT) : match.start()]
        after = lowered[match.end() : match.end() + CONTEXT]
        inside = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
        term = known[match[0]]
        (quoted if inside else used)[term] = lexicon.weights[term]
        hits += 1
    misspelled = sum(word != known[word] for word in terms)
    return [sum(used.values()), sum(quoted.values()), float(misspelled), float(len(used)), float(np.log1p(100 * hits / len(found)))]


def _features(rows: DataFrame, weights: dict[str, float], keep: str) -> DataFrame:
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = FuzzyLexicon(weights)
        for batch in batches:
            known = {}
            yield pd.DataFrame({keep: batch[keep], "features": [text_features(t, lexicon, known) for t in batch["text"]]})

    kind = rows.schema[keep].dataType.simpleString()
    return rows.select(keep, "text").mapInPandas(of_batches, f"{keep} {kind}, features array<double>")


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights (log of the rate ratio) of the terms that mark toxic documents.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). Every distinct text counts
    once with each label, so that copies of one text do not make its words terms.
    The more words there are, the surer each must be, so chance adds no more terms
    to a large table than to a small one.
    """
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(JVM_LETTERS), F.lit(0)))
    texts = labelled.select(F.xxhash64("text").alias("text_key"), "toxic", found.alias("terms")).dropDuplicates(["text_key", "toxic"])
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}  # two rows
    spread = texts.select("toxic", F.explode("terms").alias("term"))
    counts = spread.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    ratio = ((F.col("toxic") + 0.5) / (size.get(1, 0) + 1)) / ((F.col("clean") + 0.5) / (size.get(0, 0) + 1))
    tested = stored(counts.where(F.col("toxic") + F.col("clean") >= LEAST_TOXIC_DOCUMENTS), "tested-words")
    # Chernoff's bound on the chance that a word's texts hold this many toxic ones.
    texts_with, share = F.col("toxic") + F.col("clean"), size.get(1, 0) / max(1, sum(size.values()))
    surprise = sum(
        F.when(F.col(c) > 0, F.col(c) * F.ln(F.col(c) / texts_with / expected)).otherwise(0.0)
        for c, expected in (("toxic", max(share, 1e-9)), ("clean", max(1 - share, 1e-9)))
    )
    sure = surprise >= float(np.log(max(1, tested.count()) / CHANCE_TERMS))
    terms = tested.where(F.col("toxic") >= LEAST_TOXIC_DOCUMENTS).where(sure).select("term", ratio.alias("ratio")).where(F.col("ratio") >= LEAST_RATIO)
    # A misspelled word counts as the first term that fits, so the strongest come first.
    return {r["term"]: float(np.log(r["ratio"])) for r in sorted(terms.collect(), key=lambda r: (-r["ratio"], r["term"]))}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression (the last one is the constant), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * len(y) * 0.01 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + (ridge * len(y) * 0.01 + 1e-6) * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w


def held_out(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a document is kept from learning: its ID's checksum falls into ``fold``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic.

    ``labelled`` has ``text`` and ``toxic``; rows with a null label teach
    nothing. Null and empty texts get the score of a text without any term.
    Without labels of both kinds every score is the share of toxic labels, or
    0. An existing column named score is replaced.
    """
    labelled = stored(labelled.where("toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity-labels")
    weights = learn_lexicon(labelled)
    sample = sampled_texts(labelled, "toxic", LEARN_ROWS)
    learned = _features(sample, weights, "toxic").toPandas()  # five numbers for each text learned from
    y = learned["toxic"].to_numpy(dtype=float)
    if len(set(y)) == 2:
        model = fit_logistic(np.array(learned["features"].tolist()), y)
    else:
        share = float(y.mean()) if len(y) else 0.0
        model = np.array([0.0] * 5 + [30.0 * (2 * share - 1)])

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = FuzzyLexicon(weights)
        known: dict[str, str | None] = {}
        for texts in batches:
            if len(known) > KNOWN_WORDS:
                known.clear()
            x = np.array([text_features(t, lexicon, known) for t in texts]).reshape(-1, 5)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ model[:-1] + model[-1], -30, 30))))

    score = F.pandas_udf(scores, "double")
    return unpacked(docs.select(packed(docs), score(F.col("text")).alias("score")), docs.columns, "score")


def labelled_texts(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` with their toxicity labels, without the held-out fold."""
    labels = stored(read_table(spark, folder, "labels").where(~held_out(5, 0)).select("doc_id", "toxic"), "labels")
    return docs.select("doc_id", "text").join(small_side(labels), "doc_id").select("text", "toxic")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, labelled_texts(spark, folder, docs)).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
