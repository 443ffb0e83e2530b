"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ledgerkit.llm import collocations

SCHEMA = "lang string, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly_counted(rows, least, most, longest=5):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        ranked = []
        for p in found.keys() - covered:
            score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def invented_texts():
    """Made-up texts with set phrases, odd blanks, marks and letters."""
    draw = np.random.default_rng(2)
    filler = [f"w{i}" for i in range(12)] + ["Ünter", "naïve", "x y", "日本"]
    rows = [("en", None), ("en", ""), ("de", " .,; \n"), (None, "lone words " * 9), ("fr", "once only")]
    for i in range(300):
        words = list(draw.choice(filler, 25))
        words[3:3] = ["New", "York", "stock", "exchange"] if i % 2 else ["new\tyork,"]
        words[12:12] = ["over and over and over"] if i % 3 == 0 else []
        rows.append((["en", "de", None][i % 3], draw.choice([" ", "  "]).join(words) + draw.choice(["", ".", "!\r\n"])))
    return rows


def test_phrases_match_a_plain_count(spark):
    rows = invented_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, most in ((6, 2000), (40, 7)):
        got = sorted(tuple(r) for r in collocations.mine_collocations(docs, least=least, most=most).collect())
        assert got == plainly_counted(rows, least, most)
    assert {r[2] for r in got} & {"new york stock exchange"}


def test_shared_buckets_change_nothing(spark, monkeypatch):
    # Few buckets, so that phrases share them with others that became frequent sooner or later.
    rows = invented_texts()
    want = plainly_counted(rows, 10, 2000)
    for bits in (4, 8):
        monkeypatch.setattr(collocations, "BUCKET_BITS", bits)
        got = collocations.mine_collocations(spark.createDataFrame(rows, SCHEMA), least=10).collect()
        assert sorted(map(tuple, got)) == want


def test_stored_words_take_little_memory_and_come_back_in_runs(monkeypatch):
    monkeypatch.setattr(collocations, "TOKENS_STORED", 1000)
    monkeypatch.setattr(collocations, "TOKENS_AT_ONCE", 5000)
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 2000, "text": ["one two three four five six seven"] * 2000})
    every_word = collocations._packed(np.zeros(1 << collocations.BUCKET_BITS, np.uint8))
    stored = list(collocations._encode(every_word)(iter([texts])))
    words = 2000 * 8  # with the stop that ends each text
    assert sum(batch.nbytes for batch in stored) < 2 * words
    runs = list(collocations._token_runs(iter(stored)))
    assert sum(map(len, runs)) == words and max(map(len, runs)) < 5000 + 1000 + 8
    assert all(run[0] == 0 and (run != 0).sum() * 8 == len(run) * 7 for run in runs)


def test_counted_phrases_are_not_shuffled_again(spark):
    counts = collocations._ScanCounts(spark, least=8)
    for scan in ([(1, 2), (2, 3), (1, 1)], [(1, 1), (2, 2), (3, 9)], [(1, 4), (2, 2), (4, 1)]):
        counts.add(spark.createDataFrame(scan, collocations.PHRASE_COUNTS))
    for first, want in ((0, [(1, 8), (3, 9)]), (2, [])):
        reached = counts.reached(first)
        assert sorted(map(tuple, reached.collect())) == want
        assert "Exchange" not in reached._jdf.queryExecution().executedPlan().toString()


def test_no_documents_have_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_counts_are_exact(spark):
    row = spark.createDataFrame([(10**9 + 7, 10**10 + 19, 10**9 + 9, 10**9 + 21)], "a long, n long, l long, r long")
    score = row.select(collocations._score("a", "n", "l", "r")).first()[0]
    assert score == 1000 * (10**9 + 7) * (10**10 + 19) // ((10**9 + 9) * (10**9 + 21))
