"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerkit.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def truly_nearest(ids, vectors, query, count):
    scores = vectors @ vectors[query]
    scores[query] = -np.inf
    return ids[np.lexsort((ids, -scores))[: min(count, len(ids) - 1)]]


def search(spark, rows, nearest=10):
    table = spark.createDataFrame([(i, v, "kept apart") for i, v in rows], SCHEMA)
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, nearest).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return found


def test_neighbours_of_vectors_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)  # several shards and blocks
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 24))
    vectors = (centres[draw.integers(0, 30, 2000)] + draw.normal(size=(2000, 24)) * 0.5) * draw.uniform(0.5, 2, (2000, 1))
    vectors = vectors.astype(np.float32)
    vectors[500:540] = vectors[500]  # equal vectors
    found = search(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    exact, ids = vectors.astype(float), np.arange(2000)
    assert sorted(found) == list(range(0, 2000, 20))
    hits = 0
    for query, rows in found.items():
        assert [rank for rank, _, _ in rows] == list(range(1, 11))
        assert query not in [i for _, i, _ in rows]
        assert np.allclose([s for _, _, s in rows], exact[[i for _, i, _ in rows]] @ exact[query], rtol=1e-12)
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
        hits += len({i for _, i, _ in rows} & set(truly_nearest(ids, exact, query, 10)))
    assert hits / 1000 >= 0.9


def test_vectors_that_cannot_be_compared_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (20, None), (40, [0.0, 0.0]), (60, [float("nan"), 1.0])]
    rows += [(80, [float("inf"), 1.0]), (100, [None, 1.0]), (120, []), (140, [1.0, 1.0, 1.0]), (None, [1.0, 1.0]), (3, [2.0, 0.0])]
    assert search(spark, rows) == {0: [(1, 2, 2.0), (2, 3, 2.0), (3, 1, 0.5)]}


def test_empty_table_and_single_vector(spark):
    assert search(spark, []) == {}
    assert search(spark, [(0, [1.0, 2.0])]) == {}


def test_the_index_finds_every_code_within_the_radius():
    codes = np.random.default_rng(4).integers(0, 256, (3000, neighbours.PARTS), np.uint8)
    index = neighbours.MultiIndex(codes)
    for radius in (0, 7, 20, 27):
        apart = np.unpackbits(codes ^ codes[5], axis=1).sum(1)
        assert index.within(codes[5], radius).tolist() == np.flatnonzero(apart <= radius).tolist()
