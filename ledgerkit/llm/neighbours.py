"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: signs after a rotation learned so that the codes
keep as much of the vectors as possible. Each code is cut into substrings, and
each substring has an index of its own. Two codes that differ in at most r bits
differ in at most r / (number of substrings) bits in one substring at least, so
that looking up all substrings that near finds every code within r bits. What is
found is ranked by the vectors themselves.

The index is dealt into shards of bounded size. Every block of queries looks
through every shard, and only the nearest of each shard leave it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored

NEAREST = 20
PARTS = 8  # substrings of a code, 8 bits each
BITS = 8 * PARTS
SAMPLE = 10_000  # vectors that the rotation and the radius are learned from, at most
SAMPLE_QUERIES = 500
COVERED = 0.97  # share of the sample's true neighbours that the radius takes in
TURNS = 30  # of fitting the rotation
SHARD_ROWS = 65_536
BLOCK_QUERIES = 512
FOUND = "query_id long, vec_id long, score double"

ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
APART = ONES[np.arange(256)[:, None] ^ np.arange(256)[None, :]]  # differing bits of any two bytes


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null or zero, and all of its parts finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_rotation(vectors: np.ndarray) -> np.ndarray:
    """A (dimensions, BITS) matrix whose outputs lie near their own signs (iterative quantization)."""
    draw = np.random.default_rng(5)
    _, _, axes = np.linalg.svd(vectors, full_matrices=False)
    frame = axes[:BITS].T
    if frame.shape[1] < BITS:  # more bits than dimensions: further directions at random
        more = draw.normal(size=(vectors.shape[1], BITS - frame.shape[1]))
        frame = np.hstack([frame, more / np.linalg.norm(more, axis=0)])
    projected = vectors @ frame
    turn, _ = np.linalg.qr(draw.normal(size=(BITS, BITS)))
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return frame @ turn


def codes_of(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of PARTS bytes for each vector."""
    return np.ascontiguousarray(np.packbits(vectors @ rotation > 0, axis=1))


def level_norms(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more dimension that brings all to one length.

    With a 0 there in the query, the largest inner product is then the smallest angle.
    """
    spare = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, spare])


def learn_radius(sample: np.ndarray, rotation: np.ndarray, longest: float, nearest: int) -> int:
    """The number of differing bits within which the sample's true neighbours lie.

    Neighbours in the whole table are nearer than those in a sample, so that no
    smaller share of them lies within this radius.
    """
    codes = codes_of(level_norms(sample, longest), rotation)
    asked = codes_of(np.column_stack([sample, np.zeros(len(sample))])[:SAMPLE_QUERIES], rotation)
    products = sample[:SAMPLE_QUERIES] @ sample.T
    np.fill_diagonal(products, -np.inf)
    best = np.argsort(-products, axis=1)[:, : min(nearest, len(sample) - 1)]
    apart = ONES[asked[:, None, :] ^ codes[best]].sum(2)
    return int(np.quantile(apart, COVERED, method="higher")) if apart.size else BITS


class MultiIndex:
    """One index for each substring of the codes: the rows sorted by that substring."""

    def __init__(self, codes: np.ndarray):
        self.whole = codes.view(np.uint64).ravel()
        self.rows = np.argsort(codes, axis=0, kind="stable").astype(np.int32)
        self.starts = [np.searchsorted(codes[self.rows[:, i], i], np.arange(257)) for i in range(PARTS)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in ``radius`` bits at most."""
        found = np.zeros(len(self.whole), bool)
        for i, starts in enumerate(self.starts):
            near = np.flatnonzero(APART[code[i]] <= radius // PARTS)
            rows = np.concatenate([self.rows[starts[v] : starts[v + 1], i] for v in near])
            found[rows[np.bitwise_count(self.whole[rows] ^ code.view(np.uint64)) <= radius]] = True
        return np.flatnonzero(found)


def _search(nearest: int, radius: int, rotation: np.ndarray, longest: float, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The nearest of one shard's rows for each query of one block."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    rows = rows.sort_values("vec_id", kind="stable")
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float)
    index = MultiIndex(codes_of(level_norms(vectors, longest), rotation))
    asked = np.stack(queries["vector"].to_numpy()).astype(float)
    codes = codes_of(np.column_stack([asked, np.zeros(len(asked))]), rotation)
    out = []
    for query, vector, code in zip(queries["vec_id"].to_numpy(), asked, codes):
        found = index.within(code, radius)
        found = found[ids[found] != query]
        if len(found) < nearest:  # a query far from all others is compared with the whole shard
            found = np.flatnonzero(ids != query)
        if len(found) > nearest:
            rough = vectors[found] @ vector
            edge = np.partition(rough, len(rough) - nearest)[len(rough) - nearest]
            found = found[rough >= edge - 1e-9 * longest**2]
        scores = (vectors[found] * vector).sum(1)  # the same for equal vectors, wherever they stand
        best = np.lexsort((ids[found], -scores))[:nearest]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found[best]], "score": scores[best]}))
    return pd.concat(out)


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows with the largest inner products with each query.

    Queries are the rows for which ``is_query`` holds; a row is never its own
    neighbour. Ties go to the smaller ID. Null and zero vectors, vectors with
    null or non-finite parts, and vectors of another length than most take no
    part, nor do rows without an ID. Rows that repeat an ID count as one.
    """
    kept = vectors.select(F.col(f"`{key}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").alias("vector"), is_query.alias("asks"))
    kept = stored(kept.where(F.col("vec_id").isNotNull() & usable("vector")).dropDuplicates(["vec_id"]), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    shape = kept.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"), F.max(norm).alias("longest"))
    shape = shape.orderBy(F.desc("rows"), "length").first()
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    kept = kept.where(F.size("vector") == shape["length"])
    chosen = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()
    sample = np.stack(chosen["vector"].to_numpy()).astype(float)
    rotation = learn_rotation(level_norms(sample, shape["longest"]))
    radius = learn_radius(sample, rotation, shape["longest"], nearest)

    shards = -(-shape["rows"] // SHARD_ROWS)
    queries = kept.where("asks").select("vec_id", "vector")
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = queries.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))
    rows = kept.select("vec_id", "vector", dealt(shards).alias("shard")).withColumn("block", every(blocks))
    search = partial(_search, nearest, radius, rotation, shape["longest"])
    found = asked.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block")).applyInPandas(search, FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
