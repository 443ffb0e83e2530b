"""Near-duplicate groups by b-bit MinHash.

Documents with equal shingle sets count as one. The full minima of each set
form bands that bring likely pairs together; the low bits of the minima,
packed into longs, estimate a pair's similarity by bit counts, corrected for
bits that agree by chance. What passes is confirmed on the full sets.

Within a band every document meets the band's hub: the one that shares the most
bands with others, such as the text that a group's copies were edited from.
Documents that this leaves in another group than their band's hub can be like others
of the band only through what sets them apart from the hub, and meet them on that. So
large groups of copies cost no pair of each with each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from .common import let, lower_ascii, ngram_hashes, read_table, small_side, stored, words

PERCENT = 80  # least similarity of linked documents
BANDS, ROWS = 24, 4  # a pair at the least similarity shares no band once in 300,000 times
LOW_BITS = 2  # kept of each minimum
HASHES = 128  # minima of a set; the bands use the first of them
PER_LONG = 64 // LOW_BITS
LEAST_ESTIMATE = 0.59  # five standard errors below the least similarity
BLOCK = 512  # shingles hashed at a time
OFTEN = 20  # a shingle counts as common in a hub's group if more than one in so many members have it


def shingle_hashes(text: Column, shingle: int) -> Column:
    """The text's distinct shingles; a shorter text is one shingle."""
    return let(
        F.transform(words(lower_ascii(text)), lambda w: F.xxhash64(w)),
        lambda h: F.when(F.size(h) == 0, F.array().cast("array<long>"))
        .when(F.size(h) < shingle, F.array(F.xxhash64(h)))
        .otherwise(F.array_distinct(ngram_hashes(h, shingle))),
    )


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(3)
    return draw.integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(0, 1 << 63, HASHES, np.uint64)


def signature(shingles: np.ndarray, times: np.ndarray, plus: np.ndarray) -> tuple[int, list[int], list[int]]:
    """A key of the whole set, the band keys, and the packed low bits of the minima."""
    x = shingles.astype(np.int64).view(np.uint64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    lows = [(x[i : i + BLOCK, None] * times + plus).min(0) for i in range(0, len(x), BLOCK)]
    minima = np.min(lows, axis=0)
    spread = (minima ^ (minima >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    weights = np.array([3, 5, 7, 11][:ROWS], np.uint64)
    bands = (spread[: BANDS * ROWS].reshape(BANDS, ROWS) * weights).sum(1) * np.uint64(2 * BANDS + 1) + np.arange(BANDS, dtype=np.uint64)
    low = (spread >> np.uint64(64 - LOW_BITS)).reshape(-1, PER_LONG)
    bits = (low << (np.arange(PER_LONG, dtype=np.uint64) * np.uint64(LOW_BITS))).sum(1, dtype=np.uint64)
    key = ((x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)).sum(dtype=np.uint64)
    return int(key.astype(np.int64)), bands.view(np.int64).tolist(), bits.view(np.int64).tolist()


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    times, plus = _multipliers()
    for batch in batches:
        rows = [signature(np.asarray(s), times, plus) if len(s) else (0, [], []) for s in batch["set"]]
        signed = pd.DataFrame(rows, columns=["key", "bands", "bits"], index=batch.index)
        yield pd.concat([batch[["doc_id"]], signed.assign(n=batch["set"].map(len))], axis=1)


def estimate(a: str, b: str) -> Column:
    """Similarity from two columns of packed low bits."""
    pairs = F.lit(0x5555555555555555)

    def differing(i: int) -> Column:
        x = F.get(F.col(a), i).bitwiseXOR(F.get(F.col(b), i))
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(pairs))

    same = 1 - sum(differing(i) for i in range(HASHES // PER_LONG)) / HASHES
    chance = 1 / (1 << LOW_BITS)
    return (same - chance) / (1 - chance)


def _likely(percent: int) -> Column:
    """Whether set sizes and packed bits allow a and b to be similar enough."""
    sizes = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    return sizes & (estimate("a_bits", "b_bits") >= LEAST_ESTIMATE)


def _similar(percent: int) -> Column:
    """Whether the full shingle sets of a and b are similar enough."""
    # Solved for the common shingles, so that they are counted once.
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (100 + percent) * common >= percent * (F.size("a_set") + F.size("b_set"))


def _shingle_sets(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """Full sets of the documents in ``ids``.

    An ID that comes with several texts stands for one of them here as in its signature.
    """
    needed = small_side(stored(ids.distinct(), "paired-documents"))
    return stored(docs.join(needed, "doc_id").select("doc_id", shingle_hashes(F.col("text"), shingle).alias("set")), "shingle-sets")


def _beside_hub(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``placed`` with keys under which alike documents of one hub meet: what one ``asks`` for, another ``offers``.

    If A is like B but not like a third set R, and R is no larger than B, then A
    and B share a shingle that R lacks: they have more in common than A has
    with R. So documents meet on what they have beyond R, which copies edited
    apart from each other seldom share. If B is the smaller one, A and B may instead
    lack the same shingles of R. B then lacks fewer than t * (R - B) shingles
    that A has, with t = percent / (100 + percent), so one more of those it
    lacks is enough to offer. The worse A is like R, the smaller B must be, so these
    keys hold how much smaller.

    Every text like A has at least ``percent`` of A's shingles. If R has fewer of
    them, by n, then A and B share n shingles beyond R, and of those beyond R the n - 1
    that most members hold need not be keys. This holds for B too.

    R is the hub's set with whatever most of its members have beyond it, as the hub
    may have lost some of the common text. The few documents that are like this
    core, but not like the hub, are compared by way of the hub's own set.
    """
    hubs = sets.select(F.col("doc_id").alias("hub"), F.col("set").alias("hub_set"))
    members = stored(placed.join(sets, "doc_id").join(hubs, "hub").withColumn("beyond", F.array_except("set", "hub_set")), "hub-member-sets")
    sizes = small_side(stored(members.groupBy("hub").agg(F.count("*").alias("members")), "hub-sizes"))
    held = members.select("hub", F.explode("beyond").alias("shingle")).groupBy("hub", "shingle").agg(F.count("*").alias("holders"))
    common = (
        held.join(sizes, "hub")
        .where(F.col("holders") > F.greatest(F.lit(2), F.col("members") / OFTEN))
        .groupBy("hub")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("held"), F.first("members").alias("members"))
    )
    gained = F.filter("held", lambda x: 2 * x["holders"] > F.col("members"))
    common = stored(common.select("hub", F.col("held.shingle").alias("often"), gained["shingle"].alias("gained")), "hub-common-shingles")

    def lacking(of: str) -> Column:
        return F.array_sort(F.array_except(of, "set"))

    def level(smaller_by: Column) -> Column:
        """Binary digits of how much smaller than R a set is."""
        return F.length(F.bin(F.greatest(smaller_by, F.lit(1)).cast("long")))

    def telling(of: str) -> Column:
        """What the set has beyond ``of``, rare shingles first, without the common ones that need not be keys."""
        beyond = F.array_except("set", of)
        ordered = F.concat(F.array_sort(F.array_except(beyond, "often")), F.array_intersect("often", beyond))
        least = F.ceil(F.size("set") * percent / 100)  # in common with any text like this one
        return let(ordered, lambda b: F.slice(b, F.lit(1), F.least(F.size(b), F.size("set") - least + 1).cast("int")))

    def asked(of: str) -> Column:
        size, shared = F.size("set"), F.size(F.array_intersect("set", of))
        # With nothing in common beyond R, B must be this much smaller than R.
        least = F.ceil(F.size(of) + size - (100 + percent) * shared / percent - 1e-6)
        most = F.greatest(F.floor(F.size(of) - percent * size / 100 + 1e-6), least)
        by_level = F.transform(F.sequence(level(least), level(most)), lambda v: F.transform(lacking(of), lambda x: F.xxhash64(x, v, F.lit(of))))
        return F.when(100 * shared >= percent * size, F.concat(telling(of), F.flatten(by_level))).otherwise(telling(of))

    def offered(of: str) -> Column:
        smaller_by = F.greatest(F.size(of) - F.size("set"), F.lit(0))
        enough = F.slice(lacking(of), F.lit(1), F.ceil(smaller_by * percent / (100.0 + percent)).cast("int"))
        return F.transform(enough, lambda x: F.xxhash64(x, level(smaller_by), F.lit(of)))

    none = F.array().cast("array<long>")
    like_core = (100 + percent) * F.size(F.array_intersect("set", "core")) >= percent * (F.size("set") + F.size("core"))
    return (
        members.join(small_side(common), "hub", "left")
        .withColumns({"core": F.concat("hub_set", F.coalesce("gained", none)), "often": F.coalesce("often", none)})
        .select(
            *placed.columns,
            F.when(like_core, asked("hub_set")).otherwise(asked("core")).alias("asks"),
            F.concat(F.array_union(telling("core"), telling("hub_set")), offered("core"), offered("hub_set")).alias("offers"),
        )
    )


def _side(rows: DataFrame, side: str, *keep: str) -> DataFrame:
    """``rows`` as one side of a pair: its columns get the side's prefix, the ID its name."""
    names = [F.col(c).alias(f"{side}_{c}") for c in rows.columns if c not in ("doc_id", *keep)]
    return rows.select(F.col("doc_id").alias(side), *keep, *names)


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = PERCENT) -> DataFrame:
    """Each row's ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose shingle sets are at least ``percent`` similar are linked;
    ``component_id`` is the smallest ID that links reach, and ``kept`` marks
    that document. A text without words is linked with nothing. A row with a
    null ID joins its equals' group but is kept only if it has none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    prints = stored(
        docs.select("doc_id", shingle_hashes(F.col("text"), shingle).alias("set")).mapInPandas(
            _signatures, f"doc_id {kind}, key long, bands array<long>, bits array<long>, n long"
        ),
        "signatures",
    )
    filled = prints.where("n > 0 AND doc_id IS NOT NULL")
    groups = stored(filled.groupBy("key", "n").agg(F.min(F.struct("doc_id", "bands", "bits")).alias("of")), "equal-sets")
    members = stored(groups.select("of.doc_id", "n", "of.bits", F.explode("of.bands").alias("band")), "bands")

    sizes = stored(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band-sizes")
    members = stored(members.join(sizes, "band"), "shared-bands")
    company = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    hubs = members.join(company, "doc_id").groupBy("band").agg(F.max(F.struct("company", "doc_id", "n", "bits")).alias("hub"))
    hubs = stored(hubs.select("band", F.col("hub.doc_id").alias("b"), F.col("hub.n").alias("b_n"), F.col("hub.bits").alias("b_bits")), "band-hubs")
    shared = members.join(hubs, "band")
    texts = docs.select("doc_id", "text")
    to_hub = _side(shared.where("doc_id != b").select("doc_id", "n", "bits", "b", "b_n", "b_bits"), "a", "b", "b_n", "b_bits")
    pairs = stored(to_hub.where(_likely(percent)).select("a", "b").distinct(), "likely-pairs")
    sets = _shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle)
    confirmed = pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_similar(percent))
    links = stored(confirmed.select("a", "b").distinct(), "hub-links")
    roots = stored(component_roots(links), "hub-groups")

    named = lambda column, root: roots.select(F.col("node").alias(column), F.col("root").alias(root))
    placed = stored(
        shared.select("doc_id", "n", "bits", F.col("b").alias("hub"))
        .dropDuplicates(["doc_id", "hub"])
        .join(named("doc_id", "root"), "doc_id", "left")
        .join(named("hub", "hub_root"), "hub", "left")
        .withColumns({"root": F.coalesce("root", "doc_id"), "hub_root": F.coalesce("hub_root", "hub")}),
        "hub-members",
    )
    open_hubs = stored(placed.where("root != hub_root").select("hub").distinct(), "open-hubs")
    placed = placed.join(small_side(open_hubs), "hub")
    sets = _shingle_sets(texts, placed.select("doc_id"), shingle)
    keyed = stored(_beside_hub(placed, sets, percent), "hub-differences")
    apart = keyed.where("root != hub_root").select("hub", F.col("doc_id").alias("a"), F.col("root").alias("a_root"), F.explode("asks").alias("key"))
    others = keyed.select("hub", F.col("doc_id").alias("b"), F.col("root").alias("b_root"), "hub_root", F.explode("offers").alias("key"))
    once = F.expr("a_root != b_root AND (a > b OR b_root = hub_root)")
    pairs = stored(apart.join(others, ["hub", "key"]).where(once).select("a", "b").distinct(), "pairs-beside-hubs")
    sides = placed.dropDuplicates(["doc_id"]).select("doc_id", "n", "bits")
    likely = stored(pairs.join(_side(sides, "a"), "a").join(_side(sides, "b"), "b").where(_likely(percent)).select("a", "b"), "likely-pairs")
    more = likely.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_similar(percent)).select("a", "b")
    roots = stored(component_roots(links.unionByName(more)), "near-duplicate-groups")

    classes = groups.select("key", "n", F.col("of.doc_id").alias("node")).join(roots, "node", "left").select(
        "key", "n", F.coalesce("root", "node").alias("component")
    )
    found = prints.select("doc_id", "key", "n").distinct().join(classes, ["key", "n"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group, over shingles of two words."""
    return near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"), shingle=2)
