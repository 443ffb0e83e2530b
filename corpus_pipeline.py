"""The corpus pipeline: from raw documents to balanced shards of training data.

Each stage takes (spark, docs, folder) and returns the documents it keeps; its
result is written and read again before the next stage, so that a failed run
loses one stage at most. ``folder`` holds the tables ``documents``, ``labels``
and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from ledgerkit.llm.common import packed, read_table, small_side, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    labelled = toxicity.labelled_texts(spark, folder, docs)
    scored = toxicity.score_toxicity(docs.withColumn("toxicity_of", packed(docs)), labelled)
    return scored.where("score < 0.5").select("toxicity_of.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest ID, null IDs last.

    Each row is judged by its own text, whatever other rows have its ID. Texts
    without words are like no other; of them only repeated rows are dropped.
    """
    rows = stored(docs.select(packed(docs), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("number").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("number"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component"))
    ids = rows.select("number", F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_key"))
    members = stored(ids.join(groups, "number"), "duplicate-group-members")
    alone = F.col("component").isNull()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first")
    kept = members.groupBy("component", F.when(alone, F.col("doc_id")), F.when(alone, F.col("text_key"))).agg(first).select("first.number")
    dropped = small_side(stored(members.select("number").join(kept, "number", "left_anti"), "dropped-duplicates"))
    return rows.join(dropped, "number", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not copied from the benchmark to any notable part."""
    items = read_table(spark, folder, "benchmark")
    copied = decontamination.contaminated_texts(docs, items)
    return docs.join(small_side(stored(copied, "dropped-texts")), F.md5("text") == F.col("text_key"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights.

    A null source is one of its own; documents without words are left out.
    """
    size = mixing.count_words()
    rows = docs.select("doc_id", "source", "text", packed(docs).alias("document"))
    mixed = mixing.mix(rows, size, odds=mixing.length_odds(size))
    return mixed.select("document", F.explode(F.expr("array_repeat(1, copies)"))).select("document.*")


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return sharding.shard_by_bytes(docs, sharding.SHARDS, sharding.document_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole pipeline over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
