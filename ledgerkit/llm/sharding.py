"""Contiguous shards of near-equal byte size.

Documents are laid end to end in ID order. A document's place on that line is
the byte total of all documents ahead of it, found from per-range totals, and
the line is cut at equal distances. No shard is further from the equal share
than the largest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import packed, read_table, running_totals, small_side, stored, unpacked

SHARDS = 40
ROW_BYTES = 16  # what a document takes besides its text


def document_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus the fixed part; a null text adds nothing."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def shard_by_bytes(rows: DataFrame, shards: int, size: Column, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard).

    ``size`` must be positive. Null keys come first in ``order``; rows with
    equal keys may fall into neighbouring shards. An empty table gives an
    empty result; existing columns named shard or slot are replaced.
    """
    keys = [f"key_{i}" for i in range(len(order))]
    sized = rows.select(packed(rows), size.alias("size"), *[F.col(f"`{c}`").alias(k) for c, k in zip(order, keys)])
    # Only numbers, keys and sizes are put in order; the rows themselves wait for their places.
    numbered = stored(sized.withColumn("number", F.monotonically_increasing_id()), "numbered-rows")
    placed = running_totals(numbered.select("number", "size", *keys), [*keys, "number"], "size")
    # A document belongs where its middle lies.
    cut = F.expr(f"int((2 * before + size) * {shards} div (2 * overall))")
    dealt = placed.withColumn("shard", cut)
    firsts = dealt.groupBy("shard").agg(F.min("position").alias("first"))
    slots = dealt.join(F.broadcast(firsts), "shard").select("number", "shard", (F.col("position") - F.col("first")).alias("slot"))
    places = small_side(stored(slots, "places"))
    return unpacked(numbered.select("row", "number").join(places, "number"), rows.columns, "shard", "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with size and checksum of its text."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        document_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shard_by_bytes(documents, SHARDS, F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
