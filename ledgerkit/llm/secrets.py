"""Secret scan that weighs each candidate by who owns it across the corpus.

Assignments, access keys and long hex strings are always reported. Any other
key-like token is a secret unless many owners hold it in many repositories and
in texts of their own: such a value is a widely copied example. By the same rule a
value that one text assigns to a password or key is reported where it stands bare
in any text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import packed, read_table, small_side, stored, unpacked

KINDS = ("assign", "access", "hex", "token", "known")  # in the order in which equal starts are listed
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
LEAST_ASSIGNED = 6  # characters of an assigned value
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Twenty or more key characters with a digit and both cases among them.
TOKEN = re.compile(r"(?<![\w+/-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", re.ASCII)
# What may be an assigned value standing bare; one without both letters and digits is too like a word.
BARE = re.compile(r"(?<![\w+/.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{6,}", re.ASCII)
EXAMPLE_HOLDERS = 10  # owners, and repositories, that an example has at least
SPANS = "array<struct<start:int,order:int,kind:string,end:int,value:string>>"


def _overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the sorted spans, of which few overlap each other, meets start to end."""
    at = bisect_left(spans, (end,))
    return any(stop > start for _, stop in spans[max(0, at - len(KINDS)) : at])


def find_candidates(text: str | None) -> list[tuple[int, int, str, int, str]]:
    """(start, kind's order, kind, end, value) of every candidate; offsets are code points."""
    text = text or ""
    found = [("assign", m.start(), m.end(), m[2].rstrip(".")) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    for kind, pattern in (("token", TOKEN), ("known", BARE)):
        taken = sorted((start, end) for _, start, end, _ in found)
        for m in pattern.finditer(text):
            value = m[0].rstrip(".")  # a full stop may end the sentence
            end = m.start() + len(value)
            if not _overlaps(taken, m.start(), end):
                found.append((kind, m.start(), end, value))
    return sorted((start, KINDS.index(kind), kind, end, value) for kind, start, end, value in found)


def _candidates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([find_candidates(text) for text in texts], dtype=object)


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``secrets``: spans with kind, repositories and owners of the value.

    Null and empty texts have none. A null owner or repository counts as one
    of its own. Tokens and bare values with ``EXAMPLE_HOLDERS`` owners and repositories
    are examples and left out; for this, copies of one text count once. An existing
    column named secrets is replaced. Without ``keep_text`` the result lacks the
    texts, which then need not be stored on the way.
    """
    carried = docs if keep_text else docs.drop("text")
    found = stored(
        docs.select(packed(carried), F.md5("text").alias("text_key"), F.pandas_udf(_candidates, SPANS)("text").alias("spans")),
        "secret-candidates",
    )
    spread = found.where("size(spans) > 0").select(
        "text_key",
        F.coalesce(F.col(f"row.`{repository}`").cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(f"row.`{owner}`").cast("string"), F.lit("")).alias("owner"),
        F.explode("spans").alias("span"),
    )
    spread = spread.withColumn("value", F.sha2("span.value", 256)).withColumn("span", F.col("span").dropFields("value"))
    assigned = stored(spread.where("span.kind = 'assign'").select("value", F.lit(True).alias("assigned")).distinct(), "assigned-values")
    spread = spread.join(small_side(assigned), "value", "left").where("span.kind != 'known' OR assigned").drop("assigned")
    # Pairs first, so that a value copied everywhere is counted in many tasks.
    held = spread.select("value", "repository", "owner").distinct()
    repositories = held.select("value", "repository").distinct().groupBy("value").agg(F.count("*").alias("repositories"))
    owners = held.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))
    # A text that was copied stands for one holder, so that copying it makes no example of its keys.
    origins = spread.groupBy("value", "text_key").agg(F.min(F.struct("owner", "repository")).alias("origin"))
    holders = F.least(F.count_distinct("origin.owner"), F.count_distinct("origin.repository"))
    examples = origins.groupBy("value").agg((holders >= EXAMPLE_HOLDERS).alias("example"))
    known = stored(repositories.join(owners, "value").join(examples, "value"), "secret-owners")
    spans = (
        spread.select("text_key", "value", "span")
        .distinct()
        .join(small_side(known), "value")
        .where("span.kind NOT IN ('token', 'known') OR NOT example")
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(F.struct("span.*", "repositories", "owners"))).alias("secrets"))
    )
    marked = found.drop("spans").join(small_side(stored(spans, "secrets")), "text_key", "left")
    return unpacked(marked.withColumn("secrets", F.coalesce("secrets", F.array())), carried.columns, "secrets")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by kind, the spans, and how many owners hold the most widely held of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    counted = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: ~s["kind"].isin("token", "known"))
    return scan_secrets(docs, keep_text=False).select(
        "doc_id",
        counted("assign").alias("n_assign"),
        counted("access").alias("n_access"),
        counted("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.coalesce(F.array_max("secrets.owners"), F.lit(0)).alias("most_owners"),
    )
