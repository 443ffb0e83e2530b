"""Removal of lines that many documents share.

Line counts are kept as sorted runs of line hashes in levels. Each new batch of
documents is anti-joined against lines that the runs already know to be
common, then added as a run of its own; runs of one level are merged into one
of the next level when enough have gathered. A run is a table in sorted buckets,
one file each, and a batch is counted in the same buckets: joins merge the two
bucket by bucket, and a stored run is neither moved nor sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import scratch_path
from .common import lower_ascii, packed, read_table, small_side, stored, unpacked

LEAST_DOCUMENTS = 10
LEAST_LENGTH = 1  # code points of a line's key
BATCHES = 4
RUNS_PER_LEVEL = 2
BLANKS = " \t\n\x0b\x0c\r"


def line_hash(line: Column, least_length: int = LEAST_LENGTH) -> Column:
    """Hash of the line's key: blanks stripped, A-Z lower-cased; null for keys that are too short."""
    key = lower_ascii(F.btrim(line, F.lit(BLANKS)))
    return F.when(F.length(key) >= least_length, F.xxhash64(key))


def split_lines(text: str = "text") -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


@contextmanager
def sorted_scans(spark: SparkSession) -> Iterator[None]:
    """Lets plans made inside rely on the order of buckets that are one file each."""
    name = "spark.sql.legacy.bucketedTableScan.outputOrdering"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class LineRuns:
    """Levelled sorted runs of (line, documents) counts."""

    def __init__(self, spark: SparkSession, least: int = LEAST_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark = spark
        self.least = least
        self.runs_per_level = runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.tables: list[str] = []

    def add(self, counts: DataFrame) -> None:
        """Adds one batch's counts; lines that are common already need no more counting.

        The anti-join is spelled as an outer join, since the optimizer moves an
        anti-join ahead of the counting, and every single line would be shuffled.
        """
        for run in [r for level in self.levels for r in level]:
            common = run.where(F.col("documents") >= self.least).select("line", F.lit(True).alias("common"))
            counts = counts.join(common.hint("merge"), "line", "left").where("common IS NULL").drop("common")
        self._put(0, counts)

    def _write(self, counts: DataFrame, level: int) -> DataFrame:
        path = scratch_path(self.spark, f"lines-level-{level}")
        self.tables.append(path.rsplit("/", 1)[-1].replace("-", "_"))
        run = counts.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
        with sorted_scans(self.spark):
            run.option("path", path).saveAsTable(self.tables[-1])
        return self.spark.table(self.tables[-1])

    def _put(self, level: int, counts: DataFrame) -> None:
        run = self._write(counts, level)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, _merged(full))

    def common(self) -> DataFrame:
        """Lines found in at least ``least`` documents, as a stored table."""
        runs = [run for level in self.levels for run in level]
        return stored(_merged(runs).where(F.col("documents") >= self.least).select("line"), "common-lines")

    def close(self) -> None:
        """Takes the runs' names out of the session's catalog; their files stay."""
        for table in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("documents").alias("documents"))


def drop_common_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line whose key occurs in ``least`` rows or more is dropped from every
    text. A null or empty text is one empty line. Repeated rows count as
    documents of their own; existing columns of the new names are replaced.
    """
    hashed = F.transform(split_lines(), lambda x: line_hash(x, least_length))
    per_text = docs.select(F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), F.array_distinct(hashed).alias("lines"))
    lines = per_text.select("text_key", F.explode_outer("lines").alias("line")).where("line IS NOT NULL")
    counted = stored(lines.groupBy("text_key", "line").agg(F.count("*").alias("documents")), "lines-of-texts")

    runs = LineRuns(docs.sparkSession, least)
    for batch in range(BATCHES):
        part = counted.where(F.pmod(F.xxhash64("text_key"), F.lit(BATCHES)) == batch)
        runs.add(part.groupBy("line").agg(F.sum("documents").alias("documents")))
    common = small_side(runs.common())
    runs.close()
    dropped = stored(
        counted.join(common, "line").groupBy("text_key").agg(F.collect_list("line").alias("dropped")), "dropped-lines"
    )
    marked = (
        docs.select(packed(docs), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
        .join(small_side(dropped), "text_key", "left")
        .withColumn("split", split_lines("row.text"))
        .withColumn(
            "kept",
            F.when(F.col("dropped").isNull(), F.col("split")).otherwise(
                F.filter("split", lambda x: ~F.coalesce(F.array_contains("dropped", line_hash(x, least_length)), F.lit(False)))
            ),
        )
        .withColumn("n_lines", F.size("split").cast("long"))
        .withColumn("n_dropped", (F.size("split") - F.size("kept")).cast("long"))
        .withColumn("kept_text", F.array_join("kept", "\n"))
    )
    return unpacked(marked, docs.columns, "kept_text", "n_lines", "n_dropped")


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it loses, and a checksum of what stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
