"""Intake of delivered files: every file is loaded once, whole, into its feed's table.

Delivered files arrive as their numbered lines, each file whole within one landed
Parquet file. A micro-batch writes the typed rows of its new files to a folder of
its own in each feed's table and then records the files. Rows count only from
that record on, and a micro-batch repeated after a stop replaces what it wrote,
so no file is missing, doubled or half loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import blank_as_null
from ..plans.reference_sql import int_text_sql
from ..schemas import text_schema
from ..sources.changelog import ChangeLog
from ..sources.csv import FEED_SCHEMAS, feed_lines_of, type_fields
from ..sources.workspace import shared_folder
from .jobs import read_landed, run_query

NUMBERED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
LOADED_FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("landed", T.StringType())])
TRACE = ("line_id", "file_name", "line_no", "loss")
BATCH = "batch"

# A comma and the field after it: either wrapped in double quotes, where a
# backslash makes the next character literal, or all up to the next comma.
FIELD = r'(?s),("[^"\\]*+(?:\\.[^"\\]*+)*+"(?=,|\z)|[^,]*+)'


def split_fields(line: Column | str) -> Column:
    """The fields of a delivered line, without their quotes; spaces are kept."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    plain = lambda field: F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), r"(?s)\\(.)", "$1")
    quoted = lambda field: field.rlike(r'(?s)\A".*"\z') & (F.length(field) > 1)
    return F.transform(fields, lambda field: F.when(quoted(field), plain(field)).otherwise(field))


def typed_rows(lines: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed's files in its record schema, with their source line and ``loss``.

    ``loss`` names what reading loses: ``missing_fields``, ``extra_fields`` or
    ``bad_balance``; NULL if nothing. Headers and empty lines give no row.
    """
    schema = FEED_SCHEMAS[feed]
    width = len(schema.fields)
    rows = feed_lines_of(lines, feed).where("line_no > 1 AND line != ''").withColumn("fields", split_fields("line"))
    texts = [F.get("fields", F.lit(i)).alias(field.name) for i, field in enumerate(text_schema(schema).fields)]
    rows = rows.select("line_id", "file_name", "line_no", F.size("fields").alias("n"), *texts)
    if "balance" in schema.fieldNames():
        rows = rows.withColumn("delivered", blank_as_null("balance"))
    typed = type_fields(rows, schema, keep=tuple(c for c in rows.columns if c not in schema.fieldNames()))
    loss = F.when(F.col("n") < width, "missing_fields").when(F.col("n") > width, "extra_fields")
    if "balance" in schema.fieldNames():
        loss = loss.when(F.col("delivered").isNotNull() & F.col("balance").isNull(), "bad_balance")
    return typed.withColumn("loss", loss).select(*TRACE, *schema.fieldNames())


class FileIntake:
    """The feed tables and the record of loaded files under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = ChangeLog(spark, f"{self.path}/files", LOADED_FILES, "file_name")

    def start(self, landed: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Load what lands under the path ``landed``."""
        shared_folder(self.spark)
        lines = read_landed(self.spark, landed, NUMBERED_LINES).select("*", F.col("_metadata.file_path").alias("landed"))
        return run_query(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.load), available_now)

    def load(self, lines: DataFrame, batch: int) -> None:
        """Load the files in ``lines`` that no earlier batch has loaded; of two copies, one."""
        arrived = lines.groupBy("file_name").agg(F.min("landed").alias("landed"))
        new = arrived.join(self.files.latest(batch), "file_name", "left_anti").checkpoint()
        rows = lines.join(new, ["file_name", "landed"], "left_semi")
        for feed in FEED_SCHEMAS:
            typed_rows(rows, feed).write.mode("overwrite").parquet(f"{self.path}/{feed}/{BATCH}={batch}")
        self.files.append(new, batch)

    def table(self, feed: str) -> DataFrame:
        """All rows of one feed from files that are recorded as loaded."""
        trace = [*NUMBERED_LINES.fields[:3], T.StructField("loss", T.StringType())]
        schema = T.StructType([*trace, *FEED_SCHEMAS[feed].fields, T.StructField(BATCH, T.LongType())])
        last = self.files.last()
        if last is None:
            return self.spark.createDataFrame([], schema).drop(BATCH)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{feed}").where(F.col(BATCH) <= last).drop(BATCH)

    def report(self) -> DataFrame:
        """Every loaded line with its feed, customer and loss."""
        tables = [self.table(feed).withColumn("feed", F.lit(feed)) for feed in FEED_SCHEMAS]
        first, *rest = [table.select("line_id", "file_name", "line_no", "feed", "customerID", "loss") for table in tables]
        for table in rest:
            first = first.unionByName(table)
        return first


# What the report equals once all files are loaded (DuckDB).
FILE_INTAKE_SQL = rf"""
WITH fields AS (
  SELECT *, split_part(file_name, '_', 1) AS feed, regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1) AS f
  FROM feed_lines WHERE line_no > 1 AND line != ''),
plain AS (
  SELECT *, list_transform(f, lambda x: CASE WHEN x LIKE '"%"' THEN regexp_replace(x[2:-2], '\\(.)', '\1', 'g') ELSE x END) AS p FROM fields)
SELECT line_id, file_name, line_no, feed, nullif(p[CASE feed WHEN 'addresses' THEN 2 ELSE 1 END], '') AS customerID,
       CASE WHEN len(p) < 3 THEN 'missing_fields' WHEN len(p) > 3 THEN 'extra_fields'
            WHEN feed = 'accounts' AND p[3] != '' AND ({int_text_sql('p[3]')}) IS NULL THEN 'bad_balance' END AS loss
FROM plain"""
