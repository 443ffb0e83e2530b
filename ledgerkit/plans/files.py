"""A load report per delivered CSV file, from the files' stored text lines
(the ``feed_lines`` table). It is one aggregate keyed by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv import FEED_HEADERS, feed_of
from ..sources.feeds import FeedFolder

# A double-quoted field; inside it a backslash escapes the next character.
# Written as an unrolled loop with possessive quantifiers so Java's regex
# engine matches it without recursion: a field thousands of characters long
# must not exhaust the thread stack.
QUOTED_FIELD = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def field_count(line: F.Column) -> F.Column:
    """Number of comma-separated fields; commas inside quotes do not count."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def file_profile(lines: DataFrame) -> DataFrame:
    """Per delivered file: feed, header check, data rows, short and long rows."""
    feed = feed_of("file_name")
    expected = F.create_map(*[x for kv in FEED_HEADERS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    is_data = (F.col("line_no") > 1) & (F.col("line") != "")
    fields = field_count(F.col("line"))
    return (
        lines.groupBy("file_name")
        .agg(
            F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
            F.count(F.when(is_data, 1)).alias("data_rows"),
            F.count(F.when(is_data & (fields < 3), 1)).alias("short_rows"),
            F.count(F.when(is_data & (fields > 3), 1)).alias("long_rows"),
        )
        .select(
            "file_name",
            feed.alias("feed"),
            F.coalesce(F.col("_header") == F.element_at(expected, feed), F.lit(False)).alias("header_ok"),
            "data_rows",
            "short_rows",
            "long_rows",
        )
    )


def feed_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return file_profile(FeedFolder(spark, folder).feed_lines())


FEED_FILE_PROFILE_SQL = r"""
SELECT file_name, split_part(file_name, '_', 1) AS feed,
       coalesce(max(line) FILTER (WHERE line_no = 1) =
         CASE split_part(file_name, '_', 1)
           WHEN 'accounts' THEN 'customerId,accountId,balance'
           WHEN 'customers' THEN 'customerId,forename,surname'
           WHEN 'addresses' THEN 'addressId,customerId,address' END, false) AS header_ok,
       count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_rows,
       count(*) FILTER (WHERE line_no > 1 AND line <> ''
         AND len(string_split(regexp_replace(line, '"[^"\\]*(?:\\.[^"\\]*)*"', '', 'g'), ',')) < 3) AS short_rows,
       count(*) FILTER (WHERE line_no > 1 AND line <> ''
         AND len(string_split(regexp_replace(line, '"[^"\\]*(?:\\.[^"\\]*)*"', '', 'g'), ',')) > 3) AS long_rows
FROM feed_lines GROUP BY file_name"""
