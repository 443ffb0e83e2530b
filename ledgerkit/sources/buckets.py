"""Parquet tables in hash buckets of a key.

Tables with the same key and number of buckets are joined and grouped by that key
bucket by bucket; their rows are not shuffled again. A table is just a folder or
several: its name is in the session's catalog only while it is written or opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_buckets(rows: DataFrame, path: str, buckets: int, key: Sequence[str]) -> None:
    """Write ``rows`` to ``path``, one file for each bucket, replacing earlier output."""
    name = f"buckets_{uuid.uuid4().hex}"
    dealt = rows.repartition(buckets, *key).write.mode("overwrite").bucketBy(buckets, *key)
    try:
        dealt.format("parquet").option("path", path).saveAsTable(name)
    finally:
        rows.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


def read_buckets(
    spark: SparkSession, root: str, folders: Sequence[str], schema: T.StructType, buckets: int, key: Sequence[str]
) -> DataFrame:
    """What ``write_buckets`` stored in ``folders`` below ``root``, as one table.

    One table, not a union: so the files of one bucket are read together.
    """
    name = f"buckets_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    by = ", ".join(f"`{k}`" for k in key)
    location = f"{root}/{{{','.join(folders)}}}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) INTO {buckets} BUCKETS LOCATION '{location}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
