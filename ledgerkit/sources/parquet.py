"""Parquet storage for stage outputs.

A stage's output folder holds only the rows of its last complete write:
writes replace the folder, and readers that hand data between stages insist
on the commit marker Spark writes when a job finishes, so a folder left
behind by a stopped write is never taken for a finished one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import conform
from .workspace import scratch_path

COMMIT_MARKER = "_SUCCESS"


class IncompleteOutput(RuntimeError):
    """A stage output is missing or was not committed."""


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing earlier output.

    With ``single_file=True`` all tasks first write their rows to a scratch
    folder, well compressed, and one task then gathers these files into one.
    So upstream joins and aggregates stay parallel, and the one task reads
    columns in their stored size instead of shuffled rows.
    """
    if single_file:
        parts = scratch_path(df.sparkSession, "parts")
        df.write.option("compression", "zstd").parquet(parts)
        df = df.sparkSession.read.schema(df.schema).parquet(parts).coalesce(1)
    df.write.mode("overwrite").parquet(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write."""
    try:
        spark.read.text(f"{path.rstrip('/')}/{COMMIT_MARKER}")
    except AnalysisException:
        return False
    return True


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None, committed: bool = True) -> DataFrame:
    """Read a stored table, optionally checking it against ``schema``.

    Raises ``IncompleteOutput`` when the folder is missing or its write never
    committed, and ``SchemaMismatch`` when the stored schema does not fit.
    """
    if committed and not is_committed(spark, path):
        raise IncompleteOutput(f"no committed Parquet output at {path}")
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        raise IncompleteOutput(f"cannot read Parquet output at {path}: {err}") from err
    return conform(df, schema) if schema is not None else df
