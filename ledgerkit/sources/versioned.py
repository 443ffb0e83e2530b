"""A stored table that changes by whole committed versions.

Without a transactional table format, a table that is read and rewritten
batch after batch needs two things: a reader must never see a half-written
state, and a batch re-run after a stop must not be applied twice. Both come
from a commit log next to the data:

* version ``n`` is written to its own folder ``v=<n>``;
* only after that write commits is one log row ``(version, batch)`` appended;
* readers take the highest logged version; writers skip batches already in
  the log.

A stop before the log append leaves an unlogged folder that the re-run
overwrites. The log holds one tiny row per batch, so reading it on the driver
is bounded by the number of batches, not by the data. One job writes a table
at a time; concurrent writers need a transactional table format.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("batch", T.StringType())])


class VersionedTable:
    """A table under ``root`` with its commit log. The log is read once per
    instance and then kept current by this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._entries: list[tuple[int, str]] | None = None

    @property
    def _log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_log"

    def _version_path(self, version: int) -> str:
        return f"{self.root.rstrip('/')}/v={version:08d}"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self._log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _log_rows(self) -> list[tuple[int, str]]:
        if self._entries is None:
            self._entries = [(r["version"], r["batch"]) for r in self.log().collect()]
        return self._entries

    def latest_version(self) -> int:
        rows = self._log_rows()
        return max((v for v, _ in rows), default=0)

    def applied_batches(self) -> set[str]:
        return {b for _, b in self._log_rows()}

    def current(self, schema: T.StructType) -> DataFrame:
        """The latest committed version, or an empty table of ``schema``."""
        version = self.latest_version()
        if version == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._version_path(version))

    def commit(self, df: DataFrame, batch: str | list[str]) -> int:
        """Write ``df`` as the next version and log it as having applied
        ``batch`` (one ID or several, logged together in one file)."""
        batches = [batch] if isinstance(batch, str) else list(batch)
        version = self.latest_version() + 1
        df.write.mode("overwrite").parquet(self._version_path(version))
        entry = self.spark.createDataFrame([(version, b) for b in batches], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self._log_path)
        self._log_rows().extend((version, b) for b in batches)
        return version
