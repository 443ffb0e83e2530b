"""A stored change log of keyed rows, read as its latest state.

Each change holds the new rows of the keys it touches and a sequence number (a
streaming micro-batch or a delivery day). It is written to a folder of its own,
so nothing already stored is read or rewritten, and it counts only once its
write has committed. Reading takes, per key, the rows of the newest change. A
change written again after a stop replaces itself.

``compact`` folds all changes so far into one base with the newest rows alone.
The base counts from the moment its write commits; from then on readers pass
over what it replaced, and only then are those folders deleted. So a stop at any
point loses and doubles nothing, and later changes go on from the base.

A log of wide rows can be kept in buckets of its key. Old and new rows of a key
then meet without a shuffle, however many versions the log holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .buckets import read_buckets, write_buckets
from .parquet import COMMIT_MARKER
from .workspace import scratch_path

SEQ = "_seq"


class ChangeLog:
    """The log under ``path``; ``key`` names the columns whose rows replace each other.

    With ``bucketed`` a new log has as many buckets as the session has shuffle
    partitions, and keeps that number. One job writes a log at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, *key: str, bucketed: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self._made: set[str] = set()  # folders that this object wrote; it deletes no others
        self.buckets = self._number_of_buckets() if bucketed else None

    def _folder(self, kind: str, seq: int) -> str:
        return f"{self.path}/{kind}/{seq:020d}"

    def _hadoop(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def _number_of_buckets(self) -> int:
        """The log's number of buckets; an empty folder named after it keeps it."""
        files, root = self._hadoop(f"{self.path}/buckets")
        if files.exists(root) and (known := [int(status.getPath().getName()) for status in files.listStatus(root)]):
            return known[0]
        number = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        files.mkdirs(self._hadoop(f"{self.path}/buckets/{number}")[1])
        return number

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` shuffled the way the log is stored, so that they meet its rows where these are."""
        return rows.repartition(self.buckets, *self.key) if self.buckets else rows

    def stored_alike(self, rows: DataFrame, label: str) -> DataFrame:
        """``rows`` stored in the log's buckets, for joins with many changes."""
        path = scratch_path(self.spark, label)
        if not self.buckets:
            rows.write.parquet(path)
            return self.spark.read.schema(rows.schema).parquet(path)
        write_buckets(rows, path, self.buckets, self.key)
        root, folder = path.rsplit("/", 1)
        return read_buckets(self.spark, root, [folder], rows.schema, self.buckets, self.key)

    def _committed(self, kind: str) -> list[int]:
        """Sequence numbers of the finished folders of one kind, ascending."""
        files, root = self._hadoop(f"{self.path}/{kind}")
        if not files.exists(root):
            return []
        found = sorted(int(status.getPath().getName()) for status in files.listStatus(root))
        return [seq for seq in found if files.exists(self._hadoop(f"{self._folder(kind, seq)}/{COMMIT_MARKER}")[1])]

    def last(self) -> int | None:
        """The newest sequence number applied, whether compacted or not."""
        return max(self._committed("changes")[-1:] + self._committed("base")[-1:], default=None)

    def append(self, rows: DataFrame, seq: int) -> None:
        """Store the current rows of the keys in ``rows`` as change ``seq``."""
        if self._committed("base")[-1:] >= [seq]:
            return  # repeated after a stop, and part of the base already
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        self._write(typed.withColumn(SEQ, F.lit(seq).cast("long")), "changes", seq)

    def _write(self, rows: DataFrame, kind: str, seq: int) -> None:
        self._made.add(self._folder(kind, seq))
        if self.buckets:
            write_buckets(rows, self._folder(kind, seq), self.buckets, self.key)
        else:
            rows.write.mode("overwrite").parquet(self._folder(kind, seq))

    def _read(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        if not self.buckets:
            return self.spark.read.schema(schema).parquet(*folders)
        below = [folder.removeprefix(f"{self.path}/") for folder in folders]
        return read_buckets(self.spark, self.path, below, schema, self.buckets, self.key)

    def writer(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function storing each micro-batch as a change."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            self.append(batch, batch_id)

        return apply

    def _newest(self, before: int | None) -> DataFrame:
        """The newest rows of every key with their sequence numbers: one exchange by the key, none if bucketed."""
        stored = T.StructType(self.schema.fields + [T.StructField(SEQ, T.LongType())])
        earlier = lambda kind: [seq for seq in self._committed(kind) if before is None or seq < before]
        base = earlier("base")[-1:]
        folders = [self._folder("base", seq) for seq in base]
        folders += [self._folder("changes", seq) for seq in earlier("changes") if [seq] > base]
        newest = F.max(SEQ).over(Window.partitionBy(*self.key))
        return self._read(folders, stored).withColumn("_newest", newest).where(F.col(SEQ) == F.col("_newest")).drop("_newest")

    def latest(self, before: int | None = None) -> DataFrame:
        """The newest rows of every key, as they were ahead of change ``before`` if that is given."""
        return self._newest(before).select(*self.schema.fieldNames())

    def compact(self) -> None:
        """Fold the log into one base and delete what that replaced.

        Only folders written through this object are deleted. What an earlier
        run left behind is passed over by readers and can be cleared by hand.
        """
        last = self.last()
        if last is None:
            return
        if self._committed("base")[-1:] != [last]:
            self._write(self._newest(None), "base", last)
        replaced = [self._folder("changes", seq) for seq in self._committed("changes") if seq <= last]
        replaced += [self._folder("base", seq) for seq in self._committed("base") if seq < last]
        for folder in self._made.intersection(replaced):
            files, target = self._hadoop(folder)
            files.delete(target, True)
            self._made.discard(folder)
