"""A table kept as a base and the changes since then.

Merging rows writes them to a folder of their own and reads nothing that is
stored, so the work follows what changed and not the size of the table.  Readers
reduce base and changes to the current rows.  Once the changes outweigh the base,
they are folded into a new one, which keeps reading cheap and, over many merges,
rewrites each row only a few times.

A folder counts when Spark has marked it as complete.  Merging a number again does
nothing if it was completed before, so a job that was stopped can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homerank.sources.store import SUCCESS

#: Fewer changes than this are never folded, more than the second number always.
FEW, MANY = 4, 64


class ChangeLog:
    """One table under ``root``.  ``current`` turns all logged rows, which also
    have their ``batch`` number, into the table's rows.  It has to give the same
    when some of the rows have been reduced by it before."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, current: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.current = spark, root.rstrip("/"), current
        self.columns = schema.fieldNames()
        self.schema = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])

    def _path(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _complete(self, kind: str) -> dict[int, str]:
        """Complete folders of a kind by their batch number."""
        root, fs = self._path(self.root)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        paths = {int(n.split("-")[1]): f"{self.root}/{n}" for n in names if n.startswith(f"{kind}-")}
        return {n: p for n, p in sorted(paths.items()) if fs.exists(self._path(f"{p}/{SUCCESS}")[0])}

    def _parts(self) -> tuple[list[str], dict[int, str]]:
        """The newest base, if there is one, and the changes after it."""
        bases = self._complete("base")
        last = max(bases, default=-1)
        return [bases[last]] if bases else [], {n: p for n, p in self._complete("changes").items() if n > last}

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Add ``rows`` as change number ``batch``, unless it is complete."""
        if batch not in self._complete("changes"):
            (rows.select(*self.columns, F.lit(batch).cast("long").alias("batch"))
             .write.mode("overwrite").parquet(f"{self.root}/changes-{batch:09d}"))

    def changes(self, batch: int) -> DataFrame:
        """The rows that one merge added."""
        return self._read([p for n, p in self._complete("changes").items() if n == batch])

    def logged(self) -> DataFrame:
        """All rows of the base and of later changes, with their ``batch``."""
        base, changes = self._parts()
        return self._read([*base, *changes.values()])

    def read(self) -> DataFrame:
        """The table's current rows."""
        return self.current(self.logged()).select(*self.columns)

    def _bytes(self, paths: list[str]) -> int:
        return sum(fs.getContentSummary(path).getLength() for path, fs in map(self._path, paths))

    def fold(self) -> bool:
        """Write a new base if the changes outweigh the present one."""
        base, changes = self._parts()
        due = len(changes) > MANY or len(changes) >= FEW and self._bytes(list(changes.values())) > self._bytes(base)
        if due:
            rows = self.current(self.logged()).select(*self.schema.fieldNames())
            rows.write.mode("overwrite").parquet(f"{self.root}/base-{max(changes):09d}")
        return due
