"""Snapshot store: atomically published versions of a table.

Each publish writes a complete new version folder ``<root>/<table>/v-<seq>-<id>``
with Spark's Parquet writer.  A version becomes visible only when Spark's
commit protocol has written its ``_SUCCESS`` marker, and readers always take
the newest visible version.  So a job stopped part-way never exposes a
partial table: readers keep seeing the previous version in full, and a rerun
simply publishes a new version.  Many versions can be written at once, as numbered
parts of one folder.  Works on any Hadoop-compatible file system
(the listing goes through the Hadoop ``FileSystem`` API).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"
PART = "version"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, table: str) -> list[str]:
        """Visible versions of ``table``, oldest first."""
        base, fs = self._fs(f"{self.root}/{table}")
        if not fs.exists(base):
            return []
        out = []
        for name in sorted(st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory()):
            marker, _ = self._fs(f"{self.root}/{table}/{name}/{SUCCESS}")
            if name.startswith("v-") and fs.exists(marker):
                inside = [st.getPath().getName() for st in fs.listStatus(marker.getParent())]
                parts = sorted(int(part.split("=")[1]) for part in inside if part.startswith(f"{PART}="))
                out += [f"{name}/{PART}={part}" for part in parts] or [name]
        return out

    def current_path(self, table: str) -> str | None:
        vs = self.versions(table)
        return f"{self.root}/{table}/{vs[-1]}" if vs else None

    def _next_version(self, table: str) -> str:
        base, fs = self._fs(f"{self.root}/{table}")
        seq = 0
        if fs.exists(base):
            for st in fs.listStatus(base):
                name = st.getPath().getName()
                if name.startswith("v-"):
                    seq = max(seq, int(name.split("-")[1]) + 1)
        return f"v-{seq:08d}-{uuid.uuid4().hex[:8]}"

    def publish(self, table: str, df: DataFrame, schema: T.StructType | None = None) -> str:
        """Write ``df`` as the new version of ``table``; returns its path."""
        if schema is not None:
            df = df.select(*schema.fieldNames())
        path = f"{self.root}/{table}/{self._next_version(table)}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish_each(self, table: str, df: DataFrame, number: str, schema: T.StructType) -> None:
        """Write the rows of each value of the column ``number`` as a version of
        their own, in ascending order; they all become visible together."""
        path = f"{self.root}/{table}/{self._next_version(table)}"
        (df.select(*schema.fieldNames(), F.col(number).alias(PART)).hint("rebalance", PART)
         .write.mode("errorifexists").partitionBy(PART).parquet(path))

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The newest visible version, or an empty table when none exists."""
        path = self.current_path(table)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None
