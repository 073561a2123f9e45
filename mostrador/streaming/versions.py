"""Versioned table sets for micro-batch jobs.

Each micro-batch writes its tables under ``<root>/v=<batch id>/`` and then a
commit marker.  A batch reads only the last *committed* version before its own
id, so a batch retried after a failure sees the same input and rewrites the
same output; a half-written version is never read.  Paths go through the
Hadoop file system API, so any store Spark can write to works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


class VersionedTables:
    """Numbered, atomically committed versions of a set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def version_dir(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def committed(self) -> list[int]:
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and self._fs.exists(self._path(f"{self.root}/{name}/{COMMIT_MARKER}")):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.committed() if v < version]
        return older[-1] if older else None

    def latest(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def write(self, version: int, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.version_dir(version)}/{name}")

    def read(self, version: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.version_dir(version)}/{name}")

    def commit(self, version: int) -> None:
        marker = self._path(f"{self.version_dir(version)}/{COMMIT_MARKER}")
        self._fs.create(marker, True).close()
