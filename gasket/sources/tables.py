"""Versioned Parquet tables: write the next version, then publish it.

A table lives in a folder of data folders ``v00000001``, ``v00000002``, ...
and a ``commits`` log.  Each log row names a version and the data folders
that make it up.  A version becomes visible only when its row is appended to
the log after its data is fully written, so readers see either the previous
or the next version, never a partial or empty one.  :meth:`write` replaces
the contents; :meth:`append` adds a folder of new rows and keeps the earlier
folders, so an append-only table is never rewritten; :meth:`replace_parts`
writes some parts (months, say) anew and keeps the folders of the others.
One writer per table is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in the file system that Spark itself would use for the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


LOG_SCHEMA = "version int, paths array<string>"
# After so many appends, their folders are merged into one: a reader opens few files after years of daily loads.
MERGE_AFTER = 50


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: tuple[int, list[str]] | None = None  # the version that this object last found or published

    def _log(self) -> str:
        return f"{self.root}/commits"

    def _latest(self) -> tuple[int, list[str]]:
        """The latest published version and its data folders; (0, []) when none."""
        if self._known is not None:
            return self._known
        if not path_exists(self.spark, self._log()):
            return 0, []
        row = (self.spark.read.schema(LOG_SCHEMA).parquet(self._log())
               .agg(F.max_by("paths", "version").alias("paths"), F.max("version").alias("v")).first())
        if row.v is None:
            return 0, []
        self._known = (int(row.v), list(row.paths))
        return self._known

    def version(self) -> int:
        """The latest published version, 0 when nothing is published."""
        return self._latest()[0]

    def paths(self) -> list[str]:
        """The data folders of the latest version."""
        return self._latest()[1]

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def read(self) -> DataFrame:
        v, paths = self._latest()
        if v == 0:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.spark.read.parquet(*paths)

    def exists(self) -> bool:
        return self.version() > 0

    def _publish(self, v: int, paths: list[str]) -> None:
        log = self.spark.createDataFrame([(v, paths)], LOG_SCHEMA)
        log.write.mode("append").parquet(self._log())
        self._known = (v, list(paths))

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the whole next version and publish it; returns the version."""
        v = self.version() + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(v))
        self._publish(v, [self.path(v)])
        return v

    def append(self, df: DataFrame, base: list[str] | None = None) -> int:
        """Publish a version made of the current folders plus a new folder of ``df``.

        ``base`` gives the folders to start from when nothing is published yet
        (for example the dataset a store already holds).
        """
        v, paths = self._latest()
        paths = paths if v else list(base or [])
        df.write.mode("overwrite").parquet(self.path(v + 1))
        self._publish(v + 1, paths + [self.path(v + 1)])
        self._merge_appended()
        return v + 1

    def _merge_appended(self) -> None:
        """Once many single appends have piled up, publish the same rows with those in one folder."""
        v, paths = self._latest()
        first = len(paths)
        while first > 1 and re.search(r"/v\d+$", paths[first - 1]):
            first -= 1
        if len(paths) - first > MERGE_AFTER:
            merged = f"{self.path(v + 1)}-merged"
            self.spark.read.parquet(*paths[first:]).write.parquet(merged)
            self._publish(v + 1, paths[:first] + [merged])

    def replace_parts(self, df: DataFrame, part: str, values: list | None = None, gathered: bool = False) -> int:
        """Publish a version in which ``df`` replaces the parts with the given ``values`` of column ``part``.

        The other parts' folders stay as they are.  ``values`` must cover all
        of ``df``; without it, ``df`` is the whole table.  Rows of a part that
        lie ``gathered`` in few tasks are written from there.  Readers get the
        table without the column ``part``.
        """
        v, paths = self._latest()
        folder = self.path(v + 1)
        # Rows of one part meet in as few files as their size allows.
        rows = df if gathered else df.hint("rebalance", F.col(part))
        rows.write.mode("overwrite").partitionBy(part).parquet(folder)
        replaced = {f"{part}={value}" for value in values or []}
        kept = [] if values is None else [p for p in paths if p.rsplit("/", 1)[-1] not in replaced]
        jvm_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        found = jvm_path(folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(
            jvm_path(folder, f"{part}=*"))
        written = [f"{folder}/{status.getPath().getName()}" for status in found]
        if not kept + written:  # an empty table still has columns
            df.drop(part).write.parquet(f"{folder}/{part}=none")
            written = [f"{folder}/{part}=none"]
        self._publish(v + 1, kept + written)
        return v + 1
