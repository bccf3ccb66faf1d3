"""Atomic full-refresh tables on a shared file system.

A table is a folder of versions: ``<root>/<name>/v=<stamp>-<id>/``.  A write
goes to a fresh version folder; Spark's job commit writes ``_SUCCESS`` into it
only after every task has committed.  Readers take the newest version that has
the marker, so they see either the previous table or the new one, never a
half-written one, and a stopped write leaves the previous table in place.
Re-running a load on the same input yields an equal table.

Old versions are kept; pruning them is a retention job outside these loads.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="
_MARKER = "_SUCCESS"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system access through the Hadoop API, so any shared FS works --
    def _path(self, location: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(location)

    def _fs(self, path):
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        path = self._path(self.table_path(name))
        fs = self._fs(path)
        if not fs.exists(path):
            return []
        done = []
        for status in fs.listStatus(path):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith(_VERSION_PREFIX):
                if fs.exists(self._path(child.toString() + "/" + _MARKER)):
                    done.append(child.getName())
        return sorted(done)

    def current_path(self, name: str) -> str:
        found = self.versions(name)
        if not found:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self.table_path(name)}/{found[-1]}"

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name``; returns the version folder."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        target = f"{self.table_path(name)}/{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def ensure(self, name: str, schema) -> DataFrame:
        """The table, created empty with ``schema`` (a DDL string or StructType) if absent."""
        if not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], schema))
        return self.read(name)

    def new_scratch(self, name: str) -> str:
        """A fresh folder under ``<root>/_runs/<name>/`` for one run's own files."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/_runs/{name}/{stamp}-{uuid.uuid4().hex[:8]}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(name))

    def replace_many(self, tables: dict[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
        """Replace independent tables concurrently; returns each as read back.

        Each table is still its own atomic replace.  Submitting the writes from
        several threads lets Spark run their jobs side by side instead of
        leaving the cluster idle between small jobs.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            paths = dict(zip(tables, pool.map(lambda item: self.replace(*item), tables.items())))
        return {name: self.spark.read.parquet(path) for name, path in paths.items()}

    def replace_and_read(self, name: str, df: DataFrame,
                         partition_by: list[str] | None = None) -> DataFrame:
        # the known schema also reads a table without any file
        return self.spark.read.schema(df.schema).parquet(self.replace(name, df, partition_by))


def default_store(spark: SparkSession) -> TableStore:
    from sitebook.session import warehouse_root

    return TableStore(spark, warehouse_root(spark))
