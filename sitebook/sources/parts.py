"""Tables of which single parts, such as days, are replaced atomically.

Each write puts the new parts into a folder of its own,
``<root>/<name>_parts/write=<id>/<column>=<value>/``.  A small table ``<name>``
in the same store says which folder holds each part now; replacing it is the
commit.  Readers thus see all parts of a write or none, parts that a
write does not name keep their files, and a stopped write can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitebook.sources.store import TableStore


class PartedTable:
    """A table of one column's parts; ``schema`` includes that column.

    Its values name folders: dates, numbers or plain names, never NULL.
    """

    def __init__(self, store: TableStore, name: str, column: str, schema: StructType):
        self.store, self.name, self.column, self.schema = store, name, column, schema
        self.root = f"{store.root}/{name}_parts"

    def _places(self) -> DataFrame:
        """(part, write): the write that holds each part."""
        return self.store.ensure(self.name, "part string, write string")

    def read(self) -> DataFrame:
        """All current parts."""
        return self._at(self._places())

    def _at(self, places: DataFrame) -> DataFrame:
        spark = self.store.spark
        folders = [f"{self.root}/write={r.write}/{self.column}={r.part}" for r in places.collect()]  # one row per part
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.option("basePath", self.root).schema(self.schema).parquet(*folders)
        return rows.select(self.schema.names)

    def replace(self, rows: DataFrame, parts: DataFrame) -> DataFrame:
        """Put ``rows`` in place of the named ``parts`` (one column) and return these parts as written.

        Rows of other parts are not allowed; a named part without rows is gone afterwards.
        """
        write = uuid.uuid4().hex
        rows.write.partitionBy(self.column).parquet(f"{self.root}/write={write}")
        named = parts.select(F.col(parts.columns[0]).cast("string").alias("part")).distinct()
        written = self.store.spark.read.schema(self.schema).parquet(f"{self.root}/write={write}")
        filled = written.select(F.col(self.column).cast("string").alias("part")).distinct()
        places = self._places().join(named, "part", "left_anti").union(filled.withColumn("write", F.lit(write)))
        return self._at(self.store.replace_and_read(self.name, places.coalesce(1)).where(F.col("write") == write))
