"""Source tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; the schema comes from the files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_state(spark: SparkSession, folder: str, *names: str) -> tuple:
    """A value that changes when a file of the tables does: from paths, sizes and times, without reading them."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{folder.rstrip('/')}/{name}.parquet" for name in names]))
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(digest)).first())


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
