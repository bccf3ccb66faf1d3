"""Query results from operational relational databases.

``read_query`` runs a query on the source database through Spark's JDBC
source.  With a numeric partition column and its bounds, the read is split
into ``num_partitions`` range queries that executors run in parallel; without
them it is a single connection.  Credentials come from the caller (a secret
store, not code).  Loads then go through ``TableStore.replace`` so the target
is swapped atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, *, user: str | None = None,
               password: str | None = None, driver: str | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """The result of ``query`` as a DataFrame, optionally read in parallel ranges."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) AS source_query")
              .option("fetchsize", str(fetch_size)))
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def partition_bounds(spark: SparkSession, url: str, table: str, column: str,
                     **options) -> tuple[int, int]:
    """Minimum and maximum of ``column``, pushed down as one small query."""
    row = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
                     **options).collect()[0]
    return int(row["lo"]), int(row["hi"])
