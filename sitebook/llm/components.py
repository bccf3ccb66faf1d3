"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebook.llm.words import stored

FILE_LINKS = 1_000_000
"""Links that a round writes to one file."""

LEAST_FILES = 8


def settled(links: DataFrame) -> bool:
    """Has every node either one link, to the root of its component, or only links from others?"""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 or up = 1 and down = 1").isEmpty())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Two steps alternate until every component is a star around its smallest
    node: every node links its larger neighbours, then its smaller ones, to the
    smallest node it knows.  This takes about log(size)^2 rounds in the worst case,
    one or two on stars.  A round never has more links than the one before, so it
    writes as many files as the first links need, not one for each shuffle partition.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct())
    files = max(LEAST_FILES, math.ceil(links.count() / FILE_LINKS))
    while not settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(larger.where("a != b").distinct().coalesce(files))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = stored(smaller.union(least.select("a", "least")).distinct().coalesce(files))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
