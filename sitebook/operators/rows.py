"""Row-level helpers: dense row ids, stacking facts, tagged unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitebook.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row's position inside its partition in the lower 33 bits.
_ROW_BITS = 33


def with_row_id(rows: DataFrame, col: str = "row_id") -> DataFrame:
    """Add dense ids ``0 .. n-1`` to rows just read from a Parquet folder.

    A row's id is its place in its file plus the rows of the files before it, so
    it does not depend on how a scan splits the files.  Only one small row per
    file is broadcast.
    """
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    counts = rows.groupBy(file.alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = rows.select("*", file.alias("_file"), place.alias("_place")).join(F.broadcast(offsets), "_file")
    return placed.select(*rows.columns, (F.col("_offset") + F.col("_place")).alias(col))


def number_within(df: DataFrame, by: Sequence[str], order: Sequence,
                  col: str = "position") -> DataFrame:
    """``row_number() OVER (PARTITION BY by ORDER BY order)`` without one task per group.

    A plain window sends every row of a group to one task, so a group holding
    a third of the rows is sorted by one core.  Here the rows are range
    partitioned on ``by`` plus ``order`` (a hot group spans many partitions)
    and sorted inside each partition.  One small count per (partition, group)
    - at most partitions + groups rows - gives each group's rows in earlier
    partitions; a row's number is that plus its place inside the partition.

    ``order`` holds column names or sort expressions such as
    ``F.col("x").asc_nulls_last()``.  Rows that tie on ``by`` and ``order``
    get their numbers in no set order, as with ``row_number``.
    """
    keys = [F.col(c).asc() for c in by]
    sort = keys + [F.col(o) if isinstance(o, str) else o for o in order]
    # The counts and the rows must see the same partitions: a reliable
    # checkpoint (in the shared checkpoint folder) fixes them, whatever the
    # input's own row order, and survives lost executors.
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.repartitionByRange(*sort).sortWithinPartitions(*sort)
              .withColumn("_mid", F.monotonically_increasing_id())).checkpoint()
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    group_keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(by)]
    counts = tagged.groupBy(part.alias("_part"), *group_keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*[f"_k{i}" for i in range(len(by))]).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *[f"_k{i}" for i in range(len(by))], "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = part == F.col("_part")
    for i, c in enumerate(by):
        cond = cond & tagged[c].eqNullSafe(F.col(f"_k{i}"))
    # The join key holds the partition index, so even a shuffled join spreads a
    # hot group; adaptive execution broadcasts the small offsets from their
    # measured size.
    joined = tagged.join(offsets, cond)
    number = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return joined.select(*df.columns, number.alias(col))


def stack_facts(frames: Sequence[DataFrame], measures: Sequence[str]) -> DataFrame:
    """``UNION ALL`` by name; absent keys become NULL and absent measures 0."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.fillna(0.0, subset=list(measures))


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Stack frames of different schemas, padding with NULL and tagging each row."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
