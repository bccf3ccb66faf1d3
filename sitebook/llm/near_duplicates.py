"""Near duplicates by the Jaccard similarity of word shingles, exact for every pair.

Two documents link when their sets of five-word shingles have a similarity of
at least 3/4.  If the shingles are put in any fixed global order, two linked
sets must share one within the first quarter of each (its prefix).  Filtering
under several orders leaves few candidates:

1. Equal sets become one class with a signature, so copies cost nothing further.
2. Order of hashes: a class stays only if enough of its prefix occurs in other
   classes.  Some megabytes of text send a shingle at most once, however many of its
   documents hold it, so a passage in all documents is no hot key.
3. Eight more orders of hashes: classes with the same first shingle link to the
   smallest of them if their texts confirm it.  This joins large groups of
   near copies at a cost that grows with their size, not its square.
4. Rarest shingles first: a set stays if other components hold three quarters of
   it.  It is first compared with one likely partner.  Then the pairs that share
   a prefix shingle under this order, early enough in both sets, and under the
   order of hashes are compared, which finds every link that is still missing.

Shingles are compared by 64-bit hashes, signatures have 128 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitebook.llm.components import components
from sitebook.llm.words import (NOT_SPACE, find_words, lower_ascii, mix, on_texts, positions_in, shingle_hashes, stored,
                                text_slices, unused_name)
from sitebook.sources.tables import read_table

SHINGLE = 5
ORDERS = 8
SLICES = 8
"""Slices of text whose shingles a task merges before it sends them on."""

BUCKET_SHINGLES = 500_000
"""About how many prefix shingles a task compares at a time; it needs some 100 bytes for each."""

_U64 = np.uint64
FIRSTS = "n long, signature binary, firsts array<long>"


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending different shingle hashes of each row, and the rows' bounds in them.

    A row with fewer than five words has its whole sequence as one shingle.
    """
    words = find_words(lower_ascii(data), bounds, NOT_SPACE)
    tokens, start = shingle_hashes(words, SHINGLE)
    rows = np.searchsorted(words.rows, start, "right") - 1
    sizes = np.diff(words.rows)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    whole = []
    for row in short:
        joined = np.zeros(1, _U64)
        for word in words.hashes[words.rows[row]:words.rows[row + 1]]:
            joined = mix(joined + word + _U64(1))
        whole.append(joined[0])
    tokens, rows = np.concatenate([tokens, np.array(whole, _U64)]), np.concatenate([rows, short])
    order = np.lexsort((tokens, rows))
    tokens, rows = tokens[order], rows[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    return tokens[new], np.searchsorted(rows[new], np.arange(len(bounds)))


def prefix_size(n: np.ndarray, shared: np.ndarray | int = 1) -> np.ndarray:
    """First tokens of a set of n among which each linked set has at least ``shared``."""
    return n - (3 * n + 3) // 4 + shared


def signatures(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two 64-bit sums for each set; zeros for an empty one."""
    sums = [np.concatenate([np.zeros(1, _U64), np.cumsum(mix(tokens ^ _U64(k)), dtype=_U64)]) for k in (1, 2)]
    return np.column_stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums])


def describe(data: np.ndarray, bounds: np.ndarray) -> dict:
    tokens, rows = shingle_sets(data, bounds)
    sums = signatures(tokens, rows)
    return {"n": np.diff(rows), "signature": [s.tobytes() for s in sums],
            "class_no": (sums[:, 0] >> _U64(16)).view(np.int64)}


def first_shingles(data: np.ndarray, bounds: np.ndarray) -> dict:
    """The signature and the first shingle under each of ORDERS orders; texts must have words."""
    tokens, rows = shingle_sets(data, bounds)
    firsts = [np.minimum.reduceat(mix(tokens ^ _U64(1000 + k)), rows[:-1]) for k in range(ORDERS)]
    return {"n": np.diff(rows), "signature": [s.tobytes() for s in signatures(tokens, rows)],
            "firsts": np.column_stack(firsts).view(np.int64).tolist()}


def all_shingles(data: np.ndarray, bounds: np.ndarray) -> dict:
    tokens, rows = shingle_sets(data, bounds)
    return {"tokens": [tokens[a:b].view(np.int64) for a, b in zip(rows[:-1], rows[1:])]}


def bucket_count(rows: DataFrame, least: int) -> int:
    """Buckets that hold BUCKET_SHINGLES each when ``rows`` have ``n`` shingles; ``least`` for small inputs."""
    prefixes = rows.agg(F.sum(F.least("n", 5 * F.col("n") / 16 + 1))).first()[0] or 0
    return max(least, math.ceil(prefixes / BUCKET_SHINGLES))


def classes_that_share(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """(class_no, shared): how many prefix shingles of a class other classes hold; never too few.

    class_no are the first 48 bits of the signature.  Shingles are dealt into
    buckets by their hash; a bucket's rows hold packed arrays of 10 bytes a shingle.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (s for batch in batches for s in text_slices(batch.column(0)))
        while group := list(islice(slices, SLICES)):
            parts, seen = [], np.zeros(0, _U64)
            for data, bounds in group:
                tokens, rows = shingle_sets(data, bounds)
                sizes = np.diff(rows)
                numbers = signatures(tokens, rows)[:, 0] >> _U64(16)
                once = np.zeros(len(sizes), bool)
                once[np.unique(numbers, return_index=True)[1]] = True
                once &= (sizes > 0) & ~np.isin(numbers, seen)  # copies among these slices add nothing
                seen = np.concatenate([seen, numbers[once]])
                take = np.where(once, np.minimum(sizes, prefix_size(sizes, (sizes + 15) // 16)), 0)
                at = np.repeat(rows[:-1] - np.cumsum(take) + take, take) + np.arange(take.sum())
                parts.append((tokens[at], np.repeat(numbers, take)))
            tokens, numbers = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            del parts
            order = np.argsort(tokens, kind="stable")
            tokens, numbers = tokens[order], numbers[order]
            new = np.ones(len(tokens) + 1, bool)
            new[1:-1] = tokens[1:] != tokens[:-1]
            known = ~(new[:-1] & new[1:])  # another class of these slices holds it
            found, shared = np.unique(numbers[known], return_counts=True)
            tokens, numbers, known = tokens[new[:-1]], numbers[new[:-1]], known[new[:-1]]
            bucket = (tokens % _U64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            tokens, numbers = (tokens[order] // _U64(buckets)).astype("<u4"), (numbers * _U64(2) + known)[order]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            low, high = (numbers & _U64(0xFFFFFFFF)).astype("<u4"), (numbers >> _U64(32)).astype("<u4")
            rows = [i for i in range(buckets) if cuts[i] < cuts[i + 1]]
            home = rows[int(tokens.sum()) % len(rows)] if rows else -1  # takes the counts; not always the first
            yield pa.record_batch([
                pa.array(rows, pa.int32()),
                *(pa.array([a[cuts[i]:cuts[i + 1]].tobytes() for i in rows], pa.binary()) for a in (tokens, low, high)),
                pa.array([(found if i == home else found[:0]).view(np.int64) for i in rows], pa.list_(pa.int64())),
                pa.array([shared if i == home else shared[:0] for i in rows], pa.list_(pa.int64()))],
                ["bucket", "tokens", "low", "high", "found", "shared"])

    def meet(table: pa.Table) -> pa.Table:
        tokens, low, high = (np.frombuffer(b"".join(table[c].to_pylist()), "<u4") for c in ("tokens", "low", "high"))
        numbers = high.astype(_U64) << _U64(32) | low
        order = np.argsort(tokens, kind="stable")
        tokens, numbers = tokens[order], numbers[order]
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        own = numbers >> _U64(1)
        several = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
        several = np.repeat(several, np.diff(np.append(starts, len(tokens)))) & (numbers & _U64(1) == 0)
        found, shared = np.unique(own[several], return_counts=True)
        return pa.table({
            "class_no": np.concatenate([found.view(np.int64), *(x for x in table["found"].to_numpy())]),
            "shared": np.concatenate([shared, *(x for x in table["shared"].to_numpy())])})

    dealt = docs.select(text).mapInArrow(
        deal, "bucket int, tokens binary, low binary, high binary, found array<long>, shared array<long>")
    return (dealt.groupBy("bucket").applyInArrow(meet, "class_no long, shared long")
            .groupBy("class_no").agg(F.sum("shared").alias("shared")))


def needed(n: Column) -> Column:
    """Least number of shared prefix shingles of a set of n that has a link."""
    return F.ceil(3 * n / 64)


def similar(one: pa.Array, other: pa.Array) -> pa.Array:
    """Is the similarity of two texts at least 3/4?  Pairs that share no prefix shingle are not counted out."""
    def sets(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        codes, found = column.dictionary_encode(), []
        for data, bounds in text_slices(codes.dictionary):
            tokens, rows = shingle_sets(data, bounds)
            found += [tokens[a:b] for a, b in zip(rows[:-1], rows[1:])]
        return found, codes.indices.to_numpy(zero_copy_only=False)

    def linked(a: np.ndarray, b: np.ndarray) -> bool:
        first_a, first_b = a[:prefix_size(len(a))], b[:prefix_size(len(b))]
        if not (positions_in(first_a, first_b) >= 0).any():
            return False
        both = int(np.count_nonzero(positions_in(a, b) >= 0))
        return 100 * both >= 75 * (len(a) + len(b) - both)

    found = []
    for at in range(0, len(one), 1000):
        (ones, i), (others, j) = sets(one.slice(at, 1000)), sets(other.slice(at, 1000))
        found += [linked(ones[a], others[b]) for a, b in zip(i, j)]
    return pa.array(found, pa.bool_())


def confirmed(pairs: DataFrame, texts: DataFrame, by: str = "signature") -> DataFrame:
    """Signatures (a, b) of the pairs whose texts are similar; pairs name texts by the column ``by``."""
    for c in ("a", "b"):
        side = texts.select(F.col(by).alias(c), F.col("signature").alias(f"sig_{c}"), F.col("text").alias(f"text_{c}"))
        pairs = pairs.join(side, c)
    compare = F.arrow_udf(similar, "boolean")
    return pairs.where(compare("text_a", "text_b")).select(F.col("sig_a").alias("a"), F.col("sig_b").alias("b"))


def between_components(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components."""
    for c in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}")), c, "left")
    return (pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))


def star_links(texts: DataFrame) -> DataFrame:
    """Links of classes with the smallest class that has the same first shingle under some order."""
    firsts = texts.select("signature", F.posexplode("firsts").alias("order", "shingle"))
    centres = firsts.groupBy("order", "shingle").agg(F.min("signature").alias("b"))
    stars = stored(firsts.join(centres, ["order", "shingle"]).select(F.col("signature").alias("a"), "b")
                   .where("a != b").distinct())
    links = stored(confirmed(stars.groupBy("a").agg(F.min("b").alias("b")), texts))
    rest = between_components(stars, components(links))
    return links.union(stored(confirmed(rest, texts)))


def open_prefixes(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(number, token, group, n, left): prefix shingles, rarest first, of sets that may link to another component.

    ``left`` counts the shingles from this one to the end that other components hold.
    """
    shingles = on_texts("tokens array<long>", all_shingles)
    component = F.when(F.col("component").isNotNull(), F.xxhash64("component"))
    tokens = (texts.join(groups.withColumnRenamed("node", "signature"), "signature", "left")
              .select("number", F.coalesce(component, "number").alias("group"),
                      F.explode(shingles("text").tokens).alias("token")))
    elsewhere = (tokens.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                             F.count("*").alias("holders")).where("low != high"))
    shared = stored(tokens.join(elsewhere.select("token", "holders"), "token"))
    # a link needs three quarters of a set in one other component, so as many in all of them
    open_sets = (shared.groupBy("number").count().join(texts.select("number", "n"), "number")
                 .where("4 * count >= 3 * n").select("number", "n"))
    # Shingles of one component come before all others and link nothing, so the prefix is what
    # lies far enough from the end.
    left = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("holders"), "token"))
    return (shared.join(open_sets, "number").withColumn("left", left).where("4 * left >= 3 * n")
            .select("number", "token", "group", "n", "left"))


def remaining_links(texts: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that join all components which any link joins.

    Each set is first compared with one of another component: of those that share
    a prefix shingle with it, the one that others hold most of.  That joins
    most of what belongs together; then all pairs between components are compared.
    """
    prefix = stored(open_prefixes(texts, groups))
    centres = prefix.groupBy("token").agg(F.max(F.struct(
        (F.col("left") / F.col("n")).alias("share"), F.col("number").alias("b"), F.col("group").alias("of"))).alias("centre"))
    likely = (prefix.join(centres, "token").where("group != centre.of")
              .groupBy(F.col("number").alias("a")).agg(F.max("centre").alias("centre")).select("a", "centre.b"))
    found = stored(confirmed(likely, texts, "number"))

    joined = components(links.union(found)).select(F.xxhash64("node").alias("number"), F.xxhash64("component").alias("joined"))
    prefix = prefix.join(joined, "number", "left").withColumn("group", F.coalesce("joined", "group"))
    one, other = (prefix.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("number", "group", "n", "left")))
                  for side in ("a", "b"))
    # From the first shingle that two sets share, neither has more of them than shingles left; a link
    # needs three sevenths of both sizes together.
    pairs = (one.join(other, "token").where("number_a < number_b and group_a != group_b")
             .where("7 * least(left_a, left_b) >= 3 * (n_a + n_b)")
             .select(F.col("number_a").alias("a"), F.col("number_b").alias("b")).distinct())
    return found.union(stored(confirmed(stored(pairs), texts, "number")))


def grouped(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``near_duplicates`` with each text's digest, and whether another row stands for its group."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("digest"),
                              on_texts("n long, signature binary, class_no long", describe)("text").alias("d"))
                  .select("doc_id", "digest", "d.*"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")).alias("first")
    classes = rows.where("n > 0").groupBy("signature", "class_no", "n").agg(first)

    buckets = bucket_count(rows, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    sharing = classes_that_share(docs, "text", buckets)
    wanted = (classes.join(sharing, "class_no").where(F.col("shared") >= needed(F.col("n")))
              .select(F.col("first.doc_id").alias("wanted"), F.col("first.digest").alias("digest")))
    # an id may repeat or be null, so its text's digest must match as well
    same = F.col("doc_id").eqNullSafe(F.col("wanted")) & (F.xxhash64("text") == F.col("digest"))
    texts = stored(docs.join(wanted, same, "left_semi").withColumn("d", on_texts(FIRSTS, first_shingles)("text"))
                   .select("text", "d.*").dropDuplicates(["signature"])).withColumn("number", F.xxhash64("signature"))

    links = star_links(texts)
    groups = stored(components(links))
    more = remaining_links(texts, links, groups)
    if not more.isEmpty():
        groups = stored(components(links.union(more)))

    named = (classes.select("signature", "first").join(groups.withColumnRenamed("node", "signature"), "signature", "left")
             .withColumn("component", F.coalesce("component", "signature")))
    smallest = named.groupBy("component").agg(F.min("first").alias("kept"))
    named = named.join(smallest, "component").select("signature", "kept")
    is_kept = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("digest") == F.col("kept.digest"))
    return rows.join(named, "signature", "left").select(
        "doc_id", "digest", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("kept.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        ((F.col("n") > 0) & ~is_kept).alias("repeats"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    component_id is the smallest key that links reach, the document's own
    included.  Documents without words link with nothing.  Rows with one key are
    told apart by their texts; a null key counts only if a class has no other.
    """
    return grouped(docs, key, text).select("doc_id", "n_shingles", "component_id")


def near_duplicates_job(spark: SparkSession, source: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(read_table(spark, source, "documents"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest key; all columns stay.

    Rows with one key are told apart by their texts; those that repeat both
    count once.  Documents without words stay.
    """
    digest, *of = (unused_name(docs, name) for name in ("_digest", "_repeated_key", "_repeated_digest"))
    repeats = grouped(docs, key, text).where("repeats").select("doc_id", "digest").distinct().toDF(*of)
    same = F.col(key).eqNullSafe(F.col(of[0])) & (F.col(digest) == F.col(of[1]))
    return (docs.withColumn(digest, F.xxhash64(text)).join(repeats, same, "left_anti")
            .dropDuplicates([key, digest]).select(docs.columns))
