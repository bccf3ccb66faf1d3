"""Test-set passages in a corpus, found through a positional inverted index.

The index is built by the corpus's own partitions: a segment covers about
128 KB of text and holds, for each word, the ascending places where it stands.
A word that is in every document is thus spread over all segments.  A phrase is
found by moving its words' lists back by the words' offsets and intersecting
them, from the word that is rarest in the whole corpus to the most common one;
most phrases end after one or two lists.

The index holds every word, so one index serves any number of test sets.  Test
items pass in blocks of limited size, each searched in the whole index; neither
the driver nor a task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.llm.words import (ALPHANUMERIC, find_words, hash_words, lower_ascii, positions_in, stored, text_slices,
                                unused_name)
from sitebook.sources.tables import read_table

WINDOW = 10
"""Consecutive words of an item that count as a leak; a shorter item must occur whole."""

NEAR_WORDS, NEAR_STRETCH = 5, 2
"""An item is near a place if its rarest words stand within so many times its length, in any order."""

SEGMENT_BYTES = 1 << 17
"""Text of a segment; its lists stay small enough for Java's heap to reuse their room at once."""

WORDS_AT_ONCE = 250_000
"""Words of test items that are searched at a time; an item is never divided, so a longer one is a block of its own."""

MATCHES = "array<struct<row: long, item: string, near: boolean>>"
_MATCHES = pa.list_(pa.struct([("row", pa.int64()), ("item", pa.string()), ("near", pa.bool_())]))


def index_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index, one row per segment.

    keys and bounds: documents and the numbers of their first words; terms,
    counts, places: the segment's words and their lists, as plain bytes since
    Spark only carries them; segment: its number.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, bounds in text_slices(batch.column(1), SEGMENT_BYTES):
                words = find_words(lower_ascii(data), bounds, ALPHANUMERIC)
                at = np.argsort(words.hashes, kind="stable")
                terms, counts = np.unique(words.hashes[at], return_counts=True)
                n = len(bounds) - 1
                keys = batch.column(0).slice(row, n)
                row += n
                yield pa.record_batch([
                    pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), keys),
                    pa.array([words.rows], pa.list_(pa.int64())), pa.array([terms.tobytes()]),
                    pa.array([counts.tobytes()]), pa.array([at.astype(np.int32).tobytes()])],
                    ["keys", "bounds", "terms", "counts", "places"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, text).mapInArrow(
        work, f"keys array<{kind}>, bounds array<long>, terms binary, counts binary, places binary")
    return stored(rows.withColumn("segment", F.monotonically_increasing_id()))


def term_frequencies(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """Occurrences in the whole corpus of each of the given words that it has."""
    terms = np.unique(terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for held, counts in zip(*batch.columns):
                at = positions_in(terms, np.frombuffer(held.as_py(), np.uint64))
                total[at[at >= 0]] += np.frombuffer(counts.as_py(), np.int64)[at >= 0]
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(terms[found].view(np.int64)), pa.array(total[found])], ["term", "n"])

    rows = index.select("terms", "counts").mapInArrow(work, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term & (1 << 64) - 1: r.n for r in rows.collect()}


class Queries:
    """The windows of some items, each with its words from rarest to most common."""

    def __init__(self, items: list[tuple[str, np.ndarray]], frequency: dict[int, int], window: int) -> None:
        self.terms = np.unique(np.concatenate([words for _, words in items]))
        count = np.array([frequency.get(int(t), 0) for t in self.terms])
        windows: dict[tuple[int, ...], set[str]] = {}
        self.near: list[tuple[str, np.ndarray, int]] = []
        for item, words in items:
            numbers = positions_in(self.terms, words)
            size = min(window, len(words))
            for i in range(len(words) - size + 1):
                windows.setdefault(tuple(numbers[i:i + size].tolist()), set()).add(item)
            rarest = sorted(set(numbers.tolist()), key=lambda t: count[t])[:NEAR_WORDS]
            if len(rarest) == NEAR_WORDS:
                self.near.append((item, np.array(rarest), NEAR_STRETCH * len(words)))
        self.windows = list(windows)
        self.items = [sorted(found) for found in windows.values()]
        self.order = [sorted(range(len(w)), key=lambda i: count[w[i]]) for w in self.windows]
        # short windows repeat their first word, which changes nothing for the presence test
        self.table = np.array([w + w[:1] * (window - len(w)) for w in self.windows])
        self.near_table = np.array([t for _, t, _ in self.near]).reshape(-1, NEAR_WORDS)


def search_segment(queries: Queries, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, bounds: np.ndarray
                   ) -> tuple[np.ndarray, set[tuple[int, str, bool]]]:
    """Which words of the segment are in a leaked window, and (row, item, only near) of all matches."""
    ends = np.cumsum(counts)
    at = positions_in(terms, queries.terms)
    lists = [places[ends[i] - counts[i]:ends[i]] if i >= 0 else places[:0] for i in at.tolist()]
    change, found = np.zeros(bounds[-1] + 1, np.int64), set()
    for w in np.flatnonzero((at >= 0)[queries.table].all(axis=1)):
        window, order = queries.windows[w], queries.order[w]
        start = lists[window[order[0]]] - order[0]
        for i in order[1:]:
            if not len(start):
                break
            start = start[positions_in(lists[window[i]], start + i) >= 0]
        if len(start):
            row = np.searchsorted(bounds, start, "right") - 1
            whole = (start >= 0) & (start + len(window) <= bounds[row + 1])
            np.add.at(change, start[whole], 1)
            np.add.at(change, start[whole] + len(window), -1)
            found.update((int(r), item, False) for r in set(row[whole].tolist()) for item in queries.items[w])
    for q in np.flatnonzero((at >= 0)[queries.near_table].all(axis=1)) if len(queries.near_table) else ():
        item, rarest, reach = queries.near[q]
        centre = lists[rarest[0]]
        row = np.searchsorted(bounds, centre, "right") - 1
        low, high = np.maximum(centre - reach, bounds[row]), np.minimum(centre + reach + 1, bounds[row + 1])
        for t in rarest[1:]:
            close = np.searchsorted(lists[t], low) < np.searchsorted(lists[t], high)
            low, high, row = low[close], high[close], row[close]
        found.update((int(r), item, True) for r in set(row.tolist()) if (int(r), item, False) not in found)
    return np.cumsum(change[:-1]) > 0, found


def search(index: DataFrame, items: list[tuple[str, np.ndarray]], window: int) -> DataFrame:
    """The stored matches of a block of items: for each segment with any, its words in leaked windows as bits."""
    queries = Queries(items, term_frequencies(index, np.concatenate([words for _, words in items])), window)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bounds = batch.column(1)[i].values.to_numpy(zero_copy_only=False)
                terms, counts, places = (np.frombuffer(batch.column(c)[i].as_py(), kind)
                                         for c, kind in ((2, np.uint64), (3, np.int64), (4, np.int32)))
                hit, found = search_segment(queries, terms, counts, places.astype(np.int64), bounds)
                if found:
                    yield pa.record_batch([
                        batch.column(0).slice(i, 1), pa.array([np.packbits(hit).tobytes()]),
                        pa.array([[dict(row=r, item=t, near=near) for r, t, near in found]], _MATCHES)],
                        ["segment", "hit", "matches"])

    return stored(index.select("segment", "bounds", "terms", "counts", "places").mapInArrow(
        work, f"segment long, hit binary, matches {MATCHES}"))


def matches_by_document(index: DataFrame, found: list[DataFrame]) -> DataFrame:
    """One row per document: key, n_words, n_hit, items (exact) and near_items (only near), both sorted.

    ``found`` has the matches of each block of items.
    """
    kind = index.schema["keys"].dataType.elementType.simpleString()
    none = index.sparkSession.createDataFrame([], f"segment long, hit binary, matches {MATCHES}")
    by_segment = reduce(DataFrame.unionByName, found, none).groupBy("segment").agg(
        F.collect_list("hit").alias("hits"), F.flatten(F.collect_list("matches")).alias("matches"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bounds = batch.column(1)[i].values.to_numpy(zero_copy_only=False)
                n = len(bounds) - 1
                hit = np.zeros(bounds[-1], np.uint8)
                for bits in batch.column(2)[i].as_py() or ():
                    hit |= np.unpackbits(np.frombuffer(bits, np.uint8))[:bounds[-1]]
                exact, near = [set() for _ in range(n)], [set() for _ in range(n)]
                for m in batch.column(3)[i].as_py() or ():
                    (near if m["near"] else exact)[m["row"]].add(m["item"])
                texts = pa.list_(pa.string())
                yield pa.record_batch([
                    batch.column(0)[i].values, pa.array(np.diff(bounds)),
                    pa.array(np.diff(np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])[bounds])),
                    pa.array([sorted(x) for x in exact], texts),
                    pa.array([sorted(x - y) for x, y in zip(near, exact)], texts)],
                    ["key", "n_words", "n_hit", "items", "near_items"])

    return index.select("segment", "keys", "bounds").join(by_segment, "segment", "left").select(
        "keys", "bounds", "hits", "matches").mapInArrow(
        work, f"key {kind}, n_words long, n_hit long, items array<string>, near_items array<string>")


def item_blocks(tests: DataFrame, item: str, item_text: str, words_at_once: int
                ) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Items as (id, word hashes), read partition by partition and handed on in blocks."""
    block, held = [], 0
    for name, text in tests.select(F.col(item).cast("string"), item_text).toLocalIterator():
        words = hash_words(text or "")
        if block and held + len(words) > words_at_once:
            yield block
            block, held = [], 0
        if len(words):
            block.append((name or "", words))
            held += len(words)
    if block:
        yield block


def find_leaks(docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", window: int = WINDOW, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """One row per document, see ``matches_by_document``.

    Items without words match nothing; a null item id counts as an empty one,
    and items with one id count as one.  Items with fewer than NEAR_WORDS
    different words have exact matches only.
    """
    index = index_words(docs, key, text)
    return matches_by_document(index, [search(index, block, window)
                                       for block in item_blocks(tests, item, item_text, words_at_once)])


def without_leaks(docs: DataFrame, tests: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a test item's window; all columns and other rows stay."""
    digest = unused_name(docs, "_digest")
    marked = docs.withColumn(digest, F.md5(text))
    leaks = find_leaks(marked, tests, key=digest, text=text).where("n_hit > 0").select(F.col("key").alias(digest))
    return marked.join(leaks.distinct(), digest, "left_anti").select(docs.columns)


def decontamination_job(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_leaks(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
