"""Groups spelling variants: words that differ by one letter from a far more frequent one.

Looking up every possible one-letter edit of every word in the vocabulary would
shuffle hundreds of keys a word.  Instead all tasks get Bloom filters of the
vocabulary, one for each word length, and probe them with the edits.  Only
the few that may be words are joined to the vocabulary, by hash, and a last
comparison of both words removes what is not one edit apart.  The result is exact.

A broadcast never exceeds ROUND_BYTES: a larger vocabulary is probed in several rounds,
each with the filters of some lengths, or with a part of one filter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sitebook.llm.words import mix, stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_RATIO = 10
"""How many times more frequent than a word its form must be."""

LONGEST = 64
"""Words of this many letters and more share a filter."""

BITS_PER_WORD = 24
PART_BLOCKS = 1 << 13
"""64-bit blocks of a filter that are built together: 64 KB, for 22,000 words."""

ROUND_BYTES = 64 << 20
WORDS_AT_ONCE = 100_000
"""Different words that a task counts before it sends them on."""

CELLS_AT_ONCE = 1 << 16
_U64 = np.uint64
_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93
_BACK = _U64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS,
                count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): longest runs of a-z and U+00C0 to U+00FF after lower-casing A-Z, with their occurrences.

    Null texts have no words; repeated rows count each time.
    """
    run = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % letters)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(found), pa.binary()).cast(pa.string()),
                                    pa.array(list(found.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()):
                found.update(m.group() for m in run.finditer((value.as_py() or b"").lower()))
                if len(found) > WORDS_AT_ONCE:
                    yield counted()
                    found.clear()
        yield counted()

    return (docs.select(text).mapInArrow(tally, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count))


def _letters(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index and letters (one row a word, one byte a letter) of some words of one length at a time."""
    coded = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.array([len(w) for w in coded], np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        step = max(1, CELLS_AT_ONCE // int(size))
        for part in (at[i:i + step] for i in range(0, len(at), step)):
            yield part, np.frombuffer(b"".join(coded[i] for i in part), np.uint8).reshape(len(part), size)


def _powers(size: int) -> np.ndarray:
    steps = np.full(size, _BASE, _U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=_U64)


@F.arrow_udf(LongType())
def word_hash(words: pa.Array) -> pa.Array:
    hashes = np.zeros(len(words), _U64)
    for at, letters in _letters(words):
        hashes[at] = mix((_VALUES[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=_U64))
    return pa.array(hashes.view(np.int64))


def edit_hashes(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(letters lost, word index, hash) of every edit that leads to a partner.

    One of two near words always reaches the other by losing a letter or by
    replacing one with a later letter of the alphabet, so nothing else is tried.
    """
    powers = _powers(letters.shape[1])
    terms = _VALUES[letters] * powers
    upto = np.cumsum(terms, axis=1, dtype=_U64)
    total = upto[:, -1:]
    first_of_run = np.ones(letters.shape, bool)  # losing any letter of a run gives the same word
    first_of_run[:, 1:] = letters[:, 1:] != letters[:, :-1]
    row, column = np.nonzero(first_of_run)
    yield 1, row, mix(((upto - terms) + (total - upto) * _BACK)[row, column])
    for letter in alphabet:
        row, column = np.nonzero(letters < letter)
        yield 0, row, mix(total[row, 0] - terms[row, column] + _VALUES[letter] * powers[column])


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The four bits that a word sets in its block."""
    return reduce(np.bitwise_or, (_U64(1) << (hashes >> _U64(k) & _U64(63)) for k in (40, 46, 52, 58)))


def filter_rounds(words: DataFrame) -> tuple[dict[int, int], list[list[tuple[int, int]]]]:
    """Blocks of each length's filter, and the (length, part) that each round broadcasts."""
    counts = words.groupBy("length").count().collect()  # at most LONGEST rows
    blocks = {r.length: r["count"] * BITS_PER_WORD // 64 + 1 for r in counts}
    parts = [(length, part) for length in sorted(blocks) for part in range(-(-blocks[length] // PART_BLOCKS))]
    step = ROUND_BYTES // (8 * PART_BLOCKS)
    rounds, size = [[]], 0
    for length, part in parts:
        own = min(PART_BLOCKS, blocks[length] - part * PART_BLOCKS)
        if size + own > step * PART_BLOCKS:
            rounds.append([])
            size = 0
        rounds[-1].append((length, part))
        size += own
    return blocks, rounds


def build_filters(words: DataFrame, blocks: dict[int, int], wanted: list[tuple[int, int]]
                  ) -> dict[int, tuple[int, np.ndarray]]:
    """For each length its first block and the blocks from there on; all together within ROUND_BYTES."""
    def build(table: pa.Table) -> pa.Table:
        length, part = table["length"][0].as_py(), table["part"][0].as_py()
        hashes = table["hash"].to_numpy()
        found = np.zeros(min(PART_BLOCKS, blocks[length] - part * PART_BLOCKS), _U64)
        np.bitwise_or.at(found, hashes % blocks[length] - part * PART_BLOCKS, _bits(hashes.view(_U64)))
        return pa.table({"length": table["length"][:1], "part": table["part"][:1],
                         "blocks": pa.array([found.tobytes()], pa.binary())})

    lengths = sorted({length for length, _ in wanted})
    size = F.create_map(*(F.lit(x) for n in lengths for x in (n, blocks[n])))[F.col("length")]
    part = F.floor(F.pmod("hash", size) / PART_BLOCKS).cast("int")
    own = F.struct("length", part).isin([F.struct(F.lit(n), F.lit(p)) for n, p in wanted])
    rows = (words.where(F.col("length").isin(lengths) & own).select("length", part.alias("part"), "hash")
            .groupBy("length", "part").applyInArrow(build, "length int, part int, blocks binary").collect())
    parts = {(r.length, r.part): r.blocks for r in rows}
    filters = {}
    for n in lengths:
        own = [p for m, p in wanted if m == n]
        none = {p: bytes(8 * min(PART_BLOCKS, blocks[n] - p * PART_BLOCKS)) for p in own}
        filters[n] = (own[0] * PART_BLOCKS,
                      np.frombuffer(b"".join(bytes(parts.get((n, p), none[p])) for p in own), _U64))
    return filters


def probable_pairs(words: DataFrame, alphabet: np.ndarray) -> DataFrame:
    """(hash, near_hash): a word and an edit of it that the filters hold."""
    blocks, rounds = filter_rounds(words)
    found = []
    for wanted in rounds:
        if not wanted:
            continue
        filters = words.sparkSession.sparkContext.broadcast(build_filters(words, blocks, wanted))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column("hash").to_numpy()
                pairs = [(own[:0], own[:0])]
                for at, letters in _letters(batch.column("word")):
                    for lost, row, hashes in edit_hashes(letters, alphabet):
                        length = min(letters.shape[1] - lost, LONGEST)
                        if length not in filters.value:
                            continue
                        low, held = filters.value[length]
                        place = hashes.view(np.int64) % blocks[length] - low
                        if len(held) < blocks[length]:
                            inside = (place >= 0) & (place < len(held))
                            row, hashes, place = row[inside], hashes[inside], place[inside]
                        bits = _bits(hashes)
                        hit = np.flatnonzero(held[place] & bits == bits)
                        pairs.append((own[at[row[hit]]], hashes[hit].view(np.int64)))
                yield pa.record_batch([pa.array(np.concatenate([p[i] for p in pairs])) for i in (0, 1)],
                                      ["hash", "near_hash"])

        lengths = {n for n, _ in wanted}
        probing = F.col("length").isin(sorted(lengths | {min(n + 1, LONGEST) for n in lengths}))
        found.append(words.where(probing).select("word", "hash").mapInArrow(probe, "hash long, near_hash long"))
    return reduce(DataFrame.union, found) if found else words.select("hash", F.col("hash").alias("near_hash"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words that are one inserted, deleted or replaced letter apart.

    ``words`` holds different words and their counts (word, n); each pair is given both ways.
    """
    words = stored(words.select("word", "n", F.least(F.char_length("word"), F.lit(LONGEST)).alias("length"),
                                word_hash("word").alias("hash")))
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(r.letter) for r in letters.collect() if r.letter), np.uint8)  # at most 90
    named = words.select("hash", "word", "n")
    near = named.toDF("near_hash", "near", "near_n")
    pairs = stored(probable_pairs(words, alphabet).join(near, "near_hash").join(named, "hash")
                   .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of (word, form).

    Every form is at least FORM_RATIO times as frequent as its word, so chains
    are short; each round doubles the steps that are known.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row for each word of (word, n): word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (of equals the first in code-point
    order) if it is at least FORM_RATIO times as frequent, else null; ``root`` is
    where following the forms ends, the word itself if it has none.
    """
    words = stored(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    near = stored(near.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                              F.when(is_form, -F.col("best.less")).alias("form_n")))
    ends = roots(near.where("form is not null"))
    return (words.join(near, "word", "left").join(ends, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
