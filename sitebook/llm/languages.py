"""Language of a text, from filters that know which languages hold each n-gram.

An n-gram is four bytes of lower-cased text, all signs and digits as spaces.
Learning counts n-grams by language over all given texts and keeps the usual
ones: at least ``RATE`` of a language's n-grams and a tenth of the highest rate
in any language, so a language has at most ``1 / RATE`` of them whatever the
corpus size.  They go into one Bloom filter per language, stored bit-sliced:
each slot holds one bit for every language, and and-ing an n-gram's slots gives
the languages that hold it.

A text's hits are counted by language, chance hits are taken off by the
filter's measured fill, and the language with most hits left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.llm.words import fold, mix, on_texts, per_row, text_slices
from sitebook.sources.tables import read_table

RATE = 1e-5
SLOTS_PER_GRAM = 8
HASHES = 3
UNKNOWN = "und"
RESULT = "language string, score double"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that starts at each byte, and whether it is inside its row and not blank."""
    plain = np.concatenate([_LETTERS[data], np.full(3, 32, np.uint8)]).astype(np.uint32)
    n = len(data)
    found = plain[:n] | plain[1:n + 1] << 8 | plain[2:n + 2] << 16 | plain[3:n + 3] << 24
    use = (plain[1:n + 1] != 32) | (plain[2:n + 2] != 32)
    for i in range(1, 4):
        ends = bounds[1:] - i
        use[ends[ends >= bounds[:-1]]] = False
    return found, use


@dataclass
class Filters:
    """slots: bit l of a slot is set by n-grams of language l; chance: share of unknown n-grams that hit."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, sets: dict[str, np.ndarray]) -> Filters:
        languages = sorted(sets)
        size = 1 << max(10, int(SLOTS_PER_GRAM * sum(map(len, sets.values()))).bit_length())
        # one bit for each language; above 64 languages a slot has several numbers
        slots = np.zeros((-(-max(len(languages), 1) // 64), size), np.uint64)
        for i, language in enumerate(languages):
            for at in slots_of(sets[language], size):
                slots[i // 64, at] |= np.uint64(1 << i % 64)
        fill = [np.count_nonzero(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) / size
                for i in range(len(languages))]
        if len(languages) <= 8:
            slots = slots.astype(np.uint8)
        return cls(languages, slots, np.array(fill) ** HASHES)

    def holders(self, found: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of all languages that hold it."""
        masks = None
        for at in slots_of(found, self.slots.shape[1]):
            masks = self.slots[:, at] if masks is None else masks & self.slots[:, at]
        return masks


def slots_of(found: np.ndarray, size: int) -> Iterator[np.ndarray]:
    spread = mix(found.astype(np.uint64) + np.uint64(1))
    for i in range(HASHES):
        yield (spread >> np.uint64(21 * i) & np.uint64(size - 1)).astype(np.int64)


def learn(docs: DataFrame, text: str = "text", language: str = "lang") -> Filters:
    """Filters from all rows with a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(1).dictionary_encode()
            names, row = codes.dictionary, 0
            of_row = codes.indices.to_numpy(zero_copy_only=False)
            for data, bounds in text_slices(batch.column(0)):
                found, use = grams(data, bounds)
                code = np.repeat(of_row[row:row + len(bounds) - 1], np.diff(bounds)).astype(np.uint64)
                row += len(bounds) - 1
                keys, n = np.unique(code[use] << np.uint64(32) | found[use], return_counts=True)
                yield pa.record_batch([names.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                                       pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
                                      ["language", "gram", "n"])

    counts = (docs.where(F.col(language).isNotNull()).select(text, language)
              .mapInArrow(count, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    usual = (counts.join(F.broadcast(totals), "language").withColumn("rate", F.col("n") / F.col("total"))
             .where(F.col("rate") >= RATE).select("language", "gram", "rate").toPandas())
    usual = usual[usual.rate >= usual.groupby("gram").rate.transform("max") / 10]
    return Filters.of({name: rows.gram.to_numpy() for name, rows in usual.groupby("language")})


def has_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    plain = _LETTERS[data]
    ascii_letters = per_row((plain != 32) & (plain < 128), bounds) > 0
    for row in np.flatnonzero(~ascii_letters & (per_row(plain >= 128, bounds) > 0)):
        ascii_letters[row] = any(c.isalpha() for c in data[bounds[row]:bounds[row + 1]].tobytes().decode())
    return ascii_letters


def with_language(docs: DataFrame, filters: Filters, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name`` (replaced if there is one): language and score.

    A text without letters, or null, is ``und`` with score 0.  Texts whose
    n-grams no filter holds get the first language, also with score 0.  The score is
    the winner's share of all hits beyond chance.
    """
    def work(data: np.ndarray, bounds: np.ndarray) -> dict:
        if not filters.languages:
            return {"language": [UNKNOWN] * (len(bounds) - 1), "score": np.zeros(len(bounds) - 1)}
        found, use = grams(data, bounds)
        masks = filters.holders(found)
        total = per_row(use, bounds)
        hits = np.array([per_row(use & (masks[i // 64] >> masks.dtype.type(i % 64) & masks.dtype.type(1) > 0), bounds)
                         for i in range(len(filters.languages))])
        chance = filters.chance[:, None]
        hits = np.maximum(0.0, (hits - chance * total) / (1 - chance))
        best, letters = hits.argmax(axis=0), has_letter(data, bounds)
        share = hits.max(axis=0) / np.maximum(hits.sum(axis=0), 1e-9)
        return {"language": [filters.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)],
                "score": np.where(letters, np.minimum(share, 1.0), 0.0)}

    return docs.withColumn(name, on_texts(RESULT, work)(F.col(text)))


def language_job(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fifth."""
    docs = read_table(spark, source, "documents")
    filters = learn(docs.where(fold("doc_id", 5) != 0))
    return (with_language(docs.select("doc_id", "text"), filters)
            .select("doc_id", (F.coalesce(fold("doc_id", 5), F.lit(1)) == 0).alias("held_out"),
                    F.col("language.language").alias("lang_pred"), F.col("language.score").alias("score")))
