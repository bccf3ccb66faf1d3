"""Document fingerprints: Bloom filters of a text's most improbable passages.

Every 64 bytes of a text have an entropy.  How often each entropy occurs in the
corpus tells how improbable such a passage is; a passage that is the most
improbable of its surroundings is a feature.  Texts that share passages pick the
same features there, whatever stands around them.  The features go into a chain of
small Bloom filters, and two fingerprints are alike as far as their filters
have more bits in common than chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sitebook.llm.words import span_hashes

WINDOW = 64
"""Bytes of a passage, and also neighbouring passages that compete to be a feature."""

POPULAR = 16
"""Groups of neighbours in which a passage must be the most improbable one."""

FILTER_BITS = 2048
FEATURES = 160
"""Most features in one filter; about a third of its bits are then set."""

PIECE_BYTES = 1 << 20
"""Text that is looked at together; a task needs about 80 times as much memory."""

_U64 = np.uint64
_COUNTS = np.arange(1, WINDOW + 1)
_SUMS = np.concatenate([[0], np.rint(_COUNTS * np.log2(_COUNTS) * 1024).astype(np.int64)])
_STEPS = np.diff(_SUMS)
_SHIFT = 8
LEVELS = (int(_SUMS[-1]) >> _SHIFT) + 1
"""Entropies are told apart in this many levels, from 6 bits a byte (0) to none."""


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level of every 64 bytes; a shorter text has none."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    # An occurrence of a byte changes the sum of count * log2(count) by what the number of equal
    # bytes around it says, so running sums give all windows.
    order = np.argsort(data, kind="stable")
    places = data[order].astype(np.int64) * (len(data) + WINDOW) + order
    index = np.arange(len(data))
    before, after = np.empty_like(index), np.empty_like(index)
    before[order] = index - np.searchsorted(places, places - (WINDOW - 1))
    after[order] = np.searchsorted(places, places + (WINDOW - 1), "right") - index - 1
    sums = np.cumsum(_STEPS[before])[WINDOW - 1:]
    sums[1:] -= np.cumsum(_STEPS[after[:len(sums) - 1]])
    return sums >> _SHIFT


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """First and last + 1 passage of each piece, and its bytes; passages start inside it."""
    for low in range(0, max(1, len(data) - WINDOW + 1), PIECE_BYTES):
        yield low, min(low + PIECE_BYTES, len(data) - WINDOW + 1), data[low:low + PIECE_BYTES + WINDOW - 1]


def _binary(column: pa.Array) -> Iterator[np.ndarray]:
    for value in column.cast(pa.large_binary()):
        yield np.frombuffer(value.as_buffer() or b"", np.uint8)


def rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each entropy level in the whole corpus, the least frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for data in _binary(batch.column(0)):
                for _, _, piece in _pieces(data):
                    found += np.bincount(entropy_levels(piece), minlength=LEVELS)
        seen = np.flatnonzero(found)
        yield pa.record_batch([pa.array(seen), pa.array(found[seen])], ["level", "n"])

    rows = docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for r in rows:  # at most LEVELS
        counts[r.level] = r.n
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return ranks


def features(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the improbable passages, in text order, each once; a text under 64 bytes is one passage."""
    passages = len(data) - WINDOW + 1
    if passages < 1:
        return span_hashes(data, np.array([0]), np.array([len(data)]))[0][:len(data)]
    found = []
    for low, high, _ in _pieces(data):
        first = max(0, low - WINDOW + 1)
        part = data[first:high + 2 * (WINDOW - 1)]
        levels = entropy_levels(part)
        best = ranks[levels] << 32 | np.arange(len(levels))  # of equals the first one wins
        if len(levels) < WINDOW:
            chosen = np.array([best.min() & 0xFFFFFFFF])
        else:
            for step in (1, 2, 4, 8, 16, 32):
                best = np.minimum(best[:-step], best[step:])
            wins = np.bincount(best & 0xFFFFFFFF, minlength=len(levels))
            chosen = np.flatnonzero(wins >= (POPULAR if passages >= 2 * WINDOW else 1))
        chosen = chosen[(chosen + first >= low) & (chosen + first < high)]
        found.append(span_hashes(part, chosen, chosen + WINDOW)[0])
    hashes = np.concatenate(found)
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def filters(hashes: np.ndarray) -> bytes:
    """A chain of Bloom filters, each of at most FEATURES features with five bits each."""
    flags = np.zeros(-(-len(hashes) // FEATURES) * FILTER_BITS, bool)
    start = np.arange(len(hashes)) // FEATURES * FILTER_BITS
    for shift in range(0, 55, 11):
        flags[start + (hashes >> _U64(shift) & _U64(FILTER_BITS - 1)).astype(np.int64)] = True
    return np.packbits(flags).tobytes()


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """The text's fingerprint in base 64; equal texts have equal ones, an empty or null text an empty one."""
    @F.arrow_udf("string")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([base64.b64encode(filters(features(data, ranks))).decode() for data in _binary(texts)],
                           pa.string())

    return column(text)


def compare(one: str, other: str) -> float:
    """Mean share of bits in common beyond chance, for each filter with its best partner."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = sorted((np.frombuffer(base64.b64decode(f), _U64).reshape(-1, FILTER_BITS // 64)
                        for f in (one, other)), key=len)
    sizes = np.bitwise_count(many).sum(axis=1, dtype=np.int64)
    total = alike = 0.0
    for own in few:
        size = int(np.bitwise_count(own).sum(dtype=np.int64))
        common = np.bitwise_count(many & own).sum(axis=1, dtype=np.int64)
        chance = size * sizes / FILTER_BITS
        chance += 3 * np.sqrt(chance * (1 - size / FILTER_BITS) * (1 - sizes / FILTER_BITS))
        most = np.minimum(size, sizes)
        alike += size * float(np.max((common - chance) / np.maximum(most - chance, 1e-9), initial=0.0))
        total += size
    return min(1.0, alike / total)


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1; two empty ones are equal, a null one is empty."""
    return pa.array([compare(a or "", b or "") for a, b in zip(one.to_pylist(), other.to_pylist())], pa.float64())
