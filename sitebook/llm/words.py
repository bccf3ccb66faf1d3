"""Words of a text column as 64-bit hashes, found for many rows at once with NumPy.

Scanning hundreds of gigabytes word by word in Python is slow; here a task
takes about half a megabyte of text at a time, finds every word's byte range and
gives it a hash.  Equal words always have equal hashes, on every machine;
different words share one with a chance of about 1 in 2^60.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitebook.session import warehouse_root

SLICE_BYTES = 1 << 19
"""Text that is hashed at a time; a task needs about 50 times as much memory."""

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n, modulo 2^64; kept for the next call."""
    if len(_powers.get(base, ())) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, _U64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=_U64)
    return _powers[base]


def byte_table(*members: int | range) -> np.ndarray:
    """A truth value for each byte."""
    table = np.zeros(256, bool)
    for m in members:
        table[list(m) if isinstance(m, range) else m] = True
    return table


SPACE = byte_table(range(9, 14), 32)
NOT_SPACE = ~SPACE
ALPHANUMERIC = byte_table(range(48, 58), range(97, 123), range(128, 256))
"""Digits, lower-case letters and all that is not ASCII; for lower-cased text."""


@dataclass
class Words:
    """Words in text order. Those of row i are numbers rows[i] to rows[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    prefixes: dict[int, np.ndarray]

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and row bounds of about ``size`` bytes of rows at a time; null is empty."""
    if not len(column):
        return
    column = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        stop = min(stop, row + size // 64, len(column))
        yield data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, all else as it is."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                prefixes: Iterable[int] = ()) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Hash of each byte range, and of its first k bytes (0 where it has no more than k)."""
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data))[:len(data)], out=sums[1:])
    back = _power(pow(_BASE, -1, 1 << 64), len(data))[starts]
    short = {}
    for k in prefixes:
        longer = ends - starts > k
        cut = np.where(longer, starts + k, starts)
        short[k] = np.where(longer, mix((sums[cut] - sums[starts]) * back + _U64(k)), _U64(0))
    return mix((sums[ends] - sums[starts]) * back), short


def find_words(data: np.ndarray, bounds: np.ndarray, members: np.ndarray, prefixes: Iterable[int] = ()) -> Words:
    """All longest runs of member bytes; none crosses a row's bounds."""
    parts, low = [], 0
    while low < len(data):
        high = min(low + SLICE_BYTES, len(data))
        if high < len(data):  # cut a very long row between two words
            gaps = np.flatnonzero(~members[data[low:high]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
            else:
                while high < len(data) and members[data[high]]:
                    high += 1
        part = data[low:high]
        inside = members[part]
        cuts = bounds[np.searchsorted(bounds, low, "right"):np.searchsorted(bounds, high)] - low
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[cuts] = False
        after[cuts - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        hashes, short = span_hashes(part, starts, ends, prefixes)
        parts.append((hashes, starts + low, ends + low, short))
        low = high
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(none.astype(_U64), none, none, np.zeros(len(bounds), np.int64),
                     {k: none.astype(_U64) for k in prefixes})
    hashes, starts, ends = (np.concatenate([p[i] for p in parts]) for i in range(3))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds),
                 {k: np.concatenate([p[3][k] for p in parts]) for k in prefixes})


def hash_words(text: str, members: np.ndarray = ALPHANUMERIC) -> np.ndarray:
    """Hashes of the words of one short text, in lower case."""
    data = lower_ascii(np.frombuffer(text.encode(), np.uint8))
    return find_words(data, np.array([0, len(data)]), members).hashes


def positions_in(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def on_texts(result: str, work: Callable[[np.ndarray, np.ndarray], dict[str, list | np.ndarray]]
             ) -> Callable[[Column | str], Column]:
    """A column function that gives each text a struct.

    ``work`` takes the bytes and row bounds of some rows and returns a list of
    values for each field of ``result``, a Spark struct type as text.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(result)
    kinds = [to_arrow_type(f.dataType) for f in fields]

    @F.arrow_udf(fields)
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [work(*rows) for rows in text_slices(texts)]
            values = [pa.chunked_array([pa.array(p[f.name], kind) for p in parts], kind).combine_chunks()
                      for f, kind in zip(fields, kinds)]
            values = [pa.concat_arrays(v.chunks) if isinstance(v, pa.ChunkedArray) else v for v in values]
            yield pa.StructArray.from_arrays(values, names=fields.names)

    return column


def corpus_counts(docs: DataFrame, text: str, terms: np.ndarray) -> dict[int, int]:
    """How often each of the given word hashes occurs in the whole corpus.

    The result has no more entries than ``terms``; tasks add up their own
    counts before the shuffle.
    """
    terms = np.unique(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for data, bounds in text_slices(batch.column(0)):
                hashes = find_words(lower_ascii(data), bounds, ALPHANUMERIC).hashes
                found += np.bincount(positions_in(terms, hashes) + 1, minlength=len(terms) + 1)
        seen = np.flatnonzero(found[1:])
        yield pa.record_batch([pa.array(terms[seen].view(np.int64)), pa.array(found[1:][seen])], ["term", "n"])

    rows = (docs.select(text).mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    return {r.term & (1 << 64) - 1: r.n for r in rows}


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a row, and the word each run starts at."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, _U64), np.zeros(0, np.int64)
    joined = words.hashes[:n - size + 1].copy()
    for i in range(1, size):
        joined = mix(joined * _U64(3) + words.hashes[i:n - size + 1 + i])
    rows = words.row_of_word()
    start = np.flatnonzero(rows[:n - size + 1] == rows[size - 1:])
    return joined[start], start


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of true values between each pair of bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the rows has it."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to a new Parquet folder that all executors share, and read back.

    Later steps then read the folder and never compute the rows again, also
    when executors are lost.  Results are lazy and may need the folder for as
    long as the application runs, so it is left to the clean-up of the
    warehouse folder.
    """
    folder = f"{warehouse_root(rows.sparkSession)}/steps/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def fold(key: str, folds: int) -> Column:
    """The CRC-32 of the key written as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
