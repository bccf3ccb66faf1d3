"""Token ids of whole texts by a public tokenizer, with each different word encoded once.

The tokenizers library spends most of its time on words it has seen before.
Here a text is cut where its tokenizer always cuts, the pieces are looked up in
a table that a Python worker keeps, and only new ones go through the library.
The ids are the same as for the whole text (the tests compare them).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitebook.llm.words import SPACE, byte_table, lower_ascii, positions_in, span_hashes, text_slices

END_ID = 2
KEPT_PIECES = 1_000_000
"""Different pieces that a worker remembers before it starts anew (about 100 MB)."""

_WIDE_SPACE = re.compile(
    b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_WORD = byte_table(range(48, 58), range(65, 91), range(97, 123))
_SIGN = ~(_WORD | SPACE | byte_table(39, range(128, 256)))
_encoders: dict[tuple[str, bool], Encoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's content, sent to the tasks so that they need no such file.

    drops_space: the tokenizer lower-cases texts and ignores white space;
    otherwise a space belongs to the word behind it.
    """

    content: str
    drops_space: bool

    @classmethod
    def read(cls, name: str, drops_space: bool, folder: str | None = None) -> Vocabulary:
        """``folder`` defaults to the environment variable TOKENIZER_DIR."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return cls(file.read(), drops_space)

    def encoder(self) -> Encoder:
        """The worker's encoder for this vocabulary, with what it already knows."""
        key = (self.content, self.drops_space)
        if key not in _encoders:
            _encoders[key] = Encoder(self)
        return _encoders[key]


@dataclass
class Encoder:
    vocabulary: Vocabulary
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    first: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def __post_init__(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.vocabulary.content)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges that can be encoded on their own, in order."""
        space = SPACE[data]
        row_start = np.zeros(len(data) + 1, bool)
        row_start[bounds] = True
        word_sign = np.zeros(len(data) + 1, bool)
        word_sign[1:-1] = _WORD[data[:-1]] & _SIGN[data[1:]]
        if self.vocabulary.drops_space:
            inside = ~space
            start = inside.copy()
            start[1:] &= space[:-1] | row_start[1:-1] | word_sign[1:-1]
            end = inside.copy()
            end[:-1] &= space[1:] | row_start[1:-1] | word_sign[1:-1]
            return np.flatnonzero(start), np.flatnonzero(end) + 1
        for m in _WIDE_SPACE.finditer(data.tobytes()):
            space[m.start():m.end()] = True
        # one space or line break between two other characters
        single = np.zeros(len(data) + 1, bool)
        single[1:-2] = space[1:-1] & ~space[:-2] & ~space[2:] & ~row_start[1:-2] & ~row_start[2:-1]
        cuts = row_start | word_sign
        cuts[:-1] |= single[:-1] & ((data == 32) | (data == 10))
        cuts[1:] |= single[:-1] & (data == 10)
        cuts = np.flatnonzero(cuts)
        return cuts[:-1], cuts[1:]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, each row with the end id behind it, and the rows' bounds in it."""
        if self.vocabulary.drops_space:
            data = lower_ascii(data)
        starts, ends = self.cut(data, bounds) if len(data) else (np.zeros(0, np.int64),) * 2
        hashes, _ = span_hashes(data, starts, ends)
        different, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(positions_in(self.keys, different) < 0)
        if len(new):
            if len(self.keys) > KEPT_PIECES:
                self.keys, self.first, self.size, self.ids = self.keys[:0], self.first[:0], self.size[:0], self.ids[:0]
                new = np.arange(len(different))
            self.learn(different[new], data, starts[one[new]], ends[one[new]])
        at = positions_in(self.keys, different)[which]
        # each row's end id takes a place behind its last piece
        row_first = np.searchsorted(starts, bounds)
        sizes = np.concatenate([[0], np.cumsum(self.size[at])])
        rows = sizes[row_first] + np.arange(len(bounds))
        found = np.full(rows[-1], END_ID, np.uint32)
        take = np.repeat(self.first[at] - sizes[:-1], self.size[at]) + np.arange(sizes[-1])
        inside = np.ones(rows[-1], bool)
        inside[rows[1:] - 1] = False
        found[inside] = self.ids[take]
        return found, rows

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.array([len(x) for x in lists], np.int64)
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.array([i for x in lists for i in x], np.uint32)])
        order = np.argsort(keys := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = keys[order]
        self.first = np.concatenate([self.first, first])[order]
        self.size = np.concatenate([self.size, size])[order]


def tokenize(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every document in the order of its partition.

    Columns: doc_id, part (the partition's number), first (ids before it in the
    partition), n_tokens (with the end id) and ids (unsigned 32-bit integers,
    little-endian).  A null text has the end id alone.
    """
    kind = docs.schema[key].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = vocabulary.encoder(), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for data, bounds in text_slices(batch.column(1)):
                ids, rows = encoder.encode(data, bounds)
                n = len(rows) - 1
                column = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), n, [None, pa.py_buffer(rows.astype(np.int64) * 4), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [batch.column(0).slice(row, n), pa.array(np.full(n, part, np.int32)), pa.array(total + rows[:-1]),
                     pa.array(np.diff(rows)), column.cast(pa.binary())], ["doc_id", "part", "first", "n_tokens", "ids"])
                row, total = row + n, total + int(rows[-1])

    return docs.select(key, text).mapInArrow(
        work, f"doc_id {kind}, part int, first long, n_tokens long, ids binary")


def with_global_first(rows: DataFrame, size: str) -> DataFrame:
    """``first`` counted from the start of all partitions instead of its own.

    A second prefix sum runs over the partitions' totals, one row each.
    """
    totals = rows.groupBy("part").agg(F.max(F.col("first") + F.col(size)).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(offsets), "part").withColumn("first", F.col("first") + F.col("before")).drop("before")
