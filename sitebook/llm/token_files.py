"""Token ids in compact files: byte planes of fixed-size blocks, compressed on their own.

Neighbouring ids differ in their low bytes but often share the high ones.  A
block of BLOCK ids is therefore transposed: first all lowest bytes, then all
second ones and so on; each of these planes is compressed with Zstandard.

The files are Parquet, so that any store Spark writes to can hold them and an
aborted write leaves nothing behind.  One row is a segment:

* part, first: the writing partition and the ids before the segment in it;
* doc_ids, sizes: its documents in order, and their numbers of ids;
* ends: the chunk index - where each plane of each block ends in ``planes``, so
  that a reader of one document decompresses only the blocks it lies in;
* planes: the compressed planes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.llm.tokens import Vocabulary, with_global_first
from sitebook.llm.words import stored, text_slices
from sitebook.sources.tables import read_table

BLOCK = 1 << 16
SEGMENT_IDS = 1 << 20
"""A segment ends soon after it has this many ids, and never inside a document."""

PLANES = 4
SEGMENTS = ("part int, first long, n_ids long, doc_ids array<{key}>, sizes array<long>, ends array<long>, "
            "planes binary")


def pack_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """The chunk index and compressed planes of some unsigned 32-bit ids."""
    press, parts, ends, total = zstandard.ZstdCompressor(level=3), [], [], 0
    for low in range(0, len(ids), BLOCK):
        for plane in np.ascontiguousarray(ids[low:low + BLOCK].astype("<u4").view(np.uint8).reshape(-1, PLANES).T):
            parts.append(press.compress(plane.tobytes()))
            total += len(parts[-1])
            ends.append(total)
    return ends, b"".join(parts)


def read_planes(ends: list[int], planes: bytes, first: int, n: int) -> np.ndarray:
    """Ids ``first`` to ``first + n`` of a segment; reads only the blocks that hold them."""
    press, blocks = zstandard.ZstdDecompressor(), []
    begin = [0, *ends]
    for block in range(first // BLOCK, -(-(first + n) // BLOCK)):
        at = range(block * PLANES, (block + 1) * PLANES)
        rows = [np.frombuffer(press.decompress(planes[begin[i]:begin[i + 1]]), np.uint8) for i in at]
        blocks.append(np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel())
    found = np.concatenate(blocks) if blocks else np.zeros(0, "<u4")
    return found[first % BLOCK:first % BLOCK + n]


def to_segments(docs: DataFrame, vocabulary: Vocabulary, key: str, text: str) -> DataFrame:
    """The documents' ids as segments, in the order of the rows."""
    kind = docs.schema[key].dataType

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = vocabulary.encoder(), TaskContext.get().partitionId()
        held, first, total = [], 0, 0

        def segment() -> pa.RecordBatch:
            ends, planes = pack_planes(np.concatenate([ids for _, _, ids in held]))
            keys, sizes = (pa.concat_arrays([h[i] for h in held]) for i in (0, 1))
            whole = pa.array([0, len(keys)], pa.int32())
            return pa.record_batch([
                pa.array([part], pa.int32()), pa.array([first]), pa.array([total]),
                pa.ListArray.from_arrays(whole, keys), pa.ListArray.from_arrays(whole, sizes),
                pa.array([ends], pa.list_(pa.int64())), pa.array([planes], pa.binary())],
                ["part", "first", "n_ids", "doc_ids", "sizes", "ends", "planes"])

        for batch in batches:
            row = 0
            for data, bounds in text_slices(batch.column(1)):
                ids, rows = encoder.encode(data, bounds)
                n = len(rows) - 1
                held.append((batch.column(0).slice(row, n), pa.array(np.diff(rows)), ids))
                row, total = row + n, total + len(ids)
                if total >= SEGMENT_IDS:
                    yield segment()
                    held, first, total = [], first + total, 0
        if held:
            yield segment()

    return docs.select(key, text).mapInArrow(work, SEGMENTS.format(key=kind.simpleString()))


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents' ids in ascending order of ``key`` (then of text) and return the files' rows.

    The order is a range partitioning and a sort inside each partition.
    """
    digest = F.xxhash64(text)
    ordered = docs.select(key, text).repartitionByRange(key, digest).sortWithinPartitions(key, digest)
    return stored(to_segments(ordered, vocabulary, key, text))


def read_token_files(segments: DataFrame) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, doc_ids, sizes, ends, planes = (batch.column(c)[i].as_py() for c in range(5))
                ids = read_planes(ends, planes, 0, sum(sizes))
                cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.record_batch([pa.array(doc_ids, batch.schema.field(1).type.value_type),
                                       pa.array(first + cuts[:-1]), pa.array(sizes, pa.int64()),
                                       pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = with_global_first(segments, "n_ids").select("first", "doc_ids", "sizes", "ends", "planes")
    return placed.mapInArrow(work, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the ids of all documents and list what the files hold: place, number and checksum by document."""
    docs = read_table(spark, source, "documents")
    return read_token_files(write_token_files(docs, Vocabulary.read("byte_bpe_50k.json", drops_space=False)))
