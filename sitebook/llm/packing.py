"""Packing documents into training sequences of one length: concatenate and cut.

All documents' token ids follow each other as one stream.  A first prefix sum
runs inside each partition while it tokenizes, a second one over the
partitions' totals; together they give every document its place in the stream
without a shuffle or a sort of the ids.  The stream is then cut into windows of
one size; a document across a border becomes several pieces.  Only the last
sequence can need padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.llm.tokens import Vocabulary, tokenize, with_global_first
from sitebook.llm.words import stored
from sitebook.sources.tables import read_table

SEQUENCE = 4096


def pack(docs: DataFrame, vocabulary: Vocabulary, size: int = SEQUENCE, key: str = "doc_id", text: str = "text"
         ) -> DataFrame:
    """One row for each piece of a document.

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids (unsigned
    32-bit integers, little-endian).  Documents without text hold the end id only.
    """
    rows = with_global_first(stored(tokenize(docs, vocabulary, key, text)), "n_tokens")
    last = F.col("first") + F.col("n_tokens") - 1
    pieces = rows.withColumn("sequence_id", F.explode(F.sequence(F.expr(f"first div {size}"), F.floor(last / size))))
    begin = F.greatest("first", F.col("sequence_id") * size)
    length = F.least(last + 1, (F.col("sequence_id") + 1) * size) - begin
    return pieces.select(
        "doc_id", (begin - F.col("first")).alias("start"), length.alias("length"),
        F.col("n_tokens").alias("doc_tokens"), "sequence_id", (begin - F.col("sequence_id") * size).alias("offset"),
        F.substring("ids", (4 * (begin - F.col("first")) + 1).cast("int"), (4 * length).cast("int")).alias("ids"))


def packing_job(spark: SparkSession, source: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 ids, with a checksum of each piece."""
    pieces = pack(read_table(spark, source, "documents"), Vocabulary.read("word_bpe_49k.json", drops_space=True))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
