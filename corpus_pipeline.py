"""Turns raw documents into packed training sequences.

Each stage reads what the one before it kept, from a written Parquet table:

1. toxicity: documents with toxic passages go;
2. near_duplicates: one document of each group of near copies stays;
3. decontamination: documents that hold benchmark passages go;
4. secrets: passwords, keys and the like are replaced in the texts;
5. packing: the texts become token ids in sequences of one length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.llm import decontamination, near_duplicates, packing, secrets, toxicity
from sitebook.llm.tokens import Vocabulary
from sitebook.llm.words import stored, unused_name
from sitebook.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents whose toxicity stays below the cutoff; the labels of the source folder teach it."""
    model = toxicity.fit(docs, read_table(spark, source, "labels"))
    name = unused_name(docs, "_toxicity")
    scored = toxicity.with_toxicity(docs, model, name=name)
    return scored.where(F.col(name).score < toxicity.CUTOFF).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near copies, and all that have no words."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without passages of the source folder's benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, source, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with each secret in their texts replaced."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The pieces of all documents in sequences of one length."""
    return packing.pack(docs, Vocabulary.read("word_bpe_49k.json", drops_space=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents of a source folder; returns the packed pieces."""
    rows = read_table(spark, source, "documents")
    for _, stage in STAGES:
        rows = stored(stage(spark, rows, source))
    return rows
