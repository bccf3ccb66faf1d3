"""Quality rules whose cutoff is chosen so that few good documents are rejected.

Each rule measures one kind of junk as a share of the text and divides it by a
usual limit; a document's excess is its worst rule.  For each stratum (by
default the language) a cutoff on the excess is chosen from labelled documents:

* cutoffs are tried from the strictest junk downwards; one is safe while the
  exact binomial upper bound of its false rejections stays within ``risk``;
* the first unsafe cutoff ends the search, so trying many needs no correction,
  and the error level is divided by the number of strata (Bonferroni);
* among the safe cutoffs, the one that rejects most bad and fewest good
  labelled documents is taken.

With probability ``1 - level``, no stratum loses more than ``risk`` of its good
documents.  A stratum with too few labels for that guarantee rejects nothing.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.llm.words import (NOT_SPACE, byte_table, find_words, on_texts, per_row, shingle_hashes, stored)
from sitebook.sources.tables import read_table

RISK, LEVEL = 0.02, 0.05
STEPS = 20
"""Cutoffs per unit of excess; excesses of 5 and more are one step."""

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_shouted long, n_marks long")

SYMBOLS = byte_table(*b"#*$%&|<>")
SHOUTED = byte_table(range(65, 91))
MARKS = byte_table(*b"!?")
LINE = ~byte_table(10)


def repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does its row hold it twice or more, and does an earlier place hold it?"""
    order = np.lexsort((keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each row, see MEASURES."""
    words = find_words(data, bounds, NOT_SPACE)
    visible, whole = NOT_SPACE[data], (data & 0xC0) != 0x80
    lines = find_words(data, bounds, LINE)
    filled = np.concatenate([[0], np.cumsum(visible)])
    filled = filled[lines.ends] > filled[lines.starts]
    line_rows = lines.row_of_word()
    again = np.zeros(len(filled), bool)
    again[filled] = repeated(lines.hashes[filled], line_rows[filled])[1]
    shingles, start = shingle_hashes(words, 5)
    start = start[repeated(shingles, words.row_of_word()[start])[0]]
    covered = np.zeros(len(words.hashes), bool)
    for i in range(5):
        covered[start + i] = True
    return {
        "n_words": np.diff(words.rows), "word_chars": per_row(visible & whole, bounds),
        "n_symbols": per_row(SYMBOLS[data], bounds), "n_dup_lines": per_row(again, lines.rows),
        "n_repeat_words": per_row(covered, words.rows), "n_lines": per_row(filled, lines.rows),
        "n_shouted": per_row(SHOUTED[data], bounds), "n_marks": per_row(MARKS[data], bounds),
    }


def excess() -> F.Column:
    """The worst rule: junk share divided by its usual limit (0 without words)."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return F.greatest(
        F.col("n_symbols") / chars / 0.05,
        F.col("n_shouted") / chars / 0.3,
        F.col("n_marks") / chars / 0.05,
        F.when(F.col("n_lines") > 3, F.col("n_dup_lines") / F.col("n_lines") / 0.3).otherwise(0.0),
        F.col("n_repeat_words") / words / 0.2)


def binomial_upper(k: int, n: int, level: float) -> float:
    """Largest rate under which k or fewer of n still happen with probability ``level``."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in range(k + 1)]
    low, high = k / n, 1.0
    for _ in range(50):
        p = (low + high) / 2
        tail = sum(math.exp(c + i * math.log(p) + (n - i) * math.log1p(-p)) for i, c in enumerate(logs))
        low, high = (p, high) if tail > level else (low, p)
    return high


def safe_cutoff(good: dict[int, int], bad: dict[int, int], risk: float, level: float) -> int | None:
    """The best safe step to reject from, given labelled documents by step; None: reject nothing."""
    n, k, caught, best, cutoff = sum(good.values()), 0, 0, 0, None
    for step in range(5 * STEPS, 0, -1):
        k, caught = k + good.get(step, 0), caught + bad.get(step, 0)
        if k > risk * n or not n or binomial_upper(k, n, level) > risk:
            break
        if caught - k > best:
            best, cutoff = caught - k, step
    return cutoff


def choose_cutoffs(rows: DataFrame, labels: DataFrame, key: str, risk: float, level: float) -> dict[str, int]:
    """Cutoff by stratum. rows: key, stratum, step; labels: key, good."""
    counts = (rows.join(labels.groupBy(key).agg(F.min("good").alias("good")), key)
              .where("good is not null").groupBy("stratum", "step", "good").count().collect())
    strata: dict[str, tuple[dict, dict]] = {}
    for r in counts:
        strata.setdefault(r.stratum, ({}, {}))[0 if r.good else 1][r.step] = r["count"]
    found = {s: safe_cutoff(good, bad, risk, level / len(strata)) for s, (good, bad) in strata.items()}
    return {s: step for s, step in found.items() if step is not None}


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  stratum: str = "lang", good: str = "quality", risk: float = RISK, level: float = LEVEL
                  ) -> DataFrame:
    """One row per document: key, stratum, all measures, excess, base_failed, kept.

    Strata are few (languages, sources); a null one is a stratum of its own.
    base_failed: under 10 words, or over a fifth of them in repeated passages.
    """
    measured = docs.select(F.col(key), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"),
                           on_texts(MEASURES, measure)(F.col(text)).alias("m"))
    rows = stored(measured.select(key, "stratum", "m.*").withColumn("excess", excess())
                  .withColumn("step", F.least(F.floor(F.col("excess") * STEPS), F.lit(5 * STEPS)).cast("int")))
    cutoffs = choose_cutoffs(rows.select(key, "stratum", "step"),
                             labels.select(key, F.col(good).alias("good")), key, risk, level)
    rejected = F.lit(False)
    for value, step in sorted(cutoffs.items()):
        rejected = rejected | ((F.col("stratum") == value) & (F.col("step") >= step))
    return (rows.withColumn("base_failed", (F.col("n_words") < 10)
                            | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~rejected).drop("step"))


def quality_rules_job(spark: SparkSession, source: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    rows = judge_quality(read_table(spark, source, "documents"), read_table(spark, source, "labels"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "excess")
