"""Toxic passages: segments of a text whose summed word log-odds stand out.

Learning takes a bounded sample of labelled documents:

* a word's log-odds compare its document counts among toxic and clean
  documents, with a Dirichlet prior that pulls rare words towards the common
  background; they shrink towards 0 where the counts prove little, and are
  negative for words that speak for a clean text;
* words seen too rarely take the log-odds of their beginning (5 to 8 bytes), so
  unseen forms of an insult count as well;
* every word costs a small amount, so that ordinary text lowers a segment's score.

Scoring finds all maximum-scoring segments of a text in one linear scan.  By
extreme-value theory, a text of n words holds a segment of score S by chance
about n * exp(-rate * S) times; what a segment exceeds that by is its
significance.  A text's summed significance becomes a probability through a
logistic curve fitted on the same sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.llm.words import (ALPHANUMERIC, Words, find_words, fold, lower_ascii, on_texts, positions_in, stored,
                                text_slices)
from sitebook.sources.tables import read_table

SAMPLE_ROWS = 20_000
"""Most labelled documents that the model is fitted on."""

SAMPLE_TASK_ROWS = 1_000
"""About how many of them one task reads."""

PREFIXES = (8, 7, 6, 5)
LEAST_DOCS = 5
"""Documents that must hold a word or beginning before it gets log-odds of its own."""

WORD_COST = 0.3
"""What each word takes from the score of a segment."""

CUTOFF = 0.7
RESULT = "score double, passages array<struct<first_word: long, last_word: long, significance: double>>"


@dataclass
class Model:
    """Sorted hashes with log-odds, of words and of beginnings by their length."""

    words: tuple[np.ndarray, np.ndarray]
    beginnings: dict[int, tuple[np.ndarray, np.ndarray]]
    rate: float = 1.0
    curve: tuple[float, float] = (-4.0, 1.0)

    def scores(self, words: Words) -> np.ndarray:
        """The score of every word."""
        scores = np.full(len(words.hashes), -WORD_COST)
        at = positions_in(self.words[0], words.hashes)
        scores[at >= 0] += self.words[1][at[at >= 0]]
        unseen = np.flatnonzero(at < 0)
        for k in PREFIXES:
            table, odds = self.beginnings[k]
            at = positions_in(table, words.prefixes[k][unseen])
            scores[unseen[at >= 0]] += odds[at[at >= 0]]
            unseen = unseen[at < 0]
        return scores

    def passages(self, scores: np.ndarray) -> list[tuple[int, int, float]]:
        """Significant segments of one text as (first word, last word, significance)."""
        chance = math.log(max(len(scores), 1))
        found = [(a, b, self.rate * s - chance) for a, b, s in maximal_segments(scores)]
        return [p for p in found if p[2] > 0]

    def probability(self, significance: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.curve[0] + self.curve[1] * math.log1p(significance)))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments in linear time (first, last, score); only positive words start or end one."""
    stack: list[tuple[int, int, float, float]] = []  # first, last, total before, total behind
    totals, positive = np.concatenate([[0.0], np.cumsum(scores)]), np.flatnonzero(scores > 0)
    for at, before, total in zip(positive.tolist(), totals[positive].tolist(), totals[positive + 1].tolist()):
        first = at
        while stack:
            i = len(stack) - 1
            while i >= 0 and stack[i][2] >= before:
                i -= 1
            if i < 0 or stack[i][3] >= total:
                break
            first, before = stack[i][0], stack[i][2]
            del stack[i:]
        stack.append((first, at, before, total))
    return [(a, b, high - low) for a, b, low, high in stack]


def count_documents(sample: DataFrame, known: np.ndarray | None) -> dict[int, dict[int, tuple[int, int]]]:
    """{prefix length, 0 for words: {hash: (toxic, clean documents)}}.

    Without ``known`` only words are counted, otherwise beginnings of all others.
    """
    lengths = PREFIXES if known is not None else (0,)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, row = np.asarray(batch.column(1)), 0
            for data, bounds in text_slices(batch.column(0)):
                words = find_words(lower_ascii(data), bounds, ALPHANUMERIC, PREFIXES)
                of = words.row_of_word()
                labels = toxic[row:row + len(bounds) - 1]
                row += len(bounds) - 1
                for k in lengths:
                    keys = words.prefixes[k] if k else words.hashes
                    use = (keys != 0) & (positions_in(known, words.hashes) < 0) if k else np.ones(len(keys), bool)
                    pairs = np.unique(np.column_stack([keys[use], of[use].astype(np.uint64)]), axis=0)
                    terms, group = np.unique(pairs[:, 0], return_inverse=True)
                    bad = np.bincount(group, labels[pairs[:, 1].astype(int)], len(terms)).astype(np.int64)
                    yield pa.record_batch([pa.array(np.full(len(terms), k, np.int32)), pa.array(terms.view(np.int64)),
                                           pa.array(bad), pa.array(np.bincount(group, minlength=len(terms)) - bad)],
                                          ["k", "term", "toxic", "clean"])

    found: dict[int, dict[int, tuple[int, int]]] = {k: {} for k in lengths}
    rows = (sample.select("text", F.col("toxic").cast("int")).mapInArrow(
        count, "k int, term long, toxic long, clean long").groupBy("k", "term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= LEAST_DOCS))
    for r in rows.collect():  # at most the sample's words divided by LEAST_DOCS
        found[r.k][r.term & (1 << 64) - 1] = (r.toxic, r.clean)
    return found


def log_odds(counts: dict[int, tuple[int, int]], toxic: int, clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and their log-odds, shrunk where the counts prove little."""
    terms = np.array(sorted(counts), np.uint64)
    if not len(terms):
        return terms, np.zeros(0)
    prior = toxic / max(toxic + clean, 1)
    bad, good = np.array([counts[int(t)] for t in terms], float).T + np.array([[2 * prior], [2 * (1 - prior)]])
    odds = np.log(bad / (toxic + 2 - bad)) - np.log(good / (clean + 2 - good))
    proof = (odds ** 2 / (1 / bad + 1 / good) / 9) ** 3  # 1 at a z-value of 3
    return terms, odds * proof / (proof + 1)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Learn from at most ``sample_rows`` labelled documents; None if no label says toxic or none says clean.

    Of rows that repeat a key, the text that comes first in order counts.
    """
    chosen = (labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
              .agg(F.max(toxic).alias("toxic")).orderBy(F.xxhash64("key"), "key").limit(sample_rows))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "key").groupBy("key", "toxic").agg(F.min("text").alias("text"))
                    .select("text", "toxic").repartition(sample_rows // SAMPLE_TASK_ROWS + 1))
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return None
    words = count_documents(sample, None)[0]
    known, odds = log_odds(words, n[1], n[0])
    beginnings = {k: log_odds(c, n[1], n[0]) for k, c in count_documents(sample, known).items()}
    model = Model((known, odds), beginnings)

    lines = sample.select("toxic", on_texts("n long, best double, total array<double>", model_scores(model))(
        F.col("text")).alias("s")).select("toxic", "s.*").toPandas()
    best = lines.best[(lines.toxic == 0)].to_numpy()
    model.rate = tail_rate(best, lines.n[lines.toxic == 0].to_numpy())
    x = np.array([sum(max(0.0, model.rate * s - math.log(max(n, 1))) for s in total)
                  for n, total in zip(lines.n, lines.total)])
    model.curve = logistic(np.log1p(x), lines.toxic.to_numpy(float))
    return model


def model_scores(model: Model):
    def work(data: np.ndarray, bounds: np.ndarray) -> dict:
        texts = by_row(model, data, bounds)
        rows = [[s for _, _, s in maximal_segments(scores)] for scores in texts]
        return {"n": [len(scores) for scores in texts], "best": [max(r, default=0.0) for r in rows], "total": rows}
    return work


def by_row(model: Model, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The scores of each row's words."""
    words = find_words(lower_ascii(data), bounds, ALPHANUMERIC, PREFIXES)
    return np.split(model.scores(words), words.rows[1:-1])


def tail_rate(best: np.ndarray, sizes: np.ndarray) -> float:
    """Rate of the exponential tail of clean texts' best segments.

    Under chance, texts with ``n`` words exceed score S about n * exp(-rate * S)
    times, so the expected number of exceeding clean texts gives the rate.
    """
    high = max(float(np.quantile(best, 0.99)), 1.0) if len(best) else 1.0
    beyond = (np.count_nonzero(best >= high) + 1) / (len(best) + 1)
    return max(0.5, math.log(max(float(np.mean(sizes)), 2.0) / beyond) / high) if len(best) else 1.0


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a slightly regularised logistic fit (Newton's method)."""
    design, weights = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - 0.1 * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), max(0.0, float(weights[1]))


def with_toxicity(docs: DataFrame, model: Model | None, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``name`` (replaced if there is one): score and toxic passages.

    Without a model every text scores 0.
    """
    def work(data: np.ndarray, bounds: np.ndarray) -> dict:
        if model is None:
            return {"score": np.zeros(len(bounds) - 1), "passages": [[]] * (len(bounds) - 1)}
        rows = [model.passages(scores) for scores in by_row(model, data, bounds)]
        return {"score": [model.probability(sum(p[2] for p in r)) for r in rows],
                "passages": [[{"first_word": a, "last_word": b, "significance": s} for a, b, s in r] for r in rows]}

    return docs.withColumn(name, on_texts(RESULT, work)(F.col(text)))


def toxicity_job(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, by a model learned from the labelled documents outside the held-out third."""
    docs, labels = read_table(spark, source, "documents"), read_table(spark, source, "labels")
    model = fit(docs, labels.where(fold("doc_id", 3) != 1))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (F.coalesce(fold("doc_id", 3), F.lit(0)) == 1).alias("held_out"),
                         F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= CUTOFF).cast("int").alias("predicted"),
                         F.size("toxicity.passages").alias("n_passages"))
