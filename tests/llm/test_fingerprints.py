"""Fingerprints: features against a direct count, and likeness of edited texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from sitebook.llm import fingerprints as fp

rng = random.Random(11)
POOL = ["".join(rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(rng.choice(POOL) for _ in range(n))


def data_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def test_levels_equal_a_direct_count():
    data = data_of(prose(60) + "a" * 100 + "é" * 40)
    for at, level in enumerate(fp.entropy_levels(data)):
        total = sum(n * math.log2(n) for n in Counter(data[at:at + 64].tolist()).values())
        assert abs(level - total * 4) <= 1.1, at
    assert len(fp.entropy_levels(data)) == len(data) - 63 and not len(fp.entropy_levels(data[:63]))


def test_features_do_not_depend_on_the_pieces(monkeypatch):
    ranks = np.random.default_rng(1).permutation(fp.LEVELS)
    texts = [data_of(prose(n)) for n in (1, 12, 14, 20, 30, 40, 400, 3000)]
    whole = [fp.features(t, ranks) for t in texts]
    monkeypatch.setattr(fp, "PIECE_BYTES", 500)
    for a, b in zip(whole, map(lambda t: fp.features(t, ranks), texts)):
        assert len(a) and (a == b).all()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    one, other = prose(900), prose(900)
    half = len(one) // 2
    return {1: one, 2: one, 3: other, 4: one[:half] + other[:half], 5: "", 6: None, 7: "short", 8: "short", 9: "sharp",
            10: one + " end", 11: prose(60_000), 12: "new start " + one}


def test_likeness_of_copies_edits_and_strangers(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    ranks = fp.rarity(df)
    rows = df.select("doc_id", fp.fingerprint("text", ranks).alias("fingerprint")).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[1] == prints[2] and prints[5] == prints[6] == "" and prints[7] == prints[8] != prints[9]
    like = {(a, b): fp.compare(prints[a], prints[b]) for a in prints for b in prints}
    assert all(like[a, b] == pytest.approx(like[b, a], abs=0.1) and 0 <= like[a, b] <= 1 for a, b in like)
    assert like[1, 2] == like[5, 6] == 1 and like[1, 5] == 0 and like[1, 3] < 0.1 and like[1, 11] < 0.2
    assert 0.35 < like[1, 4] < 0.65 and like[1, 10] > 0.95 and like[1, 12] > 0.7
    pairs = spark.createDataFrame([(prints[1], prints[4]), (None, ""), (None, prints[1])], "a string, b string")
    assert [r[0] for r in pairs.select(fp.likeness("a", "b")).collect()] == [like[1, 4], 1.0, 0.0]


def test_rarity_of_an_empty_corpus(spark):
    ranks = fp.rarity(spark.createDataFrame([], "text string"))
    assert sorted(ranks) == list(range(fp.LEVELS))
