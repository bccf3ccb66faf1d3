"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from sitebook.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    partners = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for word, others in partners.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= 10 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while forms[root] is not None:
            root = forms[root]
        rows[word] = (forms[word], root, counts[word], len(partners[word]), counts.get(forms[word]))
    return rows


def found(frame) -> dict[str, tuple]:
    rows = frame.collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("round_blocks", [1 << 23, 64])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, round_blocks):
    # 64 blocks a broadcast: the same result when the filters need many rounds
    if round_blocks == 64:
        monkeypatch.setattr(spelling, "PART_BLOCKS", 32)
        monkeypatch.setattr(spelling, "ROUND_BYTES", 8 * round_blocks)
    rng = random.Random(3)
    words = {"".join(rng.choice("abzéÿ") for _ in range(rng.choice((7, 8, 9)))) for _ in range(900)}
    words |= {"x" * 70, "x" * 71, "x" * 69 + "y", "x" * 63, "x" * 64}
    counts = {w: int(10 ** rng.uniform(0.4, 4)) for w in words}
    df = spark.createDataFrame([(w, n, "?") for w, n in counts.items()], "word string, n long, form string")
    assert found(spelling.spelling_variants(df.repartition(3))) == expected(counts)


def test_chains_of_forms_end_at_one_root(spark):
    counts = {"aaaaaaa": 1, "aaaaaab": 10, "aaaaabb": 100, "aaaabbb": 1000, "aaabbbb": 10_000, "aabbbbb": 100_000,
              "zzzzzzz": 5, "zzzzzzy": 49, "yyyyyyx": 30, "yyyyyyz": 30, "yyyyyyy": 3}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = found(spelling.spelling_variants(df))
    assert got == expected(counts)
    assert got["aaaaaaa"][:2] == ("aaaaaab", "aabbbbb") and got["yyyyyyy"][0] == "yyyyyyx" and got["zzzzzzz"][0] is None


def test_words_of_whole_texts(spark):
    texts = [(1, "Éclairs éclairs ÉCLAIRS garden-GARDENS gardens2gardens"), (2, None), (3, ""), (4, "gardens " * 30_000),
             (4, "once upon seventh")]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, word string")
    assert {r.word: r.n for r in spelling.word_counts(df).collect()} == {"gardens": 30_003, "Éclairs": 2}
    counts = {r.word: r.n for r in spelling.word_counts(df, count=1).collect()}
    assert counts == {"gardens": 30_003, "Éclairs": 2, "éclairs": 1, "seventh": 1}
    none = spelling.word_counts(df.limit(0))
    assert spelling.spelling_variants(none).count() == 0
