"""Every corpus operator on small rows with known answers, and on odd and empty tables."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from sitebook.llm import (decontamination, languages, licenses, near_duplicates, packing, pages, quality, secrets,
                          token_files, toxicity)
from sitebook.llm.automaton import build, longest
from sitebook.llm.tokens import Vocabulary, tokenize

SCHEMA = "doc_id long, text string, lang string, score double, n long, key string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
rng = random.Random(7)
POOL = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choice(POOL) for _ in range(n))


BASE = prose(300)
#: Made up for the tests: copies, near copies, a repeated row, empty and null texts, a null id.
TEXTS = [(1, BASE), (2, BASE.upper()), (3, BASE + " " + prose(20)), (4, prose(250)), (4, "one two"), (5, ""),
         (6, None), (7, "?!"), (8, "one  two"), (9, prose(3)), (10, prose(30_000)), (11, BASE), (11, BASE), (None, "one"),
         (12, "a b c d e " * 30)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if t else None, 0.5, 1, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_license_phrases_blocks_and_counts(spark, none):
    texts = {1: "x MIT  License; mit license", 2: "under the\nApache-License", 3: "mitlicense license mit", 4: None,
             5: "Permission is hereby granted free of charge to any nice person obtaining a copy of this software and "
                "associated documentation files to deal in the software without restriction"}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, licenses int")
    got = {r.doc_id: r.licenses for r in licenses.with_licenses(df).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for i, r in got.items()} == {
        1: (5, 2, 1, 3, "mit", "mit"), 2: (4, 1, 2, 2, "apache", "apache"), 3: (3, 0, None, None, "", ""),
        4: (0, 0, None, None, "", ""), 5: (28, 0, None, None, "", "mit")}
    assert licenses.with_licenses(none).count() == 0


def test_main_text_leaves_out_side_elements(spark):
    page = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><a href=x>Menu</a></nav>
      <div class="cookie-banner"><p>We use cookies on this site to make it work better for you.</p></div>
      <article><h1>A &amp; B</h1><p>First <b>long</b> &lt;paragraph&gt;<br>with\n a break.<p>Short.</article>
      <section id=comments><p>I really do not agree with any of this, says a reader who has read it.</p></section>
      <form><p>Your mail address</p></form><footer>&copy; 2024</footer></body></html>"""
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    got = {r.page_id: r.text for r in pages.with_main_text(df).collect()}
    assert got[1] == "A & B\n\nFirst long <paragraph> with a break.\n\nShort."
    assert got[2] == got[3] == ""
    assert pages.with_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", [
    "<form id=aspnetForm>{}</form>", "<div class='content has-sidebar'>{}</div>", "<div class='page menu-open'>{}</div>",
    "<div style='overflow: hidden'>{}</div>"])
def test_main_text_inside_page_wide_wrappers(wrapper):
    table = np.array(pages.LABELLED, float)
    tree = pages.grow_tree(table[:, :-1], table[:, -1])
    text = "A paragraph of the article that is long enough to count as main text on any page of a site."
    other = "<article><p>I really do not agree with any of this, says a reader who has read it.</p></article>"
    page = (f"<nav><a href=x>Menu</a></nav><article><p>{text}</p><section id=comments>{other}</section></article>"
            f"<aside>{other}</aside><div hidden>{other}</div><form><p>Your mail address</p></form>")
    assert pages.main_text(wrapper.format(page), tree) == text
    old = f"<div id=top><a href=x>Menu</a></div><div><p>{text}</p><p>{text}</p></div>"  # marks no article
    assert pages.main_text(f"<FORM>{old}</FORM>", tree) == f"{text}\n\n{text}"


@pytest.mark.parametrize(("name", "drops_space"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_equal_the_library_on_whole_texts(spark, name, drops_space):
    vocabulary = Vocabulary.read(name, drops_space)
    signs = "ab Z1é́  \n\n\t.,'s'll≠<|endoftext|>—中\x1c\x85　\r-"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + [None, BASE]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in tokenize(df, vocabulary).collect()}
    library = vocabulary.encoder().tokenizer
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


def test_packing_places_every_id_once(docs, none):
    vocabulary = Vocabulary.read("word_bpe_49k.json", drops_space=True)
    pieces = packing.pack(docs, vocabulary, size=64).toPandas()
    ids = {zlib.crc32(r.ids): r for r in tokenize(docs, vocabulary).collect()}
    assert pieces.length.sum() == sum(r.n_tokens for r in tokenize(docs, vocabulary).collect()) and ids
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert (pieces.groupby("sequence_id").length.sum().sort_index().iloc[:-1] == 64).all()
    assert all(len(i) == 4 * n for i, n in zip(pieces.ids, pieces.length))
    assert packing.pack(none, vocabulary).count() == 0


def test_token_files_round_trip_in_key_order(docs, none):
    vocabulary = Vocabulary.read("byte_bpe_50k.json", drops_space=False)
    got = token_files.read_token_files(token_files.write_token_files(docs, vocabulary)).toPandas()
    got = got.sort_values("start")
    library, sums = vocabulary.encoder().tokenizer, []
    for _, text in TEXTS:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        sums.append((len(ids), zlib.crc32(ids)))
    assert sorted(zip(got.n_tokens, got.ids_crc32)) == sorted(sums)
    assert (got.start == got.n_tokens.cumsum() - got.n_tokens).all()
    assert got.doc_id.iloc[1:].is_monotonic_increasing  # the null key comes first
    assert token_files.read_token_files(token_files.write_token_files(none, vocabulary)).count() == 0


def test_one_document_is_read_from_its_blocks_alone():
    ids = np.arange(200_000, dtype="<u4") % 50_000
    ends, planes = token_files.pack_planes(ids)
    assert token_files.read_planes(ends, planes, 70_000, 100).tolist() == ids[70_000:70_100].tolist()


def test_leaks_equal_brute_force(spark, docs, none):
    items = [("a", " ".join(BASE.split()[40:65])), ("b", prose(30)), ("c", "One, TWO"), ("d", None), ("e", "!"),
             (None, "zzz zzz"), ("a", " ".join(BASE.split()[40:65]))]
    tests = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item or "")
    expected = []
    for key, text in TEXTS:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    found |= names
                    hit.update(range(i, i + len(window)))
        expected.append((key, len(words), len(hit), sorted(found)))
    got = [(r.key, r.n_words, r.n_hit, r["items"]) for r in decontamination.find_leaks(docs, tests).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    blocks = decontamination.find_leaks(docs, tests, words_at_once=20)  # every item is a block of its own
    assert blocks.exceptAll(decontamination.find_leaks(docs, tests)).count() == 0 and blocks.count() == len(got)
    kept = decontamination.without_leaks(docs, tests)
    assert kept.columns == docs.columns and kept.count() == sum(not e[2] for e in expected)
    assert decontamination.find_leaks(none, tests).count() == 0
    assert decontamination.find_leaks(docs, tests.limit(0)).where("n_hit > 0").count() == 0


def test_near_duplicate_groups_equal_brute_force(spark, none):
    rows, sets = [], {}
    for group in range(12):  # made up: chains of edited copies, some just above and some just below the limit
        words = prose(60 + group).split()
        for _ in range(8):
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(POOL)
    rows += [(len(rows), None), (len(rows) + 1, " "), (len(rows) + 2, "a b"), (len(rows) + 3, "A  b"), rows[0]]
    for key, text in rows:
        words = lower(text).split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, signature string")
    got = near_duplicates.near_duplicates(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), group[k]) for k in sets}
    kept = near_duplicates.without_near_duplicates(df)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k in sets if group[k] == k)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_buckets_of_shingles_grow_in_number_not_in_size(spark, none):
    sizes = spark.createDataFrame([(16 * near_duplicates.BUCKET_SHINGLES,)] * 3 + [(0,)], "n long")
    assert near_duplicates.bucket_count(sizes, 4) == 16
    assert near_duplicates.bucket_count(sizes, 40) == 40
    assert near_duplicates.bucket_count(none, 4) == 4


def test_near_copies_go_without_other_texts_of_their_ids(spark):
    first, second, third, clean = (prose(80) for _ in range(4))
    # made up: ids that stand for several texts, and rows without an id
    rows = [(1, first), (2, first + " x"), (2, clean), (3, second), (3, second + " x"), (None, first + " y"),
            (None, third), (4, ""), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near_duplicates.without_near_duplicates(df).collect()]
    assert len(kept) == 6 and set(kept) - {(3, second), (3, second + " x")} == {
        (1, first), (2, clean), (None, third), (4, ""), (4, None)}


def test_quality_measures_and_bound(spark, docs, none):
    df = spark.createDataFrame([(1, "a b c d e\nx\n\nx\na b c d e #", "en"), (2, None, None)],
                               "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(df, labels).collect()}
    r = got[1]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (13, 13, 1, 1, 10)
    assert r.base_failed and got[2].n_words == 0 and not got[2].kept
    assert quality.judge_quality(docs, labels).count() == len(TEXTS)
    assert quality.judge_quality(none, labels).count() == 0
    assert quality.binomial_upper(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, rel=1e-6)
    # 2000 good documents without excess: rejecting what only bad ones show is safe, with 50 it is not
    assert quality.safe_cutoff({0: 2000}, {40: 9}, 0.02, 0.01) == 40
    assert quality.safe_cutoff({0: 50}, {40: 9}, 0.02, 0.01) is None


def test_languages_are_told_apart_on_new_texts(spark, none):
    alphabets = {"aa": "abcdef", "bb": "uvwxyz", "cc": "абвгд"}

    def text(language: str) -> str:
        return " ".join("".join(rng.choice(alphabets[language]) for _ in range(5)) for _ in range(60))

    rows = [(i, text(language), language) for i in range(40) for language in alphabets]
    df = spark.createDataFrame(rows + [(0, None, "aa"), (0, "123 !", "bb")], "doc_id long, text string, lang string")
    filters = languages.learn(df)
    new = spark.createDataFrame([(language, text(language)) for language in alphabets] + [("und", None), ("und", "1 ?")],
                                "language string, text string")
    got = languages.with_language(new, filters, name="found").collect()
    assert all(r.found.language == r.language and 0 <= r.found.score <= 1 for r in got)
    assert languages.with_language(new, languages.learn(none)).count() == 5


def test_secrets_equal_regular_expressions(spark, none):
    # made-up credentials
    patterns = {
        "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
                              r"([A-Za-z0-9+/_.=-]+)", re.A), 2, 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}
    parts = ["token", "Secret", "password", "api_key", "AKIA", "=", ":", " ", '"', "é", "0123456789abcdef", "ABCDEFGH12",
             "key.x", "short", "=abcdefgh", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(4000)] + [None, "a" * 9000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in secrets.with_secrets(df).collect():
        expected = [(m.start(), i, m.end()) for i, (p, group, least) in enumerate(patterns.values())
                    for m in p.finditer(r.text or "") if len(m[group]) >= least]
        got = [(s.start, list(patterns).index(s.kind), s.end) for s in r.secrets.spans if s.kind in patterns]
        assert got == sorted(expected), r.text
    clean = secrets.redact_secrets(df).where("doc_id >= 4000").collect()
    assert [r.text for r in clean] == [None, "[secret]"]
    assert secrets.with_secrets(none).count() == 0


def test_automaton_finds_the_longest_match():
    machine = build(["ab*", "abbc?d{2,3}"], search=False)
    assert [longest(machine, t.translate(machine.classes)) for t in (b"abbbx", b"abbcdddd", b"ba", b"")] == [4, 7, 0, 0]


def test_toxic_texts_are_found_and_clean_ones_left(spark, docs, none):
    bad = ["vilegrub", "nastyoaf"]  # invented insults
    # equally long texts, so that ordinary words say nothing about the label
    rows = [(i, f"{prose(100)} {' '.join(rng.choices(bad, k=3)) if i % 5 == 0 else prose(3)} {prose(40)}")
            for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (1, None)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(df, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(df, model).where("doc_id >= 300").collect()}
    assert all((s.score >= toxicity.CUTOFF) == (i % 5 == 0) for i, s in got.items())
    assert got[300].passages[0].first_word == 100
    assert toxicity.with_toxicity(docs, model).count() == len(TEXTS)
    assert toxicity.fit(none, labels) is None
    assert {r.toxicity.score for r in toxicity.with_toxicity(df, None).collect()} == {0.0}


def test_maximal_segments_equal_their_definition():
    def slow(scores: list[float]) -> list[tuple[int, int]]:
        if not scores or max(scores) <= 0:
            return []
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max((sums[b] - sums[a], a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))
        a, b = -best[2], -best[2] - best[1]
        return slow(scores[:a]) + [(a, b - 1)] + [(b + x, b + y) for x, y in slow(scores[b:])]

    for _ in range(200):
        scores = [rng.choice([-1.03, -0.57, 1.3, 2.7, 0.4]) for _ in range(12)]
        found = toxicity.maximal_segments(np.array(scores))
        assert [f[:2] for f in found] == slow(scores)


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    import corpus_pipeline

    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, before = rows.columns, rows.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, odd_dir).cache()
        assert rows.columns == columns, name
    assert before * 0.6 < rows.count() < before
    assert corpus_pipeline.STAGES[-1][1](spark, rows, odd_dir).select("doc_id").distinct().count() > 0
