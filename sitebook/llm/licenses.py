"""License notices in documents, found by an exact set-similarity join with templates.

A template is the wording of a license notice.  A text block is any run of
consecutive words at most ``STRETCH`` times as long as the template, wherever
it starts, so line breaks and inserted words do not matter.  A block matches
when it holds at least ``containment`` of the template's different words.

All blocks of all documents are covered without looking at each one:

* template words are ordered from rarest to most common in the whole corpus;
  a matching block must hold one of the first ``m - needed + 1`` (prefix filter);
* a text shorter than ``needed`` words cannot match (length filter);
* enough template words must stand near that word (positional filter).

Whole phrases are templates too: they match where their words stand in order
with nothing between.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.llm.words import (ALPHANUMERIC, Words, corpus_counts, find_words, hash_words, lower_ascii, on_texts,
                                positions_in)
from sitebook.sources.tables import read_table

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual wordings of license notices: (label, text).
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)

CONTAINMENT = 0.8
STRETCH = 1.25

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, blocks array<struct<label: string, first_word: long, last_word: long, containment: double>>")


@dataclass
class Template:
    """words: different word hashes, rarest first; prefix: sorted, one of them is in any match."""

    label: str
    words: np.ndarray
    needed: int
    longest: int
    prefix: np.ndarray

    @classmethod
    def of(cls, label: str, text: str, counts: dict[int, int], containment: float) -> Template:
        every = hash_words(text)
        words = np.array(sorted(set(every.tolist()), key=lambda w: (counts.get(w, 0), w)), np.uint64)
        needed = math.ceil(containment * len(words) - 1e-9)
        return cls(label, words, needed, math.ceil(STRETCH * len(every)), np.sort(words[:len(words) - needed + 1]))


def matching_blocks(template: Template, hashes: np.ndarray, row_start: int, near: np.ndarray
                    ) -> list[tuple[int, int, float]]:
    """Joined matching blocks of one document as (first word, last word, best containment).

    near: ascending positions of template words around the prefix words found.
    """
    found: list[tuple[int, int, float]] = []
    inside: dict[int, int] = {}
    left = 0
    for right, at in enumerate(near):
        word = int(hashes[at])
        inside[word] = inside.get(word, 0) + 1
        while near[left] <= at - template.longest:
            gone = int(hashes[near[left]])
            inside[gone] -= 1
            if not inside[gone]:
                del inside[gone]
            left += 1
        if len(inside) >= template.needed:
            first, last, share = int(near[left]) - row_start, int(at) - row_start, len(inside) / len(template.words)
            if found and first <= found[-1][1]:
                first, share = found[-1][0], max(share, found.pop()[2])
            found.append((first, last, share))
    return found


def join_blocks(words: Words, template: Template) -> list[tuple[int, tuple[int, int, float]]]:
    """(row, block) for each matching block."""
    prefix_at = np.flatnonzero(positions_in(template.prefix, words.hashes) >= 0)
    if not len(prefix_at):
        return []
    member_at = np.flatnonzero(positions_in(np.sort(template.words), words.hashes) >= 0)
    row = np.searchsorted(words.rows, prefix_at, "right") - 1
    low = np.searchsorted(member_at, np.maximum(prefix_at - template.longest + 1, words.rows[row]))
    high = np.searchsorted(member_at, np.minimum(prefix_at + template.longest, words.rows[row + 1]))
    close = high - low >= template.needed
    found = []
    for r in np.unique(row[close]):
        ranges = [np.arange(a, b) for a, b in zip(low[close & (row == r)], high[close & (row == r)])]
        near = member_at[np.unique(np.concatenate(ranges))]
        found += [(int(r), block) for block in matching_blocks(template, words.hashes, int(words.rows[r]), near)]
    return found


def join_phrase(words: Words, phrase: np.ndarray, rarest: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, first words) of all places where the phrase's words stand in order."""
    at = np.flatnonzero(words.hashes == phrase[rarest]) - rarest
    row = np.searchsorted(words.rows, at + rarest, "right") - 1
    whole = (at >= words.rows[row]) & (at + len(phrase) <= words.rows[row + 1])
    at, row = at[whole], row[whole]
    for i, word in enumerate(phrase):
        same = words.hashes[at + i] == word
        at, row = at[same], row[same]
    return row, at - words.rows[row]


def with_licenses(docs: DataFrame, text: str = "text", name: str = "licenses", containment: float = CONTAINMENT,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, phrases: dict[str, str] | None = None
                  ) -> DataFrame:
    """``docs`` with a struct column ``name`` (replaced if there is one): see RESULT.

    Templates and phrases are configuration; each task holds all of them.  Two
    passes over the corpus: one counts the templates' words, one joins.
    """
    phrases = PHRASES if phrases is None else phrases
    wordings = [t for _, t in templates] + list(phrases)
    counts = corpus_counts(docs, text, np.concatenate([hash_words(w) for w in wordings]))
    known = [Template.of(label, t, counts, containment) for label, t in templates]
    exact = []
    for phrase, label in phrases.items():
        hashes = hash_words(phrase)
        exact.append((label, hashes, int(np.argmin([counts.get(int(h), 0) for h in hashes]))))

    def work(data: np.ndarray, bounds: np.ndarray) -> dict:
        words = find_words(lower_ascii(data), bounds, ALPHANUMERIC)
        n = len(bounds) - 1
        places: dict[int, list[tuple[int, str]]] = {}
        for label, phrase, rarest in exact:
            for r, at in zip(*join_phrase(words, phrase, rarest)):
                places.setdefault(int(r), []).append((int(at), label))
        blocks: dict[int, list[dict]] = {}
        for t in known:
            for r, (first, last, share) in join_blocks(words, t):
                blocks.setdefault(r, []).append(
                    {"label": t.label, "first_word": first, "last_word": last, "containment": share})
        base = [{label for _, label in places.get(r, ())} for r in range(n)]
        return {
            "n_words": np.diff(words.rows),
            "n_base": [len(places.get(r, ())) for r in range(n)],
            "first_word": [min(places[r])[0] if r in places else None for r in range(n)],
            "last_word": [max(places[r])[0] if r in places else None for r in range(n)],
            "base_labels": [",".join(sorted(b)) for b in base],
            "labels": [",".join(sorted(base[r] | {b["label"] for b in blocks.get(r, ())})) for r in range(n)],
            "score": [1.0 if base[r] else max((b["containment"] for b in blocks.get(r, ())), default=0.0)
                      for r in range(n)],
            "blocks": [blocks.get(r, []) for r in range(n)],
        }

    return docs.withColumn(name, on_texts(RESULT, work)(F.col(text)))


def license_scan_job(spark: SparkSession, source: str) -> DataFrame:
    """License notices of every document: named licenses, their places, and matching templates."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return with_licenses(docs).select("doc_id", "licenses.*")
