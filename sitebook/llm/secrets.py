"""Secrets in documents: all rules are compiled into one automaton that reads each byte once.

Matches of one rule do not overlap: each starts as far left as it can behind
the one before and is as long as it can be.  Matches that are shorter than the
rule's least length are dropped, after they have used up their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.llm.automaton import Automaton, build, longest
from sitebook.llm.words import on_texts
from sitebook.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """least: characters that the match must have, or those behind ``value_after`` if that is given."""

    kind: str
    pattern: str
    least: int = 1
    value_after: str = ""


ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

RULES = (
    Rule("assign", ASSIGNED + "[A-Za-z0-9+/_.=-]+", 12, ASSIGNED),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}"),  # shorter runs of these letters are in most words
    Rule("key_block", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("prefixed", "(gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]+", 20),
)
BASE_KINDS = ("assign", "access", "hex")

RESULT = "spans array<struct<kind: string, start: long, end: long>>"


class Scanner:
    """The compiled rules; built once and sent to the tasks."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.search: Automaton = build([r.pattern for r in rules], search=True)
        self.forwards = [build([r.pattern], search=False) for r in rules]
        self.backwards = [build([r.pattern], search=False, backwards=True) for r in rules]
        self.before_value = [build([r.value_after], search=False) if r.value_after else None for r in rules]

    def match(self, rule: int, text: bytes, free: int, at: int) -> tuple[int, int] | None:
        """The match of the rule that is complete at byte ``at`` and starts at ``free`` or later."""
        back, ahead = self.backwards[rule], self.forwards[rule]
        size, step = 0, 4096
        while size == 0 or size > step // 2 and at + 1 - step > free:  # long matches need a longer look back
            step *= 2
            size = longest(back, text[max(free, at + 1 - step):at + 1][::-1].translate(back.classes))
            if size == 0 and at + 1 - step <= free:
                return None
        start, step = at + 1 - size, 4096
        while (size := longest(ahead, text[start:start + step].translate(ahead.classes))) == step:
            step *= 2
        return start, start + size

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(first byte, rule, byte behind the last) of all matches that are long enough."""
        steps, accepting, completes = self.search.steps, self.search.accepting, self.search.rules
        free, found, state = [0] * len(self.rules), [], 0
        for at, c in enumerate(text.translate(self.search.classes)):
            state = steps[state + c]
            if state >= accepting:
                for rule in completes[state]:
                    if at >= free[rule] and (span := self.match(rule, text, free[rule], at)):
                        start, end = span
                        free[rule] = end
                        skipped = self.before_value[rule]
                        value = start + (longest(skipped, text[start:end].translate(skipped.classes)) if skipped else 0)
                        if end - value >= self.rules[rule].least:
                            found.append((start, rule, end))
        return sorted(found)


def with_secrets(docs: DataFrame, text: str = "text", name: str = "secrets", rules: tuple[Rule, ...] = RULES
                 ) -> DataFrame:
    """``docs`` with a struct column ``name`` (replaced if there is one) that lists the secrets.

    Spans count characters from 0, the end is the first one behind; they are
    ordered by start, then by the order of the rules.
    """
    scanner = Scanner(rules)

    def work(data: np.ndarray, bounds: np.ndarray) -> dict[str, list]:
        rows = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            spans = scanner.spans(data[low:high].tobytes())
            if spans:
                chars = np.concatenate([[0], np.cumsum((data[low:high] & 0xC0) != 0x80)])
                spans = [{"kind": rules[r].kind, "start": int(chars[a]), "end": int(chars[b])} for a, r, b in spans]
            rows.append(spans)
        return {"spans": rows}

    return docs.withColumn(name, on_texts(RESULT, work)(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]", rules: tuple[Rule, ...] = RULES
                   ) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    scanner = Scanner(rules)

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            cleaned = []
            for value in texts.cast(pa.binary()).to_pylist():
                parts, at = [], 0
                for start, _, end in scanner.spans(value) if value else ():
                    if start >= at:
                        parts += [value[at:start], mark.encode()]
                    at = max(at, end)
                cleaned.append(b"".join([*parts, value[at:]]) if parts else value)
            yield pa.array(cleaned, pa.binary()).cast(pa.string())

    return docs.withColumn(text, clean(F.col(text)))


def joined(spans: Column) -> Column:
    """kind:start:end of each span, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kind(kind: str) -> Column:
    """Number of the spans ``found`` of one kind."""
    return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")


def secret_scan_job(spark: SparkSession, source: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a hash of the base kinds' spans."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    found = with_secrets(docs).select("doc_id", F.col("secrets.spans").alias("found"))
    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
