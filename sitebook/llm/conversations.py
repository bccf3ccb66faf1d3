"""Repairs the structure of conversations at the least cost.

A good conversation is empty or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Every turn is kept,
given the other role, or deleted, and empty turns may be inserted; a
depth-first branch-and-bound search finds the cheapest edits of each conversation:

* a stack holds the open prefixes, so very long conversations do not recurse;
* a prefix is dropped if its cost and a lower bound for the turns that follow
  reach the cost of the best repair so far;
* a table keeps the least cost at which each point was reached; a prefix that
  gets there later at no lower cost is dropped.

Spark sorts the turns by conversation and each task reads them as a stream: first
what the search needs, one byte a turn, then the texts.  The search takes about
60 bytes a turn; texts are never held together, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

FINE, CUT_OFF, REPEATED, BLANK = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
"""What follows a role; START is before the first turn."""

MADE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
"""The role that a turn gets after each role if it is inserted or given a new one."""

INITIALS = "sua?"

SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _edits(code: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(letter, cost, turns used, next state) of each way to go on, in the order of their letters."""
    fault, initial = divmod(code, 4)
    made = NEXT[state, MADE[state][0]]
    extra = TRUNCATED if fault == CUT_OFF else 0
    yield "D", DELETE, 1, state
    yield "I", INSERT, 0, made
    if fault < REPEATED:
        if (kept := NEXT.get((state, INITIALS[initial]))) is not None:
            yield "K", extra, 1, kept
        yield "R", REROLE + extra, 1, made


EDITS = [[tuple(_edits(code, state)) for state in range(4)] for code in range(16)]
LAST = [(("I", INSERT, 0, NEXT[state, MADE[state][0]]),) for state in range(4)]
"""After the last turn only insertions are left."""


def lower_bounds(turns: bytes) -> array:
    """For each point the least cost of all turns from there on, whatever role came before."""
    bounds = array("q", bytes(8 * (len(turns) + 1)))
    costs = [0, 2 * INSERT, INSERT, 0]
    for i in range(len(turns) - 1, -1, -1):
        new = [min(cost + costs[after] for _, cost, used, after in EDITS[turns[i]][state] if used)
               for state in range(4)]
        for _ in range(2):
            new = [min(new[state], INSERT + new[LAST[state][0][3]]) for state in range(4)]
        costs = new
        bounds[i] = min(costs)
    return bounds


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the best repair; of equals the first in ASCII order.

    A turn is 4 times its fault plus the place of its role's initial in INITIALS.
    """
    bounds = lower_bounds(turns)
    # Two insertions lead from the start to any state, so no best repair costs more than this.
    best, audit = bounds[0] + 2 * INSERT + 1, b""
    reached = array("q", [best]) * (4 * (len(turns) + 1))
    path = bytearray()
    stack = [(0, START, 0, 0, 0)]
    while stack:
        at, state, cost, depth, letter = stack.pop()
        # Prefixes come in ASCII order: one that is no cheaper than an earlier one can't win.
        if cost + bounds[at] >= best or cost >= reached[4 * at + state]:
            continue
        reached[4 * at + state] = cost
        if depth:
            path[depth - 1:] = bytes((letter,))
        if at == len(turns) and state in (START, ASSISTANT):
            best, audit = cost, bytes(path)
            continue
        ways = EDITS[turns[at]][state] if at < len(turns) else LAST[state]
        stack += [(at + used, after, cost + more, depth + 1, ord(name)) for name, more, used, after in reversed(ways)]
    return best, audit.decode()


def repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(letter, role, text) of each turn that the edits leave or insert."""
    state = START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = MADE[state]
        yield letter, role, text
        state = NEXT[state, role[0]]


def _prepared(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's turns twice, in order: first their faults, then their texts."""
    rows = rows.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                       F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))
    end = F.rtrim("text", F.lit(SPACES))
    earlier = F.row_number().over(Window.partitionBy("key", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    facts = rows.select("key", "turn", "role", "digest", (end == "").alias("blank"),
                        F.right(end, F.lit(1)).isin(".", "!", "?").alias("ends")).withColumn("copy", earlier)
    fault = (F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, REPEATED)
             .when(F.col("ends"), FINE).otherwise(CUT_OFF))
    facts = facts.select("key", F.lit(0).alias("part"), "turn", "role", "digest", "copy", fault.alias("fault"),
                         F.lit(None).cast("string").alias("text"))
    texts = rows.select("key", F.lit(1).alias("part"), "turn", "role", "digest", F.lit(0).alias("copy"),
                        F.lit(0).alias("fault"), "text")
    return (facts.union(texts).repartition("key")
            .sortWithinPartitions("key", "part", F.asc_nulls_first("turn"), "role", "digest", "copy")
            .select("key", "part", "turn", "role", "fault", "text"))


def _summary(facts: Iterator[tuple]) -> tuple[list[int], bytes]:
    """gaps, blank, duplicate, truncated and illegal of one conversation, and its turns for the search."""
    turns, faults, illegal = bytearray(), [0] * 4, 0
    first = last = None
    different = 0
    before = ""
    for _, _, turn, role, fault, _ in facts:
        if turn is not None and turn != last:
            first = turn if first is None else first
            last = turn
            different += 1
        faults[fault] += 1
        illegal += bool(turns) and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        turns.append(4 * fault + (INITIALS.find(before) if before and before in "sua" else 3))
    gaps = last - first + 1 - different if different else 0
    return [gaps, faults[BLANK], faults[REPEATED], faults[CUT_OFF], illegal], bytes(turns)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(key, counts, cost, audit, repaired turns) of each conversation; the turns must be read before the next."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for key, both in groupby(rows, itemgetter(0)):
        parts = groupby(both, itemgetter(1))
        counts, turns = _summary(next(parts)[1])
        cost, audit = cheapest_edits(turns)
        yield key, counts, cost, audit, repaired(audit, ((r[3], r[5]) for r in next(parts)[1]))


def repair_summary(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and the SHA-256 of the repaired turns.

    Turns are read in the order of ``turn``, nulls first, and those of one number by
    role.  A turn is blank (white space only), a duplicate (same role and text
    as an earlier one) or truncated (no final ``.``, ``!`` or ``?``), whichever comes first.
    Null texts and roles are empty; rows with a null key are one conversation.
    """
    kind = rows.schema[key].dataType
    names = ["gaps", "blank", "duplicate", "truncated", "illegal"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []

        def ready() -> pa.RecordBatch:
            columns = list(zip(*out))
            return pa.record_batch([pa.array(columns[0], arrow_kind), *map(pa.array, columns[1:])],
                                   [key, *names, "cost", "audit", "repaired_sha256"])

        for own, counts, cost, audit, turns in _conversations(batches):
            digest = hashlib.sha256()
            for i, (_, speaker, words) in enumerate(turns):
                digest.update(f"{chr(10) if i else ''}{speaker}:{words}".encode())
            out.append((own, *counts, cost, audit, digest.hexdigest()))
            if len(out) == 1000:
                yield ready()
                out.clear()
        if out:
            yield ready()

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_kind = to_arrow_type(kind)
    return (_prepared(rows, key, turn, role, text)
            .mapInArrow(summarise, f"`{key}` {kind.simpleString()}, {SUMMARY}"))


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The repaired conversations: key, turn (from 0), role, text and edit (K, R or I)."""
    from pyspark.sql.pandas.types import to_arrow_type

    kind = rows.schema[key].dataType
    arrow_kind = to_arrow_type(kind)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []

        def ready() -> pa.RecordBatch:
            columns = list(zip(*out))
            return pa.record_batch([pa.array(columns[0], arrow_kind), pa.array(columns[1], pa.int64()),
                                    *map(pa.array, columns[2:])], [key, turn, role, text, "edit"])

        for own, _, _, _, turns in _conversations(batches):
            for i, (letter, speaker, words) in enumerate(turns):
                out.append((own, i, speaker, words, letter))
                if len(out) == 1000:
                    yield ready()
                    out.clear()
        if out:
            yield ready()

    return (_prepared(rows, key, turn, role, text)
            .mapInArrow(rewrite, f"`{key}` {kind.simpleString()}, `{turn}` long, `{role}` string, "
                                 f"`{text}` string, edit string"))
