"""Conversation repair against an exhaustive search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from sitebook.llm import conversations as c


def exhaustive(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cheapest (cost, letters) by trying the edits of (initial, fault) in order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        follows = "su" if last == "" else {"s": "u", "u": "a", "a": "u"}[last]
        for role in follows:
            if role != "s":
                heapq.heappush(heap, (cost + 3, audit + "I", at, role))
            if at < len(turns):
                initial, fault = turns[at]
                extra = 3 if fault == c.CUT_OFF else 0
                if fault in (c.FINE, c.CUT_OFF):
                    if initial == role:
                        heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role))
                    if role != "s":
                        heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, role))
        if at < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
    raise AssertionError("every conversation can be emptied")


def coded(turns: list[tuple[str, int]]) -> bytes:
    return bytes(4 * fault + (c.INITIALS.index(initial)) for initial, fault in turns)


def test_search_equals_exhaustive_search():
    rng = random.Random(5)
    for _ in range(4000):
        turns = [(rng.choice("ssuuuaaa?"), rng.choice((0, 0, 0, 1, 2, 3))) for _ in range(rng.randint(0, 9))]
        assert c.cheapest_edits(coded(turns)) == exhaustive(turns), turns


def test_long_conversations_take_linear_time():
    rng = random.Random(6)
    turns = [(rng.choice("sua?"), rng.choice((0, 1, 2, 3))) for _ in range(100_000)]
    cost, audit = c.cheapest_edits(coded(turns))
    assert sum(letter != "I" for letter in audit) == len(turns) and cost >= 4 * sum(f > 1 for _, f in turns)
    assert c.cheapest_edits(coded(turns[:400])) == exhaustive(turns[:400])


def test_summary_and_repaired_turns(spark):
    # Invented chat turns with faults made for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi"), (1, 5, "user", "Hello?"),
            (1, 6, "user", "Bye."), (2, 0, "user", " \t\n"), (3, None, "assistant", "A."), (3, 2, "user", "B! \n"),
            (4, 1, None, "C."), (4, 1, None, "C."), (5, None, "user", None), (None, 1, "user", "D?"),
            (None, 2, "assistant", "E.")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: tuple(r)[1:] for r in c.repair_summary(df.repartition(4)).collect()}

    def digest(*turns: str) -> str:
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 1, 1, 6 + 4, "KKKDKI", digest("system:Be kind.", "user:Hello?", "assistant:Hi", "user:Bye.",
                                                   "assistant:")),
        2: (0, 1, 0, 0, 0, 4, "D", digest()),
        3: (0, 0, 0, 0, 0, 6, "IKKI", digest("user:", "assistant:A.", "user:B! \n", "assistant:")),
        4: (0, 0, 1, 0, 1, 8, "DD", digest()),
        5: (0, 1, 0, 0, 0, 4, "D", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:D?", "assistant:E."))}
    turns = [tuple(r) for r in c.repair_conversations(df).where("conv_id = 3").orderBy("turn").collect()]
    assert turns == [(3, 0, "user", "", "I"), (3, 1, "assistant", "A.", "K"), (3, 2, "user", "B! \n", "K"),
                     (3, 3, "assistant", "", "I")]
    assert c.repair_summary(df.limit(0)).count() == 0 and c.repair_conversations(df.limit(0)).count() == 0
