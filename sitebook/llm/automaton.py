"""Many regular expressions as one deterministic automaton over bytes.

Patterns are parsed with Python's own parser and may use literals, classes,
alternatives, groups and repetition; only ASCII is matched by name, and every
byte above 127 only by a negated class.  Subset construction gives one state
machine for all rules, minimisation merges equal states, and the result is a
flat transition array that reads each byte of a text once.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from dataclasses import dataclass

import numpy as np

_CATEGORIES = {op.CATEGORY_DIGIT: b"0123456789", op.CATEGORY_SPACE: b" \t\n\r\f\v",
               op.CATEGORY_WORD: b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_"}


class Graph:
    """States with byte-set edges and empty edges."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, tree, at: int, backwards: bool, fold_case: bool) -> int:
        """Follow the parsed pattern from state ``at``; returns the state behind it."""
        for kind, value in reversed(list(tree)) if backwards else tree:
            if kind is op.SUBPATTERN:
                at = self.add(value[3], at, backwards, fold_case or bool(value[1] & 2))
            elif kind is op.BRANCH:
                end = self.state()
                for way in value[1]:
                    self.empty[self.add(way, at, backwards, fold_case)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    at = self.add(part, at, backwards, fold_case)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[at].append(loop)
                    self.empty[self.add(part, loop, backwards, fold_case)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    self.empty[at].append(end)
                    for _ in range(most - least):
                        at = self.add(part, at, backwards, fold_case)
                        self.empty[at].append(end)
                    at = end
            else:
                end = self.state()
                self.edges[at].append((self.members(kind, value, fold_case), end))
                at = end
        return at

    def members(self, kind, value, fold_case: bool) -> frozenset[int]:
        if kind is op.LITERAL:
            found = {value}
        elif kind is op.NOT_LITERAL:
            return frozenset(range(256)) - self.members(op.LITERAL, value, fold_case)
        elif kind is op.ANY:
            return frozenset(range(256)) - {10}
        elif kind is op.RANGE:
            found = set(range(value[0], value[1] + 1))
        elif kind is op.CATEGORY:
            found = set(_CATEGORIES[value])
        elif kind is op.IN:
            negated = value[0][0] is op.NEGATE
            found = set().union(*(self.members(k, v, fold_case) for k, v in value[negated:]))
            return frozenset(range(256)) - found if negated else frozenset(found)
        else:
            raise ValueError(f"a rule may not use {kind}")
        if fold_case:
            found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
        return frozenset(found)

    def closure(self, states: set[int]) -> frozenset[int]:
        found, new = set(states), list(states)
        while new:
            for s in self.empty[new.pop()]:
                if s not in found:
                    found.add(s)
                    new.append(s)
        return frozenset(found)


@dataclass
class Automaton:
    """``steps[state + classes[byte]]`` is the next state; states count in steps of ``width``.

    State 0 is the start.  States from ``accepting`` on complete the rules that
    ``rules`` lists for them; ``dead`` is the state that no rule can leave.
    """

    classes: bytes
    width: int
    steps: list[int]
    accepting: int
    rules: dict[int, tuple[int, ...]]
    dead: int


def build(patterns: list[str], search: bool, backwards: bool = False) -> Automaton:
    """One automaton for all patterns; ``search`` lets a match start at every byte."""
    graph = Graph()
    first = {graph.state() for _ in patterns}
    ends = {graph.add(parser.parse(p), s, backwards, False): i for i, (p, s) in enumerate(zip(patterns, sorted(first)))}
    kinds: dict[tuple, int] = {}
    groups = [e for edges in graph.edges for e, _ in edges]
    classes = bytes(kinds.setdefault(tuple(b in g for g in groups), len(kinds)) for b in range(256))
    sample = [classes.index(k) for k in range(len(kinds))]

    start = graph.closure(first)
    numbers, table, todo = {start: 0}, [], [start]
    for states in todo:  # subset construction; todo grows
        row = []
        for byte in sample:
            after = {t for s in states for members, t in graph.edges[s] if byte in members}
            target = graph.closure(after | first if search else after)
            if target not in numbers:
                numbers[target] = len(numbers)
                todo.append(target)
            row.append(numbers[target])
        table.append(row)
    steps = np.array(table)
    done = [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]

    labels = {d: i for i, d in enumerate(sorted(set(done)))}
    block, count = np.array([labels[d] for d in done]), 0
    while count != (count := len(np.unique(block))) or count != block.max() + 1:  # split blocks until none differ inside
        _, block = np.unique(np.column_stack([block, block[steps]]), axis=0, return_inverse=True)
        block = block.ravel()
    ranks = sorted(range(count), key=lambda b: (bool(done[int(np.argmax(block == b))]), b != block[0]))
    number = np.empty(count, int)
    number[ranks] = np.arange(count)
    if done[0]:
        raise ValueError("a rule may not match an empty text")
    width, small = len(kinds), np.zeros((count, len(kinds)), int)
    small[number[block]] = number[block[steps]] * width
    rules = {int(number[block[i]]) * width: d for i, d in enumerate(done) if d}
    stuck = [s for s in range(count) if s * width not in rules and (small[s] == s * width).all()]
    return Automaton(classes, width, small.ravel().tolist(), min(rules), rules,
                     stuck[0] * width if stuck and not search else -1)


def longest(machine: Automaton, classes: bytes) -> int:
    """Length of the longest match at the start, or 0."""
    state, best, steps = 0, 0, machine.steps
    for i, c in enumerate(classes, 1):
        state = steps[state + c]
        if state >= machine.accepting:
            best = i
        elif state == machine.dead:
            break
    return best
