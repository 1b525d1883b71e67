"""Deterministic automata from regular expressions, over single bytes.

Supports literals, ``\\`` escapes of punctuation, ``[...]`` classes with ranges,
groups, ``|`` and the repeats ``? * + {n} {n,}``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_TOKEN = re.compile(r"\\(?P<escaped>.)|\[(?P<set>(?:\\.|[^\]\\])+)\]|\{(?P<least>\d+)(?P<open>,?)\}|(?P<op>[()|?*+])|(?P<char>.)", re.S)


def _letters(chars: set[int], ignore_case: bool) -> frozenset[int]:
    both = {ord(f(chr(c))) for c in chars for f in (str.lower, str.upper)} if ignore_case else set()
    return frozenset(chars | both)


def _class(body: str) -> set[int]:
    chars, body = set(), re.sub(r"\\(.)", lambda m: f"\0{m[1]}", body)
    for m in re.finditer(r"\0?(.)-\0?(.)|\0?(.)", body, re.S):
        chars |= {ord(m[3])} if m[3] else set(range(ord(m[1]), ord(m[2]) + 1))
    return chars


class Nfa:
    """States with moves on byte sets and free moves, for several expressions."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, pattern: str, ignore_case: bool, reverse: bool) -> tuple[int, int]:
        """First and last state of an expression, read backwards if ``reverse``."""
        tokens = list(_TOKEN.finditer(pattern))

        def either(at: int) -> tuple[list, int]:
            ways = [[]]
            while at < len(tokens) and (op := tokens[at]["op"]) != ")":
                if op == "|":
                    ways.append([])
                    at += 1
                    continue
                if op == "(":
                    part, at = either(at + 1)
                else:
                    m = tokens[at]
                    part = _letters(_class(m["set"]) if m["set"] else {ord(m["escaped"] or m["char"])}, ignore_case)
                at += 1
                low, high = 1, 1
                if at < len(tokens) and (tokens[at]["op"] or "-") in "?*+":
                    low, high = {"?": (0, 1), "*": (0, -1), "+": (1, -1)}[tokens[at]["op"]]
                    at += 1
                elif at < len(tokens) and tokens[at]["least"]:
                    low = int(tokens[at]["least"])
                    high = -1 if tokens[at]["open"] else low
                    at += 1
                ways[-1].append((part, low, high))
            return ways, at

        def lay(part, start: int) -> int:
            if isinstance(part, frozenset):
                self.moves[start].append((part, end := self.state()))
                return end
            end = self.state()
            for way in part:
                at = self.state()
                self.free[start].append(at)
                for inner, low, high in reversed(way) if reverse else way:
                    for _ in range(low):
                        at = lay(inner, at)
                    if high != low:  # once more or not, or any number of times
                        self.free[at].append(more := self.state())
                        self.free[at].append(after := self.state())
                        last = lay(inner, more)
                        self.free[last].extend([after] if high > 0 else [more, after])
                        at = after
                self.free[at].append(end)
            return end

        first = self.state()
        return first, lay(either(0)[0], first)

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


def compile_table(patterns: Sequence[tuple[str, bool]], anywhere: bool, reverse: bool) -> list:
    """Start row of the smallest automaton for all patterns, (expression, ignore case).

    A row holds the next row for each of the 256 bytes, and at 256 a bit set of
    the patterns that end there. ``anywhere`` lets matches begin at each byte;
    otherwise the next row is None where no match can follow.
    """
    nfa = Nfa()
    ends = [nfa.add(pattern, ignore, reverse) for pattern, ignore in patterns]
    sets = {chars for moves in nfa.moves for chars, _ in moves}
    # Bytes that are in the same sets move alike.
    kinds: dict[tuple, list[int]] = {}
    for byte in range(256):
        kinds.setdefault(tuple(byte in s for s in sets), []).append(byte)
    begin = nfa.closure({first for first, _ in ends})
    number, table = {begin: 0}, []
    todo = [begin]
    for states in todo:  # grows as new subsets are found
        row = []
        for like in kinds.values():
            to = {end for s in states for chars, end in nfa.moves[s] if like[0] in chars}
            to = nfa.closure(to) | begin if anywhere else nfa.closure(to)
            if to not in number:
                number[to] = len(number)
                todo.append(to)
            row.append(number[to])
        table.append(row)
    accept = np.array([sum(1 << k for k, (_, last) in enumerate(ends) if last in states) for states in todo])
    moves = np.array(table)
    block = np.unique(accept, return_inverse=True)[1]
    while True:  # split blocks of states until all in a block move alike
        finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    rows = [[None] * 257 for _ in range(block.max() + 1)]
    dead = block[number[frozenset()]] if frozenset() in number else -1
    for state in np.unique(block, return_index=True)[1]:
        row = rows[block[state]]
        row[256] = int(accept[state])
        for like, to in zip(kinds.values(), block[moves[state]]):
            for byte in like:
                row[byte] = None if to == dead else rows[to]
    return rows[block[0]]
