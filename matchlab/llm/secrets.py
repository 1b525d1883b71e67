"""Finds credentials in texts with one automaton for all rules.

The rules' expressions become one minimal transition table. A single pass over
the bytes, from the end, marks where each rule's matches start; each match is
then followed to its longest end.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlab.llm.automaton import compile_table


@dataclass(frozen=True)
class SecretRule:
    """A match is ``head`` and then ``body``, which must have ``least`` characters."""

    kind: str
    head: str
    body: str
    least: int
    ignore_case: bool = False


ASSIGN = SecretRule(
    "assign", "(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?", r"[A-Za-z0-9+/_.=\-]+", 12, ignore_case=True)
ACCESS = SecretRule("access", "", "AKIA[A-Z0-9]+", 18)
# A run of 16 or more is a whole run, so the count can stand in the expression.
HEX = SecretRule("hex", "", "[0-9a-f]{16,}", 16)
BASE_RULES = (ASSIGN, ACCESS, HEX)
# Formats that services publish for their keys.
MORE_RULES = (
    SecretRule("private_key", "", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", 27),
    SecretRule("code_host", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    SecretRule("chat", "xox[abprs]-", r"[A-Za-z0-9\-]+", 10),
    SecretRule("web_token", "eyJ", r"[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", 27),
)


def _longest(row: list, data: bytes, start: int) -> int:
    """End of the longest match from ``start``, or ``start`` if there is none."""
    end = start
    for at in range(start, len(data)):
        row = row[data[at]]
        if row is None:
            break
        if row[256]:
            end = at + 1
    return end


class SecretScanner:
    """Leftmost, longest, non-overlapping matches of each rule."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = rules
        self.starts = compile_table([(r.head + r.body, r.ignore_case) for r in rules], anywhere=True, reverse=True)
        self.whole = [compile_table([(r.head + r.body, r.ignore_case)], anywhere=False, reverse=False) for r in rules]
        self.heads = [compile_table([(r.head, r.ignore_case)], anywhere=False, reverse=False) if r.head else None for r in rules]

    def scan(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of each match in code points, sorted."""
        # One byte a code point; those that no rule can match become "?" or stay above 127.
        data = (text or "").encode("latin-1", "replace")
        row, at, marked = self.starts, len(data), []
        for byte in data[::-1]:
            at -= 1
            row = row[byte]
            if row[256]:
                marked.append((at, row[256]))
        reached, found = [0] * len(self.rules), []
        for start, bits in reversed(marked):
            for k, rule in enumerate(self.rules):
                if bits >> k & 1 and start >= reached[k]:
                    reached[k] = end = _longest(self.whole[k], data, start)
                    body = _longest(self.heads[k], data, start) if rule.head else start
                    if end - body >= rule.least:
                        found.append((start, k, end))
        return sorted(found)


def find_secrets(text_col: str = "text", rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """Column array<struct(kind, start, end)> for each text, by start and then rule.

    Positions count code points, the end is exclusive. Matches of one rule do not
    overlap: a match that is too short still uses up its text. Null and empty texts
    have none. The time is linear in the text for each rule, and one pass is shared.
    """
    held: list[SecretScanner] = []

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(SecretScanner(rules))
        return pd.Series([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in held[0].scan(text)] for text in texts], dtype=object)

    return scan(F.col(text_col))
