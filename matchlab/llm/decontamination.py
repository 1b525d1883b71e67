"""Finds benchmark passages in documents by Wu-Manber search over words.

A block of the last two words of the search window decides how far the window
may jump; only blocks that end a benchmark passage lead to a comparison.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab.llm.common import plain_words

WINDOW = 13
# Characters of benchmark text whose tables one pass over the documents holds.
BLOCK_CHARS = 20_000_000

HITS = "n_words long, spans array<struct<first:long,end:long>>, items array<string>"
REPORT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


class PassageSearch:
    """All occurrences of many word sequences of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple, int] = {}
        # Last block of a passage, then its first word, to the passages.
        self.buckets: dict[tuple, dict[bytes, dict[tuple, set[str]]]] = defaultdict(lambda: defaultdict(dict))

    def add(self, words: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = words[end - self.block:end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.buckets[words[-self.block:]][words[0]].setdefault(words, set()).add(item)

    def find(self, words: list[bytes]) -> Iterable[tuple[int, set[str]]]:
        """Start of each occurrence with the items that hold the passage."""
        length, block, shift = self.length, self.block, self.shift
        far = length - block + 1
        end, last = length, len(words)
        while end <= last:
            key = tuple(words[end - block:end])
            step = shift.get(key, far)
            if step:
                end += step
                continue
            start = end - length
            for passage, items in self.buckets[key].get(words[start], {}).items():
                if tuple(words[start:end]) == passage:
                    yield start, items
            end += 1


def build_search(items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> list[PassageSearch]:
    """One search for each passage length: ``window``, and the lengths of shorter items."""
    found: dict[int, PassageSearch] = {}
    for item, text in items:
        words = tuple(plain_words(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            found.setdefault(length, PassageSearch(length)).add(words[start:start + length], str(item))
    return list(found.values())


def _hits(text: str | None, searches: list[PassageSearch]) -> tuple[int, list[tuple[int, int]], list[str]]:
    words = plain_words(text)
    spans, items = [], set()
    for search in searches:
        for start, names in search.find(words):
            items |= names
            if spans and spans[-1][0] <= start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], start + search.length)
            else:
                spans.append((start, start + search.length))
    return len(words), spans, sorted(items)


def _report(n_words: int, spans: Iterable, items: Iterable[str]) -> tuple:
    covered, reached = 0, 0
    for first, end in sorted(spans):
        covered += max(0, end - max(first, reached))
        reached = max(reached, end)
    names = sorted(set(items))
    digest = hashlib.sha256(",".join(names).encode()).hexdigest()
    return n_words, covered, len(names), digest, covered > 0 and 20 * covered >= n_words


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    names = [part.split()[0] for part in schema.replace("array<struct<first:long,end:long>>", "array").split(", ")]
    return pd.DataFrame(rows, columns=names)


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, chars: int = BLOCK_CHARS) -> Iterable[list[tuple]]:
    """Benchmark items in runs of bounded size, streamed one partition at a time."""
    run, held = [], 0
    for item, text in benchmark.select(item_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        run.append((item, text))
        held += len(text)
        if held >= chars:
            yield run
            run, held = [], 0
    if run:
        yield run


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> Column:
    """Column struct(n_words, n_hit, n_items, items_sha256, contaminated) for each text.

    A document word is hit if it lies in a run of ``window`` words that a
    benchmark item also has; shorter items count as a whole. A document is
    contaminated if at least a twentieth of its words are hit. Null and empty
    texts have no words and no hits; items without words never occur; repeated
    items count by their id. A benchmark of any size is searched in blocks, one
    step over the text for each.
    """
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(block) for block in benchmark_blocks(benchmark, item_col, item_text_col)]
    last = blocks.pop() if blocks else None
    searches: list = []

    # The last block is searched here, so a benchmark of one block takes one Python process for each task, not two.
    @F.pandas_udf(REPORT)
    def report(texts: pd.Series, *found: pd.DataFrame) -> pd.DataFrame:
        if last and not searches:
            searches.extend(build_search(last.value, window))
        rows = []
        for at, text in enumerate(texts):
            n_words, own, names = _hits(text, searches)
            spans = own + [(s["first"], s["end"]) for f in found for s in f["spans"].iat[at]]
            rows.append(_report(n_words, spans, names + [i for f in found for i in f["items"].iat[at]]))
        return _frame(rows, REPORT)

    return report(F.col(text_col), *[_search_column(block, window)(F.col(text_col)) for block in blocks])


def _search_column(shared, window: int):
    held: list = []

    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held.append(build_search(shared.value, window))
        rows = []
        for text in texts:
            n_words, spans, items = _hits(text, held[0])
            rows.append((n_words, [{"first": a, "end": b} for a, b in spans], items))
        return _frame(rows, HITS)

    return search
