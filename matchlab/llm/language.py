"""Language identification by character models of each language.

Every language gets an interpolated Kneser-Ney model over runs of four folded
characters. A text belongs to the language whose model needs the fewest nats
per character to encode it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab.llm.common import slices

UNKNOWN = "und"
ORDER = 4
BITS = 5
SYMBOLS = 1 << BITS
DISCOUNT = 0.75
# Share of the way from a language's own cross-entropy to that of random
# letters beyond which a text is rejected.
REJECT_AT = 0.5


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Symbol of every code point: 0 for all but letters, 1-26 for a-z in either
    case, and one of five more for each other letter."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 5
    return table


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of four symbols that end at each character of the joined texts, whether
    each counts (not a blank after a blank), and where each text starts."""
    gap = " " * (ORDER - 1)
    points = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le", "replace"), np.uint32)
    symbols = _folding()[points].astype(np.uint32)
    grams = np.zeros(len(symbols) - ORDER + 1, np.uint32)
    for k in range(ORDER):
        grams = grams << BITS | symbols[k:k + len(grams)]
    starts = np.cumsum([0] + [len(t) + len(gap) for t in texts[:-1]])
    return grams, (grams & (SYMBOLS * SYMBOLS - 1)) != 0, starts


@dataclass
class LanguageModels:
    """Log-probabilities of all languages, in sorted arrays of the runs seen.

    ``seen[n]`` holds the sorted runs of n symbols and their log-probabilities,
    one column a language; ``backoff[n]`` the sorted contexts of n - 1 symbols
    and the log-weight that each leaves to shorter runs. ``limit`` is the
    cross-entropy beyond which a text is rejected.
    """

    names: list[str]
    seen: dict[int, tuple[np.ndarray, np.ndarray]]
    backoff: dict[int, tuple[np.ndarray, np.ndarray]]
    single: np.ndarray
    limit: np.ndarray

    def log_probs(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        if order == 1:
            return self.single[grams]
        keys, table = self.seen[order]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = table[at]
        new = np.flatnonzero(keys[at] != grams)
        if len(new):
            keys, table = self.backoff[order]
            context = grams[new] >> BITS
            at = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
            left = np.where((keys[at] == context)[:, None], table[at], np.float32(0))
            out[new] = left + self.log_probs(grams[new] & (SYMBOLS ** (order - 1) - 1), order - 1)
        return out

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Language, score and whether the text is accepted, for each text."""
        grams, counted, starts = _grams(texts)
        nats = -np.add.reduceat(self.log_probs(grams) * counted[:, None], starts, dtype=np.float64)
        letters = np.add.reduceat((grams & (SYMBOLS - 1)) != 0, starts, dtype=np.int64)
        entropy = nats / np.maximum(np.add.reduceat(counted, starts, dtype=np.int64), 1)[:, None]
        best = entropy.argmin(1)
        least = entropy.min(1)
        score = 1 / np.exp(10 * (least[:, None] - entropy)).sum(1)
        blank = letters == 0
        return pd.DataFrame({
            "lang_pred": np.where(blank, UNKNOWN, np.array(self.names, object)[best]),
            "score": np.where(blank, 0.0, score),
            "accepted": ~blank & (least <= self.limit[best]),
        })


def gram_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """How often each run of four symbols occurs in each language: (lang, gram, n)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = held.setdefault(lang, np.zeros(SYMBOLS ** ORDER, np.int64))
                for texts in slices(rows["text"], 1_000_000):
                    grams, counted, _ = _grams(texts)
                    total += np.bincount(grams[counted], minlength=len(total))
        for lang, total in held.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": found, "n": total[found]})

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    return rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_models(counts: DataFrame) -> LanguageModels | None:
    """Models of all languages in ``counts``; None if there are none.

    A language has at most 32**4 runs, so what comes to the driver is bounded
    by the number of languages, whatever the size of the corpus.
    """
    table = counts.toPandas()
    names = sorted(table["lang"].unique())
    if not names:
        return None
    probs: dict[int, list] = {n: [] for n in range(1, ORDER + 1)}
    lefts: dict[int, list] = {n: [] for n in range(2, ORDER + 1)}
    types: dict[int, np.ndarray] = {n: np.zeros(SYMBOLS ** n, bool) for n in range(1, ORDER + 1)}
    limit = []
    for name in names:
        own = table[table["lang"] == name]
        count = {ORDER: np.zeros(SYMBOLS ** ORDER)}
        count[ORDER][own["gram"]] = own["n"]
        for n in range(ORDER, 1, -1):  # a shorter run counts once for each symbol seen before it
            count[n - 1] = (count[n] > 0).reshape(SYMBOLS, -1).sum(0).astype(float)
        prob = np.full(1, 1 / SYMBOLS)
        for n in range(1, ORDER + 1):
            by_context = count[n].reshape(-1, SYMBOLS)
            total = by_context.sum(1, keepdims=True)
            left = np.where(total > 0, DISCOUNT * (by_context > 0).sum(1, keepdims=True) / np.maximum(total, 1), 1.0)
            shorter = np.tile(prob, SYMBOLS) if n > 1 else np.full(SYMBOLS, prob[0])
            prob = (np.maximum(by_context - DISCOUNT, 0) / np.maximum(total, 1) + left * shorter.reshape(-1, SYMBOLS)).ravel()
            probs[n].append(np.log(prob).astype(np.float32))
            types[n] |= count[n] > 0
            if n > 1:
                lefts[n].append(np.log(left.ravel()).astype(np.float32))
        nats = -probs[ORDER][-1]
        usual = (nats * count[ORDER]).sum() / count[ORDER].sum()
        limit.append(usual + REJECT_AT * (nats.mean() - usual))
    seen, backoff = {}, {}
    for n in range(2, ORDER + 1):
        keys = np.flatnonzero(types[n])
        seen[n] = keys.astype(np.uint32), np.stack([p[keys] for p in probs[n]], 1)
        keys = np.unique(keys >> BITS)
        backoff[n] = keys.astype(np.uint32), np.stack([p[keys] for p in lefts[n]], 1)
    return LanguageModels(names, seen, backoff, np.stack(probs[1], 1), np.array(limit))


def identify_language(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> Column:
    """Column struct(lang_pred, score, accepted) for each text of ``docs``.

    ``und``, 0 and false where the text is null or has no letter, or if no
    language was learned. ``accepted`` is false for text that is closer to
    random letters than to its best language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        if known is None or texts.empty:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        size = max(50_000, 500_000 // len(known.names))
        return pd.concat([known.predict(run) for run in slices(texts, size)], ignore_index=True)

    return predict(F.col(text_col))
