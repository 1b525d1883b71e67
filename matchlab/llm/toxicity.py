"""Toxicity by a weighted lexicon.

The lexicon is learned from labelled documents: word beginnings that are far more
frequent in toxic ones. An Aho-Corasick automaton finds them in text folded so
that look-alike letters and digits do not hide a word. Longer phrases that hold a
term but mark no toxicity are exceptions: they match first and weigh nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab.llm.common import saved

# Labelled documents that the lexicon is learned from at most, by hash of the id.
TRAIN_ROWS = 20_000
TERMS = 400
# Word beginnings of these lengths are tried as terms.
SHORTEST, LONGEST = 3, 10
# Terms that one task counts before it passes them on.
HELD_TERMS = 500_000
# A term is so many times as frequent in toxic documents, in so many of them, and
# raises the log-likelihood of the labels by so much.
LIFT, SUPPORT, TOLD = 3.0, 5, 15.0

# Letters of other scripts, and digits, that stand in for Latin letters.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝαοενικρτυ@0134578", "aeopcyxijshdqwaoevikptuaoieastb"))


class _Folding(dict):
    """Translation of characters: letters in lower case and by look, all else to a blank."""

    def __missing__(self, point: int) -> str:
        char = chr(point).lower()
        char = LOOKALIKES.get(char, char)
        self[point] = char if char.isalpha() else " "
        return self[point]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Distinct words of letters, each after a blank; one blank at the end."""
    return f" {' '.join(dict.fromkeys((text or '').translate(_FOLDING).split()))} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of terms, each a blank and a word beginning; exceptions weigh 0.

    ``rate`` is what each word takes away. ``slopes`` and ``base`` turn the two
    measures of ``evidence`` into log-odds.
    """

    weights: dict[str, float]
    rate: float
    slopes: tuple[float, float] = (1.0, 0.0)
    base: float = 0.0

    def matcher(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, weight)
        found.make_automaton()
        return found if self.weights else None


def evidence(text: str | None, lexicon: Lexicon, matcher: ahocorasick.Automaton | None) -> tuple[float, float]:
    """Summed weights of the longest terms among distinct words, once less the usual
    rate for so many words and once in proportion to the root of their number."""
    words = fold(text)
    n = words.count(" ") - 1
    total = sum(weight for _, weight in matcher.iter_long(words)) if matcher else 0.0
    return total - lexicon.rate * n, total / (n + 20) ** 0.5


def term_counts(train: DataFrame) -> DataFrame:
    """How many distinct words begin with a term, summed over toxic and other documents,
    and how many documents of either kind have one; the empty term counts all words."""

    def rows(uses: tuple[Counter, Counter], docs: tuple[Counter, Counter]) -> Iterator[pd.DataFrame]:
        terms = list(docs[0] | docs[1])
        for at in range(0, len(terms), 50_000):
            part = terms[at:at + 50_000]
            yield pd.DataFrame({"term": part, "toxic": [uses[1][t] for t in part], "other": [uses[0][t] for t in part],
                                "toxic_docs": [docs[1][t] for t in part], "other_docs": [docs[0][t] for t in part]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses, docs = (Counter(), Counter()), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = fold(text).split()
                own = Counter(word[:size] for word in words for size in range(SHORTEST, min(len(word), LONGEST) + 1))
                own[""] = len(words)
                uses[label].update(own)
                docs[label].update(own.keys())
                if len(docs[0]) + len(docs[1]) > HELD_TERMS:
                    yield from rows(uses, docs)
                    uses, docs = (Counter(), Counter()), (Counter(), Counter())
        yield from rows(uses, docs)

    parts = train.mapInPandas(count, "term string, toxic long, other long, toxic_docs long, other_docs long")
    return parts.groupBy("term").agg(*[F.sum(c).alias(c) for c in parts.columns[1:]])


def learn_terms(counts: DataFrame) -> Lexicon:
    """Picks the terms that tell most, and exceptions among their longer forms."""
    whole = counts.where("term = ''").first()
    if not whole or not whole["toxic"] or not whole["other"]:
        return Lexicon({}, 0.0)
    rate1 = (F.col("toxic") + 0.5) / whole["toxic"]
    rate0 = (F.col("other") + 0.5) / whole["other"]
    lift = rate1 / rate0
    told = F.col("toxic") * F.log(lift) - whole["toxic"] * (rate1 - rate0)
    strong = counts.where(f"toxic_docs >= {SUPPORT} and term != ''").where((lift >= LIFT) & (told >= TOLD))
    strong = strong.select("term", "toxic", "other").orderBy(told.desc(), F.length("term").desc(), "term").limit(10 * TERMS).collect()
    weights: dict[str, float] = {}
    rate = 0.0
    for row in strong:
        term = row["term"]
        if len(weights) < TERMS and not any(term.startswith(t) or t.startswith(term) for t in weights):
            high, low = (row["toxic"] + 0.5) / whole["toxic"], (row["other"] + 0.5) / whole["other"]
            weights[term] = math.log(high / low)
            rate += high - low
    begins = F.lit(False)
    for size in {len(t) for t in weights}:
        begins |= (F.length("term") > size) & F.substring("term", 1, size).isin([t for t in weights if len(t) == size])
    # Longer forms that are common, yet no more so in toxic documents.
    harmless = counts.where(begins).where((F.col("other_docs") >= 4 * SUPPORT) & (lift <= 1)).orderBy(F.desc("other"), "term").limit(TERMS)
    exceptions = {row["term"]: 0.0 for row in harmless.collect()}
    return Lexicon({f" {t}": w for t, w in (weights | exceptions).items()}, rate)


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Lexicon from the documents that ``labels`` (id and 0/1 label) mark.

    At most ``TRAIN_ROWS`` labelled rows are used; null labels and ids are left out.
    """
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("id")).limit(TRAIN_ROWS))
    train = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marked), "id").select("text", "label"))
    lexicon = learn_terms(saved(term_counts(train)))
    if not lexicon.weights:
        share = train.agg(F.avg("label")).first()[0] or 0.0
        return Lexicon({}, 0.0, base=math.log((share + 0.01) / (1.01 - share)))
    found = saved(train.select(F.col("label").cast("double"), array_to_vector(_evidence_column(train, lexicon)).alias("features")))
    fit = LogisticRegression(maxIter=50, regParam=0.001).fit(found)
    return Lexicon(lexicon.weights, lexicon.rate, tuple(fit.coefficients.toArray().tolist()), float(fit.intercept))


def _evidence_column(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    held: list = []

    @F.pandas_udf("array<double>")
    def weigh(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(shared.value.matcher())
        return pd.Series([evidence(text, shared.value, held[0]) for text in texts], dtype=object)

    return weigh(F.col(text_col))


def toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> Column:
    """Probability that each text is toxic.

    Null and empty texts have no evidence and get the base rate that the lexicon
    implies; so does every text if the lexicon has no terms.
    """
    found = _evidence_column(docs, lexicon, text_col)
    return 1 / (1 + F.exp(-(found[0] * lexicon.slopes[0] + found[1] * lexicon.slopes[1] + lexicon.base)))
