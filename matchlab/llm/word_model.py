"""How likely a text is under a model of words that the corpus itself teaches.

A log-bilinear model predicts each word from the two before it, among about a thousand
units: the most frequent words, and the rest by their endings. Counts of all words then share a unit's
probability among its words. The model is trained by telling real words from drawn ones
(noise-contrastive estimation): every task trains on its own text, and after each
round the parameters of all tasks are averaged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from matchlab.llm.common import Scratch

# The end of a text counts as a word; no other word can hold a line break.
END = b"\n"
# Words with a unit of their own, and units that the others share by their last three bytes.
OWN_UNITS, ENDINGS = 768, 256
UNITS = OWN_UNITS + ENDINGS
START = UNITS
WIDTH = 16
# Words that a task holds at once, together with their counts.
BLOCK_WORDS = 8_000_000
# A block's number and a word's number in it make one key.
NUMBER_BITS = 31

# Each round trains on another part of the texts, so that each text is used once.
ROUNDS = 2
BATCH, NOISE, RATE, CAUTION = 1024, 64, 0.1, 1e-6
# Words of one text that are scored at once.
SLICE = 1_000_000

CODED = "block long, doc long, learn boolean, codes binary, key long, word long, ending int, n long"
COUNTED = "doc long, learn boolean, n_tokens long, n_known long, base_score double, inside double, units binary"


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every text as word numbers of its block, and each block's words with their counts."""
    block = TaskContext.get().partitionId() << 12

    def counted() -> pd.DataFrame:
        used = [run for run, learn in zip(runs, learns) if learn]
        n = np.bincount(np.concatenate(used) if used else [], minlength=len(book))
        texts = pd.DataFrame({"doc": pd.array(docs, "Int64"), "learn": learns, "codes": [run.tobytes() for run in runs]})
        words = pd.DataFrame({"key": (block << NUMBER_BITS) + np.arange(len(book)), "n": n,
                              "word": np.fromiter(map(xxh3_64_intdigest, book), np.uint64, len(book)).view(np.int64),
                              "ending": [xxh3_64_intdigest(word[-3:]) % ENDINGS for word in book]})
        out = pd.concat([texts, words]).assign(block=block)[["block", "doc", "learn", "codes", "key", "word", "ending", "n"]]
        return out.astype({c: "Int64" for c in ("doc", "key", "word", "ending", "n")} | {"learn": "boolean"})

    docs, learns, runs, held = [], [], [], 0
    for batch in batches:
        for doc, learn, text in zip(batch["doc"].tolist(), batch["learn"].tolist(), batch["text"]):
            if not runs:
                book = defaultdict(count(1).__next__, {END: 0})
            words = text.encode("utf-8", "replace").lower().split()
            runs.append(np.fromiter(map(book.__getitem__, [*words, END]), np.int32, len(words) + 1))
            docs.append(None if pd.isna(doc) else int(doc))
            learns.append(bool(learn))
            held += len(words)
            if held >= BLOCK_WORDS:
                yield counted()
                docs, learns, runs, held, block = [], [], [], 0, block + 1
    if runs:
        yield counted()


@dataclass
class Units:
    """The unit of each word, and how many learned words each unit holds."""
    frequent: np.ndarray   # hashes of the words with a unit of their own, sorted
    n: np.ndarray          # occurrences in each unit
    distinct: np.ndarray   # different words in each unit
    total: int = 0
    words: int = 0

    def of(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return OWN_UNITS + ending
        at = np.searchsorted(self.frequent, word).clip(max=len(self.frequent) - 1)
        return np.where(self.frequent[at] == word, at, OWN_UNITS + ending)


def _count_units(words: DataFrame) -> Units:
    one = words.where("first and n > 0")
    top = one.orderBy(F.desc("n"), "word").limit(OWN_UNITS).select("word").collect()
    units = Units(np.sort(np.array([row["word"] for row in top], np.int64)), np.zeros(UNITS), np.zeros(UNITS))
    own = one.join(F.broadcast(words.sparkSession.createDataFrame(
        [(int(word), k) for k, word in enumerate(units.frequent)], "word long, own int")), "word", "left")
    unit = F.coalesce("own", F.col("ending") + OWN_UNITS)
    for row in own.groupBy(unit.alias("unit")).agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect():
        units.n[row["unit"]], units.distinct[row["unit"]] = row["n"], row["distinct"]
    units.total, units.words = int(units.n.sum()), int(units.distinct.sum())
    return units


def _smooth(n: np.ndarray, total, distinct) -> np.ndarray:
    """log10 of the share of words seen ``n`` times; half a count goes to each word and to the unseen ones."""
    return np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))


def _count_texts(texts: pd.DataFrame, words: pd.DataFrame, units: Units) -> pd.DataFrame:
    """Sums over the words of each text of one block, and the text as units."""
    order = np.argsort(words["key"].to_numpy())
    n, word, ending = (words[c].to_numpy()[order] for c in ("n", "word", "ending"))
    unit = units.of(word, ending)
    tables = {"n_known": n > 0, "base_score": _smooth(n, units.total, units.words), "inside": _smooth(n, units.n[unit], units.distinct[unit])}
    rows = [np.frombuffer(codes, np.int32) for codes in texts["codes"]]
    out = texts[["doc", "learn"]].assign(n_tokens=[len(row) for row in rows])
    for name, table in tables.items():
        out[name] = [table[row].sum() for row in rows]
    small = unit.astype(np.uint16)
    return out.assign(units=[small[row].tobytes() for row in rows])


class WordModel:
    """Parameters as one matrix of ``WIDTH`` columns, so that models can be averaged row by row."""

    def __init__(self, shares: np.ndarray, values: np.ndarray | None = None):
        self.shares = shares  # log of the share of each unit
        self.parts = np.cumsum([UNITS + 1, UNITS, WIDTH, WIDTH])
        if values is None:
            rng = np.random.default_rng(0)
            values = np.zeros((self.parts[-1] + UNITS // WIDTH, WIDTH))
            values[:UNITS + 1] = rng.normal(0, 0.3, (UNITS + 1, WIDTH))
            values[self.parts[1]:self.parts[2]] = values[self.parts[2]:self.parts[3]] = np.eye(WIDTH)
        self.values = values

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Words before, predicted words, one matrix for each of the two places before, and biases."""
        *rest, bias = np.split(values, self.parts)
        return [*rest, bias.reshape(-1)]

    def train(self, units: np.ndarray, before: np.ndarray, earlier: np.ndarray, seed: int) -> None:
        """One pass over all places: ``units`` there, and the units one and two words before."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(units))
        noise = np.searchsorted(np.exp(self.shares).cumsum(), rng.random((len(units) // BATCH + 1, NOISE))).clip(max=UNITS - 1)
        self.values = self.values.astype(np.float32)
        # Slopes of rare units are mostly chance, so first steps are held back.
        steps = np.full_like(self.values, CAUTION)
        columns = np.arange(WIDTH)

        def spread(rows: np.ndarray, change: np.ndarray, size: int) -> np.ndarray:
            at = (rows[:, None] * WIDTH + columns).reshape(-1)
            return np.bincount(at, change.reshape(-1), size * WIDTH).reshape(size, WIDTH).astype(np.float32)

        for start, drawn in zip(range(0, len(order), BATCH), noise):
            at = order[start:start + BATCH]
            real, one, two = units[at].astype(np.int64), before[at].astype(np.int64), earlier[at].astype(np.int64)
            features, targets, near, far, bias = self.split(self.values)
            guess = (features @ near)[one] + (features @ far)[two]
            own, other = targets[real], targets[drawn]
            # The share of a unit is its score without context, so it cancels against the noise.
            up = 1 / (1 + np.exp((guess * own).sum(1) + bias[real]) / NOISE)
            down = 1 / (1 + NOISE * np.exp(-(guess @ other.T + bias[drawn])))
            pull = up[:, None] * own - down @ other
            one_sum, two_sum = spread(one, pull, UNITS + 1), spread(two, pull, UNITS + 1)
            to_bias = np.bincount(real, up, UNITS) - np.bincount(drawn, down.sum(0), UNITS)
            slope = np.concatenate([
                one_sum @ near.T + two_sum @ far.T,
                spread(np.concatenate([real, drawn]), np.concatenate([up[:, None] * guess, -down.T @ guess]), UNITS),
                features.T @ one_sum, features.T @ two_sum, to_bias.reshape(-1, WIDTH).astype(np.float32)]) / len(at)
            steps += slope ** 2
            self.values += RATE * slope / np.sqrt(steps)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each unit after each unit one and two words before, and the log of
        their sum for each two units before: products of whole matrices."""
        features, targets, near, far, bias = self.split(self.values)
        one = features @ near @ targets.T + bias + self.shares
        two = features @ far @ targets.T
        sums = np.log(np.exp(one) @ np.exp(two).T)
        return one.astype(np.float32), two.astype(np.float32), sums.astype(np.float32)


def _context(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The units one and two words before each place of a text."""
    led = np.concatenate([np.full(2, START, np.uint16), units])
    return led[1:-1], led[:-2]


def _train(texts: DataFrame, shares: np.ndarray, rounds: int) -> WordModel:
    """Train in all tasks at once and average their parameters after each round, by number of words."""
    model = WordModel(shares)
    for turn in range(rounds):
        def fit(batches: Iterator[pd.DataFrame], model: WordModel = model, turn: int = turn) -> Iterator[pd.DataFrame]:
            total = 0
            runs, held = [], 0

            def learn() -> None:
                parts = [(units, *_context(units)) for units in runs]
                model.train(*(np.concatenate(part) for part in zip(*parts)), seed=turn)

            for batch in batches:
                for raw in batch["units"]:
                    runs.append(np.frombuffer(raw, np.uint16))
                    held += len(runs[-1])
                    if held >= BLOCK_WORDS:
                        learn()
                        total, runs, held = total + held, [], 0
            if runs:
                learn()
                total += held
            if total:
                yield pd.DataFrame({"row": np.arange(len(model.values)), "n": float(total), "values": list(model.values)})

        part = texts.where(F.pmod(F.xxhash64("doc"), F.lit(rounds)) == turn)
        parts = part.select("units").mapInPandas(fit, "row int, n double, values array<double>")
        means = parts.groupBy("row").agg(*[(F.sum(F.col("values")[k] * F.col("n")) / F.sum("n")).alias(f"v{k}") for k in range(WIDTH)]).collect()
        if means:
            model = WordModel(shares, np.array([row[1:] for row in sorted(means)]))
    return model


def word_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """log10 probability of every text: id column, ``learn``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows for which ``learn`` holds. Blanks separate words, A-Z is lower-cased, and
    the end of a text counts as a word. ``n_known`` counts words that were learned, ``train_tokens`` all
    learned words. ``base_score`` uses the count of each word alone, ``score`` the model. Words are told apart by
    64-bit hashes. Null and empty texts have only their end; repeated rows are learned and returned as often as they occur.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    coded = scratch.store(texts.mapInPandas(_read, CODED))
    same = Window.partitionBy("word")
    words = scratch.store(coded.where("key is not null").select(
        F.shiftright("key", NUMBER_BITS).alias("block"), "key", "word", "ending", F.sum("n").over(same).alias("n"),
        (F.col("key") == F.min("key").over(same)).alias("first")))
    units = _count_units(words)
    blocks = coded.where("codes is not null").select("block", "doc", "learn", "codes")
    counted = scratch.store(blocks.groupBy("block").cogroup(words.drop("first").groupBy("block")).applyInPandas(
        lambda left, right: _count_texts(left, right, units), COUNTED))
    scratch.drop(coded, words)
    shares = np.log((units.n + 1) / (units.n + 1).sum())
    model = _train(counted.where("learn"), shares, rounds)

    @F.pandas_udf("double")
    def likelihood(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one, two, sums = model.tables()
        for part in parts:
            found = []
            for raw in part:
                row = np.frombuffer(raw, np.uint16)
                before, earlier = _context(row)
                total = 0.0
                for at in range(0, len(row), SLICE):
                    a, b, c = (x[at:at + SLICE] for x in (before, earlier, row))
                    total += float((one[a, c] + two[b, c] - sums[a, b]).sum(dtype=np.float64))
                found.append(total / np.log(10))
            yield pd.Series(found, dtype="float64")

    return counted.select(F.col("doc").alias(id_col), "learn", "n_tokens", "n_known", F.lit(units.total).cast("long").alias("train_tokens"),
                          "base_score", (F.col("inside") + likelihood("units")).alias("score"))
