"""The word model against plain counts and held-out texts. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.llm.queries import document_likelihood
from matchlab.llm.word_model import UNITS, WordModel, word_scores


def words_of(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode().split() + ["end"]


def check_counts(rows, texts, learned):
    counts = Counter(word for k in learned for word in words_of(texts[k]))
    total, distinct = sum(counts.values()), len(counts)
    for k, row in rows.items():
        words = words_of(texts[k])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(base, rel=1e-9, abs=1e-9)
        assert math.isfinite(row["score"])


def test_held_out_documents_are_likelier_than_by_counts_alone(spark, mid_dir):
    rows = {r["doc_id"]: r for r in document_likelihood(spark, mid_dir).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    assert rows.keys() == texts.keys()
    held = [r for r in rows.values() if r["held_out"]]
    assert 0.1 < len(held) / len(rows) < 0.3
    check_counts(rows, texts, [k for k, r in rows.items() if not r["held_out"]])
    assert sum(r["score"] for r in held) > 0.97 * sum(r["base_score"] for r in held)


def test_odd_rows(spark):
    rng = random.Random(1)
    texts = {k: " ".join(rng.choice(["the", "cat", "Sat", "é漢", "x\x1cy"]) for _ in range(30)) for k in range(50)}
    texts |= {100: None, 101: "", 102: " \n ", 103: "never seen before", 104: "long " * 1_200_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("word", F.lit("clash")).withColumn("n", F.lit(0))
    found = {r["doc_id"]: r for r in word_scores(docs.repartition(4), F.col("doc_id") % 2 == 0).collect()}
    check_counts(found, texts, [k for k in texts if k % 2 == 0])
    twice = word_scores(docs.limit(3).union(docs.limit(3)).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))), F.lit(True))
    assert twice.count() == 7
    assert word_scores(docs, F.lit(None).cast("boolean")).where("n_known = 0 and train_tokens = 0").count() == len(texts)
    assert word_scores(docs.limit(0), F.lit(True)).count() == 0


def test_training_finds_what_follows_and_chances_sum_to_one():
    """Unit 2 always follows 1, and 3 follows 2."""
    units = np.tile(np.array([1, 2, 3], np.uint16), 20_000)
    n = np.bincount(units, minlength=UNITS) + 1
    model = WordModel(np.log(n / n.sum()))
    model.train(units, np.roll(units, 1), np.roll(units, 2), seed=0)
    one, two, sums = model.tables()
    chance = np.exp(one[1] + two[3] - sums[1, 3])
    assert chance[2] > 0.9
    assert chance.sum() == pytest.approx(1, abs=1e-4)
