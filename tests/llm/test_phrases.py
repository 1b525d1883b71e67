"""Phrases against SQL and brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.llm.phrases import COLLOCATIONS_SQL, TILE, collocations, count_pairs
from matchlab.llm.queries import document_phrases


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_phrases_match_sql(spark, mid_dir, odd_dir, folder):
    path = odd_dir if folder == "odd" else mid_dir
    con = duckdb.connect()
    con.register("documents", spark.read.parquet(f"{path}/documents.parquet").toPandas())
    assert sorted(map(tuple, document_phrases(spark, path).collect())) == sorted(con.execute(COLLOCATIONS_SQL).fetchall())


def brute_force(rows, least, longest):
    """Every rule of ``collocations`` on plain counts of word tuples."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    often = {key: n for key, n in counts.items() if n >= least}
    out = {}
    for (lang, *words), a in often.items():
        held = any(key[0] == lang and n >= a and len(key) > len(words) + 1
                   and any(list(key[i:i + len(words)]) == words for i in range(1, len(key))) for key, n in often.items())
        if len(words) > 1 and not held:
            cuts = [(1000 * a * total[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out[lang, " ".join(words)] = (a, counts[lang, *words[:k]], counts[lang, *words[k:]], total[lang], score)
    return out


def test_small_texts_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", None]), "".join(rng.choice(["a", "B", "é", "a a", "c\x1cd", "漢"]) + rng.choice("  \t,\n") for _ in range(rng.randrange(60))))
            for _ in range(60)] + [("x", None), ("y", ""), (None, " ,, . "), ("x", "a b " * 30_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("word", F.lit(1)).withColumn("n", F.lit(1))
    for least, longest in ((3, 5), (10, 3), (5, 2)):
        found = collocations(docs.repartition(6), least=least, longest=longest).collect()
        assert {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found} == brute_force(rows, least, longest)
    assert collocations(docs.limit(0)).count() == 0


def test_pairs_in_full_and_sparse_tiles_are_counted_alike():
    rng = np.random.default_rng(2)
    left = np.concatenate([rng.integers(0, 50, 200_000), rng.integers(0, 5 * TILE, 5000)])
    right = np.concatenate([rng.integers(0, 50, 200_000), rng.integers(0, 5 * TILE, 5000)])
    numbers, counts = count_pairs(left, right)
    seen = Counter(zip(left.tolist(), right.tolist()))
    assert len(counts) == len(seen) and counts.sum() == len(left)
    places = list(zip(left.tolist(), right.tolist()))
    assert all(seen[pair] == counts[number] for pair, number in zip(places, numbers.tolist()))
    assert len(set(zip(places, numbers.tolist()))) == len(seen)
