"""Filters in every order, against SQL and hand-made texts. All texts are made up for the tests."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from matchlab.llm import filters
from matchlab.llm.filters import COPY, FILTER_INTERACTIONS_SQL, TextTrie, failed_filters, filter_interactions
from matchlab.llm.queries import filter_order_effects


def with_sql(documents, labels):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("labels", labels)
    return sorted(con.execute(FILTER_INTERACTIONS_SQL).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_order_matches_sql(spark, small_dir, odd_dir, folder):
    path = odd_dir if folder == "odd" else small_dir
    tables = [spark.read.parquet(f"{path}/{name}.parquet").toPandas() for name in ("documents", "labels")]
    found = filter_order_effects(spark, path)
    assert found.columns[:4] == ["part", "filter_order", "step", "kept"]
    assert sorted(map(tuple, found.collect())) == with_sql(*tables)


def test_trie_keeps_the_smallest_id_where_a_text_ends():
    trie = TextTrie()
    texts = ["abcd", "ab", "", "abce", "abcd", "b", "abcdefgh", "ab", "é漢", "é"]
    ends = [trie.insert(text, 100 - k) for k, text in enumerate(texts)]
    assert [end[2] for end in ends] == [96, 93, 98, 97, 96, 95, 94, 93, 92, 91]


def test_copies_are_found_behind_long_equal_beginnings(spark, monkeypatch):
    """Texts that differ only after 200 characters, one text many times, and odd rows."""
    monkeypatch.setattr(filters, "TRIE_CHARS", 1000)
    head = "the same beginning of every text " * 7
    texts = [(k, head + str(k % 40)) for k in range(200)] + [(1000 + k, head) for k in range(300)]
    texts += [(2000, None), (2001, ""), (None, head), (None, None), (3000, "x" * 3_000_000), (3001, "x" * 3_000_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    docs = docs.withColumn("failed", F.lit("clash")).withColumn("part", F.lit("clash")).repartition(5)
    found = failed_filters(docs).collect()
    assert sum(r["copies"] for r in found) == len(texts)
    copies = {r["doc_id"] for r in found if r["failed"] & COPY}
    assert copies == {*range(40, 200), *range(1001, 1300), 2001, 3001}


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (1, "a b", "t"), (2, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    steps = {(r["part"], r["filter_order"], r["step"]): r for r in filter_interactions(failed_filters(docs), labels).collect()}
    assert len(steps) == 3 * 120 * 5
    first = steps["s", "ABCDE", 1]
    assert (first["removed"], first["good_lost"], first["toxic_lost"], first["shapley"]) == (2, 2, 2, 240)
    copy = steps["", "ECDAB", 1]
    assert (copy["removed"], copy["unique_fails"], copy["shapley"]) == (1, 0, 60)
    assert filter_interactions(failed_filters(docs.limit(0)), labels.limit(0)).count() == 0
