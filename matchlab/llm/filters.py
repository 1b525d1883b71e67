"""How five document filters act together, in every order in which they can run.

Each document is tested once and keeps the set of filters it fails. Counts of these
sets are then enough to work out every order of the filters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab.llm.common import Scratch

# A: short. B: repeats its words. C: many capitals. D: holds symbols of markup or
# tables. E: copy of a text with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COPY = 1 << FILTERS.index("E")

# Characters of text that a task holds in one trie before it passes on what it found.
TRIE_CHARS = 32_000_000
# Characters by which texts are dealt to tasks, at first. Four times as many follow
# wherever different texts that begin alike are more than a share of a task's text.
PREFIX = 16
SHARE = 0.1


class TextTrie:
    """Compressed trie of whole texts; each end of a text holds the smallest id inserted there.

    A node is a list: the characters that lead to it, its children by first character,
    and that id, or None where no text ends.
    """

    def __init__(self):
        self.top = ["", {}, None]

    def insert(self, text: str, id_: int) -> list:
        """The node at which the text ends."""
        node, at = self.top, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
            elif not text.startswith(child[0], at):
                shared = _shared_length(child[0], text, at)
                fork = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                node[1][text[at]] = child = fork
            node, at = child, at + len(child[0])
        node[2] = id_ if node[2] is None else min(node[2], id_)
        return node


def _shared_length(label: str, text: str, at: int) -> int:
    """Number of characters that ``label`` and the text from ``at`` on have in common."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def failed_alone(text: str) -> int:
    """Filters A to D that a text fails, as bits in the order of ``FILTERS``."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * len(text)) << 2
            | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)


TESTED = "id long, part string, failed int, copies long, text string"


def _without_copies(rows: list[tuple]) -> pd.DataFrame:
    """Rows (id, part, failed, copies, text, node) once their trie is complete.

    A row with a larger id than its text's smallest one is a copy and needs its text
    no more. Rows that repeat id and part become one.
    """
    first, out = {}, []
    for id_, part, failed, copies, text, node in rows:
        if node is None or id_ > node[2]:
            out.append((id_, part, failed | (COPY if node else 0), copies, None))
            continue
        key = (id(node), part)
        known = first.get(key)
        first[key] = (id_, part, failed, copies + (known[3] if known else 0), text)
    return pd.DataFrame([*out, *first.values()], columns=["id", "part", "failed", "copies", "text"]).astype({"id": "Int64"})


def _test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trie, rows, held = TextTrie(), [], 0
    for batch in batches:
        for id_, part, text in zip(batch["id"].tolist(), batch["part"], batch["text"]):
            known = not pd.isna(id_)
            rows.append((int(id_) if known else None, part, failed_alone(text), 1, text, trie.insert(text, int(id_)) if known else None))
            held += len(text)
            if held >= TRIE_CHARS:
                yield _without_copies(rows)
                trie, rows, held = TextTrie(), [], 0
    yield _without_copies(rows)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Flag copies among rows sorted by prefix; texts with different prefixes differ."""
    trie, rows, last = TextTrie(), [], None
    for batch in batches:
        for prefix, id_, part, failed, copies, text in zip(*(batch[c].tolist() for c in ("prefix", "id", "part", "failed", "copies", "text"))):
            if prefix != last:
                if len(rows) >= 10_000:
                    yield _without_copies(rows)
                    rows = []
                trie, last = TextTrie(), prefix
            rows.append((id_, part, failed, copies, None, trie.insert(text, id_)))
    yield _without_copies(rows)


def _prefix(texts: DataFrame) -> Column:
    """The beginning of each text, long enough that few different texts share it."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = min(TRIE_CHARS, SHARE * (texts.agg(F.sum(F.length("text"))).first()[0] or 0) / parts)
    length = PREFIX
    prefix = F.substring("text", 1, length)
    crowded = texts.select("text", prefix.alias("prefix"))
    while True:
        size = F.sum(F.length("text"))
        found = crowded.groupBy("prefix").agg(size.alias("size"), F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
        names = [row["prefix"] for row in found.where(f"size > {limit} and a != b").select("prefix").collect()]
        if not names:
            return prefix
        length *= 4
        prefix = F.when(prefix.isin(names), F.substring("text", 1, length)).otherwise(prefix)
        crowded = crowded.where(F.col("prefix").isin(names)).select("text", F.substring("text", 1, length).alias("prefix"))


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """The filters that each document fails: id column, ``part``, ``failed``, ``copies``.

    ``failed`` has a bit for each of ``FILTERS``. ``part`` is the value of
    ``part_col``. Null texts count as empty, null parts as an empty name. Rows that
    repeat an id, text and part may come back as one, with their number in ``copies``.
    A document without an id is a copy of nothing, and nothing is a copy of it.

    Every task first inserts its own texts into a trie, so only one row of each text
    leaves it, however many copies there are. Ranges of prefixes then bring equal
    texts together, and a trie for each prefix finds the smallest id of each text.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tested = scratch.store(texts.mapInPandas(_test, TESTED))
    left = tested.where("text is not null")
    dealt = left.withColumn("prefix", _prefix(left)).repartitionByRange("prefix").sortWithinPartitions("prefix")
    compared = scratch.store(dealt.mapInPandas(_compare, TESTED).drop("text"))
    done = scratch.store(tested.where("text is null").drop("text"))
    scratch.drop(tested)
    return done.union(compared).withColumnRenamed("id", id_col)


def _steps() -> Column:
    """Every step of every order: its filter's bit and the bits of the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")


def filter_interactions(failures: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What each filter removes at each step of each order, per part.

    ``failures`` comes from ``failed_filters``; ``labels`` has ``quality`` and ``toxic``
    for some ids. A row per part, ``filter_order`` and ``step`` counts documents: ``kept``
    after the step; ``removed`` by it; ``redundant``, which fail its filter but were gone;
    ``unique_fails``, which fail no other filter; ``good_lost`` and ``toxic_lost`` among
    the removed; and ``shapley``, what the filter removes in all orders together. An
    id with several labels counts as good or toxic if one of them says so. No documents give no rows.
    """
    marks = labels.groupBy(F.col(id_col)).agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                              F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    lost = failures.join(marks, id_col, "left")
    sets = lost.groupBy("part", "failed").agg(F.sum("copies").alias("n"),
                                              F.sum(F.col("copies") * F.coalesce("good", F.lit(0))).alias("good"),
                                              F.sum(F.col("copies") * F.coalesce("toxic", F.lit(0))).alias("toxic"))
    each = sets.select("*", F.inline(_steps()))
    fails, gone = F.expr("failed & bit != 0"), F.expr("failed & before != 0")

    def count(rows: Column, what: str | Column = "n") -> Column:
        value = F.col(what) if isinstance(what, str) else what
        return F.sum(F.when(rows, value).otherwise(0)).cast("long")

    orders = len(list(permutations(FILTERS)))
    return each.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("failed") == F.col("bit")).alias("unique_fails"),
        count(fails & ~gone, "good").alias("good_lost"),
        count(fails & ~gone, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in as many orders.
        count(fails, F.expr(f"n * ({orders} div greatest(bit_count(failed), 1))")).alias("shapley"),
    )


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), tested AS (
  SELECT t.doc_id, part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         [len(words) < 200,
          100 * len(list_distinct(words)) < 50 * len(words),
          100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
          regexp_matches(text, '[#$%&*|]'),
          t.doc_id > min(t.doc_id) OVER (PARTITION BY text)] AS fails
  FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name
), orders AS (
  SELECT a.name || b.name || c.name || d.name || e.name AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.name, b.name, c.name, d.name, e.name])) = 5
), steps AS (
  SELECT filter_order, step,
         list_transform(string_split(filter_order, ''), lambda x: ascii(x) - 64) AS filters
  FROM orders, (SELECT unnest(range(1, 6))::INT AS step)
), sets AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM tested GROUP BY ALL
), judged AS (
  SELECT part, filter_order, step, filters[step] AS filter, n, good, toxic, fails[filters[step]] AS fail,
         len(list_filter(filters[1:step - 1], lambda x: fails[x])) > 0 AS gone, len(list_filter(fails, lambda x: x)) AS failed
  FROM sets, steps
), counted AS (
  SELECT part, filter_order, step, filter,
         coalesce(sum(n) FILTER (NOT fail AND NOT gone), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (fail AND NOT gone), 0)::BIGINT AS removed,
         coalesce(sum(n) FILTER (fail AND gone), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (fail AND failed = 1), 0)::BIGINT AS unique_fails,
         coalesce(sum(good) FILTER (fail AND NOT gone), 0)::BIGINT AS good_lost,
         coalesce(sum(toxic) FILTER (fail AND NOT gone), 0)::BIGINT AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM counted
"""
