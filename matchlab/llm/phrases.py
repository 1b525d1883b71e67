"""Phrases whose words stand together more often than chance would have it.

Phrases grow by one word at a time. Every task numbers the frequent phrases of its own
text by rank and counts neighbours in tiles of a table of pairs; Spark adds up the
counts of all tasks and tells each which of its pairs are frequent. Two frequent
phrases that overlap in all but one word are the pair that makes the next longer one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlab.llm.common import Scratch

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# Words that a task holds at once, together with their counts.
BLOCK_WORDS = 3_000_000
# Ranks along one side of a tile, and the pairs from which it is counted as a full table.
TILE = 1024
DENSE = TILE * TILE // 16
# A block's number and a phrase's number in it make one key.
NUMBER_BITS = 31

# Sentence marks and line breaks end a piece; A-Z are lower-cased; a tab is a blank.
_MARKS = b".,;:!?\x0a\x0b\x0c\x0d"
_BYTES = bytes(46 if b in _MARKS else b + 32 if 65 <= b <= 90 else 32 if b == 9 else b for b in range(256))

WORDS = "block long, places binary, key long, lang string, word string, n long"
PAIRS = "block long, places binary, key long, left long, right long, n long"


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's text as word numbers, with 0 between pieces, and the count of each word."""
    block = TaskContext.get().partitionId() << 12

    def counted() -> pd.DataFrame:
        places = np.concatenate(runs)
        n = np.bincount(places, minlength=1)
        words = [(number, lang, word) for lang, book in books.items() for word, number in book.items() if number]
        out = pd.DataFrame(words, columns=["key", "lang", "word"])
        out["n"] = n[out["key"].to_numpy(np.int64)]
        out["key"] += block << NUMBER_BITS
        out["word"] = out["word"].str.decode("utf-8")
        return pd.concat([pd.DataFrame({"block": [block], "places": [places.tobytes()]}), out.assign(block=block, places=None)])[
            ["block", "places", "key", "lang", "word", "n"]].astype({"key": "Int64", "n": "Int64"})

    runs, held = [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if not runs:
                numbers = count(1)
                books = defaultdict(lambda: defaultdict(numbers.__next__, {b".": 0}))
            words = text.encode("utf-8", "replace").translate(_BYTES).replace(b".", b" . ").split()
            runs.append(np.fromiter(map(books[lang].__getitem__, [*words, b"."]), np.int32, len(words) + 1))
            held += len(words)
            if held >= BLOCK_WORDS:
                yield counted()
                runs, held, block = [], 0, block + 1
    if runs:
        yield counted()


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct pairs of ranks from 0: the number at each place, and each pair's count.

    Frequent phrases have low ranks, so few tiles hold most places. Those are counted
    in full; the places of all others are sorted.
    """
    across = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * across + right // TILE
    cell = (left % TILE * TILE + right % TILE).astype(np.int32)
    full = np.flatnonzero(np.bincount(tile) >= DENSE)
    numbers, counts, found = np.zeros(len(left), np.int64), [], 0
    for t in full:
        at = np.flatnonzero(tile == t)
        n = np.bincount(cell[at], minlength=TILE * TILE)
        numbers[at] = (np.cumsum(n > 0) - 1 + found)[cell[at]]
        counts.append(n[n > 0])
        found += len(counts[-1])
    at = np.flatnonzero(~np.isin(tile, full))
    _, number, n = np.unique(tile[at].astype(np.int64) * TILE * TILE + cell[at], return_inverse=True, return_counts=True)
    numbers[at] = number + found
    return numbers, np.concatenate([*counts, n])


def _pair(blocks: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Neighbours among the frequent phrases of one block, as phrases that are a word longer."""
    block = int(blocks["block"].iloc[0]) if len(blocks) else 0
    places = np.frombuffer(b"".join(blocks["places"]), np.int32)
    known = known.sort_values(["a", "id"], ascending=[False, True])
    ids = known["id"].to_numpy()
    rank = np.full(int(places.max(initial=0)) + 1, -1, np.int32)
    rank[known["key"].to_numpy() & (1 << NUMBER_BITS) - 1] = np.arange(len(known))
    ranks = rank[places]
    at = np.flatnonzero((ranks[:-1] >= 0) & (ranks[1:] >= 0))
    left, right = ranks[at], ranks[at + 1]
    numbers, n = count_pairs(left, right)
    longer = np.zeros(len(places), np.int32)
    longer[at] = numbers + 1
    # One 0 is enough between runs of phrases.
    longer = longer[(longer > 0) | (np.roll(longer, 1) > 0)]
    one = np.zeros(len(n), np.int64)
    one[numbers] = np.arange(len(at))
    pairs = pd.DataFrame({"block": block, "places": None, "key": (block << NUMBER_BITS) + 1 + np.arange(len(n)),
                          "left": ids[left[one]], "right": ids[right[one]], "n": n})
    text = pd.DataFrame({"block": [block], "places": [longer.tobytes()]})
    return pd.concat([text, pairs])[["block", "places", "key", "left", "right", "n"]].astype({c: "Int64" for c in ("key", "left", "right", "n")})


def _frequent(rows: DataFrame, by: list[str], least: int) -> DataFrame:
    """Rows of phrases found ``least`` times in all blocks together: their count ``a``
    and an ``id``, the smallest of their keys."""
    same = Window.partitionBy(*by)
    counted = rows.where("key is not null").drop("places", "block").select("*", F.sum("n").over(same).alias("a"), F.min("key").over(same).alias("id"))
    return counted.where(F.col("a") >= least)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = MIN_COUNT,
                 longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The best phrases of 2 to ``longest`` words in each language.

    Words are separated by blanks and tabs, with A-Z lower-cased; no phrase goes past a sentence
    mark or line break. A phrase counts if it occurs ``a`` >= ``least`` times. It is cut in
    two where that gives the lowest ``score``: 1000 times the ratio of ``a`` to what ``l`` and ``r``, the
    counts of both parts, lead to expect among ``n`` words, rounded down. A phrase is left out if a longer one
    with the same count holds it. ``rank`` orders by score, count and phrase.

    A null language counts as ``und``; null and empty texts have no words. Repeated rows count as often as they occur.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = scratch.store(texts.mapInPandas(_read, WORDS))
    sizes = scratch.store(rows.where("key is not null").groupBy("lang").agg(F.sum("n").alias("total")))
    known = scratch.store(_frequent(rows, ["lang", "word"], least))
    phrases = known.where("key = id").select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a",
                                             F.array("a").alias("heads"), F.array("a").alias("tails"))
    found = None
    for length in range(2, longest + 1):
        blocks = rows.where("places is not null").select("block", "places")
        marks = known.select(F.shiftright("key", NUMBER_BITS).alias("block"), "key", "id", "a")
        longer = scratch.store(blocks.groupBy("block").cogroup(marks.groupBy("block")).applyInPandas(_pair, PAIRS))
        scratch.drop(rows)
        shorter_known, rows, known = known, longer, scratch.store(_frequent(longer, ["left", "right"], least))
        # Counts of what a phrase begins and ends with come from the two phrases it is made of.
        one = known.where("key = id").select("id", "left", "right", "a")
        first = phrases.select(F.col("id").alias("left"), "lang", "phrase", "heads")
        second = phrases.select(F.col("id").alias("right"), "last", "tails")
        grown = scratch.store(one.join(first, "left").join(second, "right").select(
            "id", "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a",
            F.concat("heads", F.array("a")).alias("heads"), F.concat(F.array("a"), "tails").alias("tails")))
        scratch.drop(shorter_known)
        if length > 2:
            covered = grown.select(F.explode(F.array("left", "right")).alias("id"), "a").distinct()
            shorter = phrases.join(covered, ["id", "a"], "left_anti").select("lang", "phrase", "a", "heads", "tails")
            found = shorter if found is None else found.union(shorter)
        phrases = grown
    last = phrases.select("lang", "phrase", "a", "heads", "tails")
    found = last if found is None else found.union(last)

    exact = "cast({} as decimal(19, 0))"
    score = f"1000BD * {exact.format('a')} * {exact.format('total')} div ({exact.format('heads[k - 1]')} * {exact.format('tails[k]')})"
    cuts = f"array_min(transform(sequence(1, size(heads) - 1), k -> struct({score} as score, k, heads[k - 1] as l, tails[k] as r)))"
    scored = found.join(sizes, "lang").select("lang", "phrase", "a", F.col("total").alias("n"), F.expr(cuts).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
  FROM (SELECT lang, unnest(regexp_split_to_array(
          translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
), starts AS (
  SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM pieces
), counted AS (
  SELECT lang, words[i:i + size - 1] AS phrase, size, count(*) AS f
  FROM starts, (SELECT unnest(range(1, 6)) AS size)
  WHERE i + size - 1 <= len(words)
  GROUP BY ALL HAVING count(*) >= 100
), totals AS (
  SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang
), cuts AS (
  SELECT c.lang, c.phrase, c.size, c.f AS a, l.f AS l, r.f AS r, n, l.size AS k,
         (1000 * c.f::HUGEINT * n::HUGEINT) // (l.f::HUGEINT * r.f::HUGEINT) AS score
  FROM counted c
  JOIN counted l ON l.lang = c.lang AND l.size < c.size AND l.phrase = c.phrase[1:l.size]
  JOIN counted r ON r.lang = c.lang AND r.size = c.size - l.size AND r.phrase = c.phrase[l.size + 1:]
  JOIN totals t ON t.lang = c.lang
), best AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), longer AS (
  SELECT DISTINCT lang, unnest([phrase[1:size - 1], phrase[2:]]) AS phrase, f AS a FROM counted WHERE size > 2
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(phrase, ' ')) AS rank,
       array_to_string(phrase, ' ') AS phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM best ANTI JOIN longer USING (lang, phrase, a)
QUALIFY rank <= 2000
"""
