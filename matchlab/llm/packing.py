"""Packs tokenised documents into training sequences of fixed length.

A document's ids are cut into full sequences and a remainder. Remainders are
placed one after another by the sum-of-squares rule: each goes to the fill level that keeps
the squared counts of partly filled sequences smallest.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab.llm.common import saved

SEQUENCE = 2048
END_ID = 1
# Pieces that one task packs; what stays unfilled at its end is small against it.
TASK_PIECES = 100_000

# How the byte-level vocabulary splits text before merging.
SPLIT = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts in which no two blanks stand before a character, without the
# look-ahead that slows the search.
SPLIT_PLAIN = SPLIT.replace(r"|\s+(?!\S)", "")
TWO_BLANKS = re.compile(r"\s\s\S")


# Bytes that a vocabulary file writes as the character of the same number; the others
# follow from number 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in SHOWN} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(SHOWN)))}


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary in the JSON of the tokenizers library.

    Ids of merged tokens rise in the order of the merges. An added token, such as
    the end of a text, is one id wherever its string stands in a text.
    """

    def __init__(self, vocabulary: bytes):
        from tiktoken import Encoding

        parts = json.loads(vocabulary)
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        table = {bytes(BYTES[c] for c in token): k for token, k in parts["model"]["vocab"].items() if token not in self.added}
        self.full = Encoding("full", pat_str=SPLIT, mergeable_ranks=table, special_tokens=self.added)
        self.plain = Encoding("plain", pat_str=SPLIT_PLAIN, mergeable_ranks=table, special_tokens=self.added)

    def ids(self, text: str) -> list[int]:
        encoding = self.full if TWO_BLANKS.search(text) else self.plain
        if any(token in text for token in self.added):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)


def cut_pieces(ids: np.ndarray, sequence: int = SEQUENCE) -> list[tuple[int, int, int, int]]:
    """(start, length, crc32 of the little-endian ids, ids of the document) of each piece."""
    ids = ids.astype("<u4")
    return [(at, len(part := ids[at:at + sequence]), zlib.crc32(part.tobytes()), len(ids)) for at in range(0, len(ids), sequence)]


def sum_of_squares(lengths: list[int], sequence: int = SEQUENCE) -> Iterator[tuple[int, int]]:
    """Sequence number and offset for each length, in the order given.

    ``level[h]`` counts the sequences filled up to h. A piece moves one of them
    from h to h + length; the move with the smallest rise of the sum of squares
    wins, the fullest sequence among equals.
    """
    level = np.zeros(sequence + 1, np.int64)
    held: dict[int, list[int]] = {}
    new = 0
    for length in lengths:
        if length == sequence:
            yield new, 0
            new += 1
            continue
        rise = 2 * (level[length:] - level[:sequence + 1 - length])
        rise[1:][level[1:sequence + 1 - length] == 0] = 4 * len(lengths)
        rise[0] -= 1  # a new sequence leaves no level
        rise[-1] -= 1  # a full sequence reaches none
        at = len(rise) - 1 - int(rise[::-1].argmin())
        if at:
            number = held[at].pop()
            level[at] -= 1
        else:
            number, new = new, new + 1
        yield number, at
        if at + length < sequence:
            level[at + length] += 1
            held.setdefault(at + length, []).append(number)


def pack_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Places every token id of every document in one sequence.

    Returns one row a piece: the id column, ``start`` in the document, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``. A document ends with
    ``end_id``, so a null or empty text is one piece of that id alone. Rows that
    repeat an id are packed each. Other columns are left out.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    held: list[ByteTokenizer] = []

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def pieces(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(ByteTokenizer(vocabulary.value))
        names = "start", "length", "ids_crc32", "doc_tokens"
        return pd.Series([[dict(zip(names, p)) for p in cut_pieces(np.array([*held[0].ids(text or ""), end_id]), sequence)] for text in texts], dtype=object)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        first = TaskContext.get().partitionId() << 40
        placed = np.array(list(sum_of_squares(rows["length"].tolist(), sequence)), np.int64).reshape(-1, 2)
        yield rows.assign(sequence_id=first + placed[:, 0], offset=placed[:, 1])

    cut = saved(docs.select(F.col(id_col).alias("id"), F.explode(pieces(F.col(text_col))).alias("piece")).select("id", "piece.*"))
    tasks = cut.count() // TASK_PIECES + 1
    # Long pieces first, so that short ones fill what they leave. The order is
    # complete, so that a task that runs again packs as before.
    dealt = cut.repartition(tasks, F.xxhash64("id", "start")).sortWithinPartitions(F.desc("length"), "id", "start", "ids_crc32")
    kind = dict(cut.dtypes)["id"]
    out = dealt.mapInPandas(_with_rows(place), f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("id", id_col)


def _with_rows(place):
    """``place`` for partitions that have rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full = [b for b in batches if len(b)]
        if full:
            yield from place(iter(full))

    return run
