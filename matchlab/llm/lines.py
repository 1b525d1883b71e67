"""Removes lines that many documents share.

Distinct line keys are counted once. Those that repeat go into a sharded index:
a minimal perfect hash gives each key its slot in compact arrays of
fingerprints, counts and keepers. Documents probe these arrays where they lie,
so neither lines nor texts are joined.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from matchlab.llm.common import saved
from matchlab.session import shared_dir

BLANKS = " \t\n\r\x0b\x0c"
SHARD_KEYS = 200_000
# Shards that one worker holds at a time, of about 5 MB each.
HELD_SHARDS = 32
NO_ID = -(2 ** 63)


def line_keys(text: str | None, min_chars: int) -> tuple[list[str], list[int], np.ndarray]:
    """Lines of a text, which of them are long enough to count, and the two
    halves of the 128-bit hash of each of those: stripped and A-Z lower-cased."""
    lines = (text or "").split("\n")
    at, digests = [], []
    for k, line in enumerate(lines):
        if len(line) >= min_chars and len(key := line.strip(BLANKS)) >= min_chars:
            at.append(k)
            digests.append(xxh3_128_digest(key.encode("utf-8", "replace").lower()))
    return lines, at, np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _spread(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each 128-bit key among ``size`` at a level of the hash."""
    high, low = keys[:, 0].view(np.uint64), keys[:, 1].view(np.uint64)
    x = (low ^ (high >> np.uint64(7))) + high * np.uint64(2 * level + 1) + np.uint64(level * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash of distinct 128-bit keys.

    At each level a key takes its place if no other key wants it; the rest go on
    to the next level. A key's slot is the number of places taken before its own.
    """

    def __init__(self, keys: np.ndarray | None = None, levels: list | None = None):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = levels or []
        before = 0
        while keys is not None and len(keys):
            size = 64 * (len(keys) // 32 + 1)
            place = _spread(keys, len(self.levels), size)
            wanted = np.bincount(place, minlength=size)
            taken = np.packbits(wanted == 1, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(taken).astype(np.int64)
            self.levels.append((size, taken, before + np.cumsum(counts) - counts))
            before += int(counts.sum())
            keys = keys[wanted[place] > 1]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for some of the keys that are not in the hash."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, taken, before) in enumerate(self.levels):
            place = _spread(keys[left], level, size)
            word, bit = taken[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            rank = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[here]] = (before[place >> 6] + rank)[here]
            left = left[~here]
        return out


class LineShard:
    """Fingerprints, document counts and keepers of one shard's lines, by slot."""

    def __init__(self, hashed: PerfectHash, fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.hashed, self.fingerprints, self.counts, self.keepers = hashed, fingerprints, counts, keepers

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineShard:
        hashed = PerfectHash(keys)
        order = np.argsort(hashed.slots(keys))
        return cls(hashed, keys[order, 0], counts[order], keepers[order])

    def keeper(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is in the shard, and the document that keeps its line."""
        slots = self.hashed.slots(keys)
        found = (slots >= 0) & (self.fingerprints[slots] == keys[:, 0])
        return found, self.keepers[slots]

    def dump(self) -> bytes:
        out = io.BytesIO()
        levels = {f"{name}{k}": part for k, level in enumerate(self.hashed.levels) for name, part in zip(("size", "taken", "before"), level)}
        np.savez(out, fingerprints=self.fingerprints, counts=self.counts, keepers=self.keepers, **levels)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> LineShard:
        parts = np.load(io.BytesIO(data))
        levels = [(int(parts[f"size{k}"]), parts[f"taken{k}"], parts[f"before{k}"]) for k in range((len(parts.files) - 3) // 3)]
        return cls(PerfectHash(levels=levels), parts["fingerprints"], parts["counts"], parts["keepers"])


@lru_cache(maxsize=HELD_SHARDS)
def _shard(index: str, number: int) -> LineShard | None:
    """A shard from the index folder, through the file system its address names."""
    import pyarrow.parquet as pq

    store, path = fs.FileSystem.from_uri(index) if "://" in index or index.startswith("file:") else (fs.LocalFileSystem(), index)
    for file in store.get_file_info(fs.FileSelector(f"{path}/shard={number}", allow_not_found=True)):
        if file.base_name.endswith(".parquet"):
            return LineShard.load(pq.read_table(store.open_input_file(file.path), columns=["arrays"])["arrays"][0].as_py())
    return None


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """Keys of lines in at least ``min_docs`` rows: (high, low, n_docs, keeper)."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(line_keys(text, min_chars)[2], axis=0) for text in batch["text"]]
            every = np.concatenate([np.zeros((0, 2), np.int64), *found])
            yield pd.DataFrame({"high": every[:, 0], "low": every[:, 1], "doc": np.repeat(batch["doc"].to_numpy(), [len(f) for f in found])})

    rows = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).alias("doc"), F.col(text_col).alias("text"))
    return (rows.mapInPandas(keys, "high long, low long, doc long").groupBy("high", "low")
            .agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper")).where(F.col("n_docs") >= min_docs))


def build_index(lines: DataFrame) -> tuple[str, int]:
    """Writes the sharded index of ``repeated_lines`` to the shared folder; its path and number of shards."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        shard = LineShard.build(rows[["high", "low"]].to_numpy(), rows["n_docs"].to_numpy(), rows["keeper"].to_numpy())
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "arrays": [shard.dump()]})

    lines = saved(lines)
    shards = lines.count() // SHARD_KEYS + 1
    path = shared_dir(lines.sparkSession, f"line-index-{uuid.uuid4().hex}")
    (lines.withColumn("shard", F.pmod("low", F.lit(shards))).groupBy("shard")
     .applyInPandas(build, "shard long, arrays binary").write.partitionBy("shard").parquet(path))
    return path, shards


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> Column:
    r"""Column struct(n_lines, n_dropped, text) for each document.

    Texts are split at \n. A line's key is the line without blanks at both ends
    and with A-Z lower-cased. Keys of at least ``min_chars`` characters that
    ``min_docs`` rows hold lose all their lines, except in the row with the
    largest id that has them. The other lines stay as they are, in order. A null
    or empty text is one empty line. Rows without an id count but keep no shared
    line; rows that repeat an id count each.
    """
    path, shards = build_index(repeated_lines(docs, id_col, text_col, min_chars, min_docs))

    @F.pandas_udf("n_lines long, n_dropped long, text string")
    def drop(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        split = [line_keys(text, min_chars) for text in texts]
        keys = np.concatenate([np.zeros((0, 2), np.int64), *[s[2] for s in split]])
        owner = np.repeat(ids.to_numpy(), [len(s[1]) for s in split])
        gone = np.zeros(len(keys), bool)
        number = keys[:, 1] % shards
        for k in np.unique(number):
            if (shard := _shard(path, int(k))) is not None:
                at = np.flatnonzero(number == k)
                found, keeper = shard.keeper(keys[at])
                gone[at] = found & (keeper != owner[at])
        rows, start = [], 0
        for lines, at, _ in split:
            out = {k for k, x in zip(at, gone[start:start + len(at)]) if x}
            start += len(at)
            rows.append((len(lines), len(out), "\n".join(x for k, x in enumerate(lines) if k not in out) if out else "\n".join(lines)))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])

    return drop(F.coalesce(F.col(id_col), F.lit(NO_ID)), F.col(text_col))
