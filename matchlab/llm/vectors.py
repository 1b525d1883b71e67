"""Groups embeddings that are nearly equal.

Vectors of one label are dealt to shards of bounded size, and every two shards of
a label are compared in full, in blocks. So every link is found, however the
vectors lie: small groups beside a very large one too.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab.llm.common import saved
from matchlab.llm.components import components

COSINE = 0.93
SHARD_ROWS = 4096
# Vectors compared with a whole shard at once.
BLOCK = 512


def _pack(**parts: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **parts)
    return out.getvalue()


def _build(rows: pd.DataFrame) -> dict:
    """Ids and unit vectors of one shard, as one record."""
    rows = rows.sort_values("id")
    unit = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return {"label": rows["label"].iloc[0], "shard": rows["shard"].iloc[0], "record": _pack(ids=rows["id"].to_numpy(), unit=unit)}


def _compare(shard: bytes, queries: bytes, same: bool, least: float) -> pd.DataFrame:
    """Links of each query vector into one shard: how many, and one link to each
    group of the shard's vectors that are linked among themselves through it."""
    known, asked = np.load(io.BytesIO(shard)), np.load(io.BytesIO(queries))
    ids, unit, queried, vectors = known["ids"], known["unit"], asked["ids"], asked["unit"]
    # The first vector of each one's group.
    group = np.arange(len(ids))
    rows = []
    for start in range(0, len(vectors), BLOCK):
        linked = vectors[start:start + BLOCK] @ unit.T >= least
        if same:
            at = np.arange(len(linked))
            linked[at, start + at] = False
        for at in np.flatnonzero(linked.any(1)):
            # All vectors found are joined through the query.
            roots = group[linked[at]]
            low = roots.min()
            if (roots != low).any():
                joined = np.zeros(len(ids), bool)
                joined[roots] = True
                group[joined[group]] = low
            rows.append((queried[start + at], len(roots), ids[low]))
    # A merge within the shard is also reported, as a link without a count.
    rows += [(ids[x], 0, ids[group[x]]) for x in np.flatnonzero(group != np.arange(len(ids)))]
    return pd.DataFrame(rows, columns=["id", "n", "other"]).astype("int64")


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label", least: float = COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Group of every vector: id column, ``n_links``, ``component_id``, ``kept``.

    Vectors with equal labels are linked if their cosine is ``least`` or more.
    ``component_id`` is the smallest id reachable by links, ``kept`` marks that
    vector. Vectors that are null, zero or hold null or non-finite values, and rows
    without a label or id, are linked with nothing; rows without an id are kept.
    Vectors of other lengths than most of their shard are compared among their own
    length. Other columns are left out.
    """
    clean = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), clean.alias("vector"))
    usable = (F.col("vector").isNotNull() & F.col("label").isNotNull() & F.col("id").isNotNull()
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    good = rows.where(usable).withColumn("label", F.concat_ws("|", F.size("vector"), "label"))
    sizes = good.groupBy("label").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = good.join(sizes, "label").withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([_build(part)])

    shards = saved(dealt.groupBy("label", "shard").applyInPandas(build, "label string, shard long, record binary").join(sizes, "label"))
    # One row for each two shards of a label, in both orders.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    known = shards.select("label", F.col("shard").alias("into"), other.alias("asked"), F.col("record").alias("known"))
    asked = shards.select("label", F.col("shard").alias("asked"), other.alias("into"), F.col("record").alias("queries"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for into, block, a, b in zip(batch["into"], batch["asked"], batch["known"], batch["queries"]):
                yield _compare(a, b, into == block, least)

    pairs = known.join(asked, ["label", "into", "asked"]).select("into", "asked", "known", "queries")
    found = saved(pairs.mapInPandas(compare, "id long, n long, other long"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    roots = components(found.select("id", "other")).withColumnRenamed("node", "id")
    out = rows.select("id").join(counts, "id", "left").join(roots, "id", "left")
    out = out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
