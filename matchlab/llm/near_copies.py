"""Groups documents that are near copies of one another.

Each document's word shingles get a SuperMinHash signature. Documents that agree
in a band of it are candidates; links are confirmed on the full shingle sets,
and linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from matchlab.llm.common import stored
from matchlab.llm.components import components

# Words in a shingle, unless the caller asks for another width.
WORDS = 5
PERCENT = 80
# Two sets with similarity 0.8 agree in none of 36 bands of 5 values with a
# probability below one in a million.
BANDS, ROWS = 36, 5
SLOTS = BANDS * ROWS
# Shingles whose signatures are drawn at once.
BATCH_SHINGLES = 100_000
# Times that a document of each bucket is compared with the others before the
# groups that are still apart are compared in blocks.
TURNS = 2
# Documents that one task compares with the same document.
FAN = 500
# Documents and shingles in one block, about, when what is left is compared in full.
BLOCK = 2048
BLOCK_SHINGLES = 250_000
# Shingles that are looked up at once in all documents of a block.
COLUMNS = 4096
# Candidates whose signatures agree in a smaller share are no links: at a
# similarity of 0.8 that has a probability of about one in a million.
LIKELY = 0.65


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words.

    A-Z is lower-cased and ASCII blanks separate words. A shorter text that has
    words is one shingle; null and blank texts have none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + len(out)])
    return np.unique(out)


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each non-empty set, one row each.

    An element hits the slots in the order of its own random permutation, at step j
    with a value from j to j + 1. Once all slots of a set hold values below j, no
    later step can lower them and the set is done.
    """
    out = np.full(len(sets) * slots, np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets)
    order = None
    for step in range(slots):
        drawn = _mix(items + np.uint64((step + 1) * 0xD1342543DE82EF95 % 2 ** 64))
        value = step + (drawn >> np.uint64(11)).astype(np.float64) / 2.0 ** 53
        pick = step + (_mix(drawn) % np.uint64(slots - step)).astype(np.int64)
        slot = pick if order is None else order[np.arange(len(items)), pick]
        np.minimum.at(out, owner * slots + slot, value)
        left = (out.reshape(-1, slots).max(1) >= step + 1)[owner]
        if not left.any():
            break
        items, owner, pick = items[left], owner[left], pick[left]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.int16), (len(items), 1))
        else:
            order = order[left]
        order[np.arange(len(items)), pick] = order[:, step]
    return out.reshape(-1, slots)


def _profile(texts: pd.Series, width: int) -> pd.DataFrame:
    """Size, hash, short signature and band keys of each text's shingle set."""
    sets = [shingles(text, width) for text in texts]
    full = [k for k, s in enumerate(sets) if len(s)]
    drawn = np.zeros((0, SLOTS))
    start, held = 0, 0
    for end, k in enumerate(full, 1):
        held += len(sets[k])
        if held >= BATCH_SHINGLES or end == len(full):
            drawn = np.concatenate([drawn, signatures([sets[k] for k in full[start:end]])])
            start, held = end, 0
    bits = _mix(drawn.view(np.uint64))
    bands = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        bands = _mix(bands * np.uint64(0x9E3779B97F4A7C15) + bits[:, row::ROWS])
    out = pd.DataFrame({"n_shingles": [len(s) for s in sets], "content": b"", "sketch": b"", "bands": [[]] * len(sets)})
    for at, k in enumerate(full):
        out.at[k, "content"] = xxh3_128_digest(sets[k].tobytes())
        out.at[k, "sketch"] = bits[at].astype(np.uint8).tobytes()
        out.at[k, "bands"] = bands[at].view(np.int64)
    return out


PROFILE = "n_shingles long, content binary, sketch binary, bands array<long>"


def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of slots in which two short signatures agree."""
    left, right = (np.frombuffer(b"".join(map(bytes, s)), np.uint8).reshape(-1, SLOTS) for s in (a, b))
    return pd.Series((left == right).mean(1))


def likely(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (a, b) whose set sizes and short signatures allow a link."""
    a, b = (known.select(F.col("id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"s_{s}")) for s in "ab")
    both = pairs.join(a, "a").join(b, "b").where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
    return both.where(F.pandas_udf(_agreement, "double")("s_a", "s_b") >= LIKELY).select("a", "b")


def confirm(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough.

    The texts of all b stream past their a, at most about ``FAN`` in one group, so a
    document with very many candidates is spread over tasks and none is held but a.
    """
    fans = pairs.groupBy("a").agg(F.ceil(F.count("*") / FAN).alias("parts"))
    heads = fans.select(F.col("a").alias("id"), "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(0).alias("side"))
    others = pairs.join(fans, "a").select(F.col("b").alias("id"), "a", F.pmod(F.xxhash64("b"), "parts").alias("part"), F.lit(1).alias("side"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, side, text in zip(batch["a"].tolist(), batch["id"].tolist(), batch["side"].tolist(), batch["text"]):
                if not side:
                    own = shingles(text, width)
                    continue
                other = shingles(text, width)
                both = len(np.intersect1d(own, other, assume_unique=True))
                if 100 * both >= PERCENT * (len(own) + len(other) - both):
                    found.append((a, b))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    rows = texts.join(heads.union(others), "id").select("a", "part", "side", "id", "text")
    return rows.repartition("a", "part").sortWithinPartitions("a", "part", "side").mapInPandas(compare, "a long, b long")


def apart(buckets: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The buckets, with the root of each document, that are not all in one group yet."""
    if roots is None:
        return buckets.withColumn("root", F.col("id"))
    grouped = buckets.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    return grouped.join(grouped.groupBy("band").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r != s").select("band"), "band")


def _sides(rows: pd.DataFrame) -> list[pd.DataFrame]:
    """Both sides of a task; one side alone is compared with itself."""
    sides = [rows[rows["side"] == k].reset_index(drop=True) for k in (0, 1)]
    return sides if len(sides[1]) else [sides[0], sides[0]]


def _with_partner(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of one task that have a likely link to another group there."""
    first, second = _sides(rows)
    short = [np.frombuffer(b"".join(map(bytes, side["sketch"])), np.uint8).reshape(-1, SLOTS) for side in (first, second)]
    own, other = first["root"].to_numpy(), second["root"].to_numpy()
    near = np.zeros(len(first), bool), np.zeros(len(second), bool)
    for at, sketch in enumerate(short[0]):
        alike = ((short[1] == sketch).mean(1) >= LIKELY) & (other != own[at])
        near[0][at] = alike.any()
        near[1][alike] = True
    kept = first[near[0]] if first is second else pd.concat([first[near[0]], second[near[1]]])
    return kept[["task", "side", "id", "root"]]


def shared_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    flat = [np.concatenate([np.zeros(0, np.uint64), *sets]) for sets in (left, right)]
    common = np.intersect1d(*flat)
    hits = []
    for sets, items in zip((left, right), flat):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(common, items).clip(max=max(len(common) - 1, 0))
        held = common[at] == items if len(common) else np.zeros(len(items), bool)
        order = np.argsort(at[held], kind="stable")
        hits.append((at[held][order], owner[held][order]))
    sizes = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), COLUMNS):
        tables = []
        for sets, (at, owner) in zip((left, right), hits):
            low, high = np.searchsorted(at, (start, start + COLUMNS))
            table = np.zeros((len(sets), min(COLUMNS, len(common) - start)), np.float32)
            table[owner[low:high], at[low:high] - start] = 1
            tables.append(table)
        sizes += tables[0] @ tables[1].T
    return sizes.astype(np.int64)


def _links(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """Links of each document in one task, one to each other group that it is similar enough to."""
    first, second = _sides(rows)
    left = [shingles(text, width) for text in first["text"]]
    right = left if first is second else [shingles(text, width) for text in second["text"]]
    both = shared_sizes(left, right)
    total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - both
    other = second["root"].to_numpy()
    linked = (100 * both >= PERCENT * total) & (first["root"].to_numpy()[:, None] != other)
    found = []
    for at in np.flatnonzero(linked.any(1)):
        partners = np.flatnonzero(linked[at])
        one = partners[np.unique(other[partners], return_index=True)[1]]
        found += [(first["id"].iat[at], b) for b in second["id"].to_numpy()[one]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def compare_blocks(rows: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Links (a, b) between documents of one family and different roots.

    Documents are dealt to blocks of similar set sizes. Every task looks at the short
    signatures of two blocks whose sizes allow a link. Only documents with a likely
    partner there then follow with their texts. So a task holds a bounded number of
    documents and passes on links only, whatever the size of a family.
    """
    rows = rows.withColumn("size", F.floor(F.log("n_shingles") / F.log(F.lit(100 / PERCENT))))
    full = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    parts = rows.groupBy("family", "size").agg(F.ceil(full).alias("parts"))
    blocks = stored(parts.select("family", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("block")))
    other = blocks.toDF("family", "size_b", "block_b")
    tasks = blocks.join(other, "family").where("size_b = size + 1 or size_b = size and block_b >= block")
    tasks = tasks.withColumn("task", F.xxhash64("family", "size", "block", "size_b", "block_b"))
    sent = tasks.select("family", "size", "block", "task", F.lit(0).alias("side")).union(
        tasks.where("size != size_b or block != block_b").select("family", "size_b", "block_b", "task", F.lit(1)))
    dealt = rows.join(parts, ["family", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), "parts"))
    near = stored(dealt.join(sent, ["family", "size", "block"]).select("task", "side", "id", "root", "sketch")
                  .groupBy("task").applyInPandas(_with_partner, "task long, side int, id long, root long"))
    return near.join(texts, "id").groupBy("task").applyInPandas(lambda task: _links(task, width), "a long, b long")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WORDS) -> DataFrame:
    """Group of every document: id column, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if their sets of shingles, runs of ``width`` words, have a
    similarity of 0.8 or more. ``component_id`` is the smallest id reachable by links, ``kept`` marks that
    document. Texts without words are linked with nothing. Rows without an id are
    kept, with a null component; rows that repeat an id count as one document in
    the links. Other columns are left out.

    Equal sets are folded to their smallest id first. In each bucket of a band all
    documents are compared with one of them, and a few times more with another one
    as long as there are several groups. So a bucket of many near copies costs a few
    comparisons a member. Buckets that then still hold several groups are compared
    in full, in blocks, and no pair that shares a bucket is left open.
    """

    @F.pandas_udf(PROFILE)
    def profile(part: pd.Series) -> pd.DataFrame:
        return _profile(part, width)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = stored(texts.select("id", profile("text").alias("p")).select("id", "p.*"))
    sets = known.where("n_shingles > 0 and id is not null").groupBy("content").agg(F.min("id").alias("first"))
    single = stored(known.join(sets.select(F.col("first").alias("id"), F.col("content").alias("own")), "id").where("content = own")
                   .select("id", "n_shingles", "sketch", "bands"))
    buckets = single.select("id", F.explode("bands").alias("band"))
    buckets = stored(buckets.join(buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"))
    # What other documents were copied from meets more of them than any copy does.
    met = buckets.groupBy("id").agg(F.sum("size").alias("met"))
    buckets = stored(buckets.join(met, "id").select("band", "id", "met"))
    suspects = stored(texts.join(buckets.select("id").distinct(), "id"))
    roots = links = None
    for turn in range(TURNS):
        mixed = apart(buckets, roots)
        head = mixed.groupBy("band").agg(F.max(F.struct(F.xxhash64("id", F.lit(turn)) if turn else F.col("met"), "id", "root")).alias("head"))
        pairs = mixed.join(head, "band").where("root != head.root").select(F.col("head.id").alias("a"), F.col("id").alias("b"))
        found = stored(confirm(stored(likely(pairs.distinct(), single)), suspects, width))
        links = found if links is None else links.union(found)
        roots = components(links)

    # Groups that share buckets are families; within one, whole blocks are compared.
    mixed = stored(apart(buckets, roots))
    family = components(mixed.join(mixed.groupBy("band").agg(F.min("id").alias("low")), "band").select("id", "low")).toDF("id", "family")
    rest = single.drop("bands").join(mixed.select("id", "root").distinct(), "id").join(family, "id", "left").withColumn("family", F.coalesce("family", "id"))
    found = stored(compare_blocks(rest, suspects, width))
    copies = known.where("n_shingles > 0 and id is not null").join(sets, "content").where("id != first").select("id", "first")
    roots = components(roots.union(found).union(copies))

    out = known.select("id", "n_shingles").join(roots.withColumnRenamed("node", "id"), "id", "left")
    out = out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
