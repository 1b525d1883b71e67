"""Connected components of a link table, for any number of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab.llm.common import stored


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one batch of links: each node with the smallest node it reaches there."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent.setdefault(up, up)
                x = parent[x]
            return x

        for a, b in zip(batch["node"].tolist(), batch["root"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        found = [(x, root(x)) for x in parent]
        yield pd.DataFrame([p for p in found if p[0] != p[1]], columns=["node", "root"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has two long columns; direction, repeats and self-links do not
    matter, rows with a null are ignored. Returns (node, root) for every node
    that is not itself the smallest of its component.

    Batches of links are first reduced by union-find. Then every node hands its
    neighbours to its smallest neighbour, alternately upwards and downwards,
    until all components are stars; the number of rounds grows with the
    logarithm of the component size.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .mapInPandas(_forest, "node long, root long")
    )
    mark = None
    while True:
        seen = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if seen == mark or seen[0] == 0:
            return stars
        mark = seen
        both = stars.union(stars.select("root", "node")).toDF("node", "near")
        # Stored apart from the links, so that Spark can split the links of a hub among tasks.
        low = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("low")))
        up = both.join(low, "node").where("near > node").select(F.col("near").alias("node"), F.col("low").alias("root"))
        low = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(low, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("low").alias("root"),
        ).union(low)
        stars = stored(down.distinct())
