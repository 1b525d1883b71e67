"""Passing networks: through which players a side's passing runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import null_sentinel
from .cleaning import listed_match_ids

# Share of a player's weight that follows the passes; the rest is spread evenly.
FOLLOWED = 0.85


def _solve(networks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passes and centrality of every player of each network in the batch."""
    for batch in networks:
        parts = []
        for match, team, passes in zip(batch["match_id"], batch["team_id"], batch["passes"]):
            pairs = np.array([(p["player"], p["recipient"], p["passes"]) for p in passes], dtype=np.int64)
            players, place = np.unique(pairs[:, :2], return_inverse=True)
            place, n = place.reshape(-1, 2), len(players)
            sent = np.zeros((n, n))
            sent[place[:, 0], place[:, 1]] = pairs[:, 2]
            made = sent.sum(axis=1)
            share = np.where(made[:, None] > 0, sent / np.maximum(made, 1)[:, None], 1 / n)
            weight = np.linalg.solve(np.eye(n) - FOLLOWED * share.T, np.full(n, (1 - FOLLOWED) / n))
            parts.append(pd.DataFrame({"match_id": match, "team_id": team, "player_id": players, "made": made.astype(np.int64),
                                       "received": sent.sum(axis=0).astype(np.int64), "centrality": weight}))
        if parts:
            yield pd.concat(parts)


def passing_network(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Complete passes made and received by each player, and the player's centrality.

    ``centrality`` is the share of time the ball spends with a player if it follows the
    passes at random and, now and then, starts anew with anyone (PageRank). It
    sums to 1 over each match and team. Passes to oneself or without a known recipient don't count.

    Passes are shuffled once, by match, and counted by pair of players. What is solved in
    one piece is one side of one match, which a squad bounds.
    """
    passes = events.where((F.col("type.name") == "Pass") & null_sentinel("pass.outcome.name").isNull()).select(
        "id", "match_id", F.col("team.id").alias("team_id"), F.col("player.id").alias("player"), F.col("pass.recipient.id").alias("recipient"))
    counted = (passes.where("team_id is not null and player != recipient").join(listed_match_ids(matches), "match_id", "left_semi")
               .repartition("match_id").distinct()
               .groupBy("match_id", "team_id", "player", "recipient").agg(F.count("*").alias("passes")))
    networks = counted.groupBy("match_id", "team_id").agg(F.collect_list(F.struct("player", "recipient", "passes")).alias("passes"))
    return networks.mapInPandas(_solve, "match_id long, team_id long, player_id long, made long, received long, centrality double")
