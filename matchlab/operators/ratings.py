"""Team ratings from goal differences, adjusted for opponents and venue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import neutral_by_suffix
from ..session import ensure_checkpoint_dir

# Ratings are off by no more than the length of the remaining error, as no
# direction of the system shrinks it.
TOLERANCE = 1e-10
PARTS = ("margin", "venue")


def _solve(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """``margin`` and ``venue`` of each team, divided by the matrix of the pairings.

    The matrix holds a team's matches plus 1 on its diagonal and minus the matches of two
    teams elsewhere. Conjugate gradients solve for both columns at once: each
    turn joins the directions to the pairings, and only sums come back.
    """
    state = teams.select("team_id", "matches", *[c for x in PARTS for c in (
        F.lit(0.0).alias(f"{x}_solved"), F.col(x).cast("double").alias(f"{x}_left"), F.col(x).cast("double").alias(f"{x}_way"))])
    while True:
        met = (pairs.join(state.select(F.col("team_id").alias("other_id"), *[f"{x}_way" for x in PARTS]), "other_id")
               .groupBy("team_id").agg(*[F.sum(F.col("matches") * F.col(f"{x}_way")).alias(f"{x}_met") for x in PARTS]))
        state = state.join(met, "team_id").select("*", *[
            ((F.col("matches") + 1) * F.col(f"{x}_way") - F.col(f"{x}_met")).alias(f"{x}_image") for x in PARTS]).checkpoint()
        sums = state.agg(*[F.sum(F.col(f"{x}_{a}") * F.col(f"{x}_{b}")).alias(f"{x}_{a}_{b}") for x in PARTS
                           for a, b in (("left", "left"), ("way", "image"), ("left", "image"), ("image", "image"))]).first()
        if all((sums[f"{x}_left_left"] or 0.0) <= TOLERANCE ** 2 for x in PARTS):
            return state.select("team_id", *[F.col(f"{x}_solved").alias(x) for x in PARTS])
        columns = []
        for x in PARTS:
            left, along = sums[f"{x}_left_left"], sums[f"{x}_way_image"]
            step = left / along if along else 0.0
            after = max(left - 2 * step * sums[f"{x}_left_image"] + step ** 2 * sums[f"{x}_image_image"], 0.0)
            rest = F.col(f"{x}_left") - step * F.col(f"{x}_image")
            columns += [(F.col(f"{x}_solved") + step * F.col(f"{x}_way")).alias(f"{x}_solved"), rest.alias(f"{x}_left"),
                        (rest + (after / left if left else 0.0) * F.col(f"{x}_way")).alias(f"{x}_way")]
        state = state.select("team_id", "matches", *columns)


def team_ratings(latest: DataFrame) -> DataFrame:
    """Rating of every team in goals against an average team on neutral ground.

    Ratings and one common home advantage are the least-squares fit to all goal differences,
    with the squared ratings added so that teams with few matches stay near 0.
    World Cups are neutral. Matches need both scores and two different teams.
    ``opposition`` is the mean rating of the opponents met.
    """
    ensure_checkpoint_dir(latest.sparkSession)
    home = (~neutral_by_suffix("competition.competition_name")).cast("long")
    gap = F.col("home_score") - F.col("away_score")
    sides = latest.where(gap.isNotNull()).select(F.inline(F.array(*[F.struct(
        F.col(f"{own}_team.{own}_team_id").alias("team_id"), F.col(f"{other}_team.{other}_team_id").alias("other_id"),
        (sign * gap).alias("margin"), (sign * home).alias("venue")) for own, other, sign in (("home", "away", 1), ("away", "home", -1))])))
    pairs = (sides.where("team_id != other_id").groupBy("team_id", "other_id").agg(
        F.count("*").alias("matches"), F.sum("margin").alias("margin"), F.sum("venue").alias("venue"),
        F.sum(F.col("margin") * F.col("venue")).alias("home_margin"), F.sum(F.abs("venue")).alias("at_home")).checkpoint())
    teams = pairs.groupBy("team_id").agg(*[F.sum(c).alias(c) for c in ("matches", "margin", "venue", "home_margin", "at_home")])
    solved = _solve(pairs, teams)

    # With the ratings written as margin - g * venue, one equation is left for g.
    explained = teams.select("team_id", F.col("venue").alias("side"), "home_margin", "at_home").join(solved, "team_id").agg(
        (F.sum("home_margin") / 2 - F.sum(F.col("side") * F.col("margin"))).alias("top"),
        (F.sum("at_home") / 2 - F.sum(F.col("side") * F.col("venue"))).alias("bottom"), F.sum("at_home").alias("at_home")).first()
    g = explained["top"] / explained["bottom"] if explained["at_home"] else 0.0
    rated = solved.select("team_id", (F.col("margin") - g * F.col("venue")).alias("rating"))
    opposition = (pairs.join(rated.withColumnsRenamed({"team_id": "other_id", "rating": "met"}), "other_id")
                  .groupBy("team_id").agg((F.sum(F.col("met") * F.col("matches")) / F.sum("matches")).alias("opposition")))
    return teams.join(rated, "team_id").join(opposition, "team_id").select(
        "team_id", "matches", (F.col("margin") / F.col("matches")).alias("mean_goal_difference"), "rating", "opposition",
        F.lit(g).cast("double").alias("home_advantage"))
