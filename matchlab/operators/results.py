"""Results in context: the venue, the quality of the shots and the state of the game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import neutral_by_suffix, result_label


def home_advantage(compiled: DataFrame, neutral: Column | None = None) -> DataFrame:
    """Results of home sides per competition, on their own and on neutral ground.

    ``compiled`` is the flat match table. ``neutral`` is a condition over its ``match_id``
    and ``competition_name``, the same that the model tables take for their ``home`` flag;
    by default, World Cups are neutral. Where it is null, the ground is not neutral.
    """
    played = (compiled.where("manager_row = 0 and home_score is not null and away_score is not null")
              .withColumnRenamed("competition_competition_name", "competition_name"))
    gap = F.col("home_score") - F.col("away_score")
    rule = neutral_by_suffix("competition_name") if neutral is None else neutral
    return (played.select("competition_name", F.coalesce(rule, F.lit(False)).alias("neutral"), gap.alias("gap"))
            .groupBy("competition_name", "neutral").agg(
                F.count("*").alias("matches"), F.count_if(F.col("gap") > 0).alias("home_wins"),
                F.count_if(F.col("gap") == 0).alias("draws"), F.count_if(F.col("gap") < 0).alias("away_wins"),
                F.avg("gap").alias("mean_goal_difference")))


def deserved_results(events: DataFrame, latest: DataFrame) -> DataFrame:
    """Chances of a home win, a draw and an away win, given the shots of both sides.

    Each shot scores with its expected goals as probability, independently of the others.
    Shots without a probability in [0, 1] are left out, and so are those of other teams.
    Every listed match with events has a row; without shots, a draw is certain.

    The distribution is exact. A home goal and an away miss both raise the home side's
    lead over the worst case by one, so one fold over all shots gives the chance of each lead.
    """
    chance = F.col("shot.expected_goals")
    shot = F.when((F.col("type.name") == "Shot") & chance.between(0, 1),
                  F.struct("id", F.col("team.id").alias("team"), chance.alias("chance")))
    shots = events.groupBy("match_id").agg(F.collect_set(shot).alias("shots"))
    listed = latest.select("match_id", F.col("home_team.home_team_id").alias("home"), F.col("away_team.away_team_id").alias("away"),
                           result_label("home_score", "away_score", ("home", "away", "draw")).alias("result"))

    def of(side: str) -> Column:
        return F.array_sort(F.transform(F.filter("shots", lambda s: s["team"] == F.col(side)), lambda s: s["chance"]))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    sides = listed.join(shots, "match_id").select("match_id", "result", of("home").alias("home"), of("away").alias("away"))
    ups = F.concat("home", F.transform("away", lambda p: 1 - p))
    none = F.array(F.lit(0.0))
    leads = F.aggregate(ups, F.array(F.lit(1.0)), lambda held, p: F.zip_with(
        F.concat(held, none), F.concat(none, held), lambda stay, up: stay * (1 - p) + up * p))
    level = F.size("away") + 1
    chances = sides.withColumn("leads", leads).select(
        "match_id", total(F.col("home")).alias("expected_home"), total(F.col("away")).alias("expected_away"),
        total(F.slice("leads", level + 1, F.size("home"))).alias("p_home"), F.element_at("leads", level).alias("p_draw"),
        total(F.slice("leads", F.lit(1), F.size("away"))).alias("p_away"), "result")
    return chances.withColumn("p_result", F.when(F.col("result") == "home", F.col("p_home"))
                              .when(F.col("result") == "draw", F.col("p_draw")).when(F.col("result") == "away", F.col("p_away")))


def game_state_metrics(flat: DataFrame, phases: DataFrame) -> DataFrame:
    """How each side plays while it leads, is level or trails.

    A state holds from the event after a goal, so a goal is still a shot of the state before
    it. A phase belongs to the state of its first event. A state has a row for a team if any
    event of the match falls into it; ``own_time`` and ``other_time`` are the summed lengths
    of the team's phases and of all others.

    A match's few goals and teams are gathered in one row, which every event and phase of
    the match then reads, so no event is ordered or sent again for each team.
    """
    goal = (F.col("type_name") == "Shot") & (F.col("shot_outcome_name") == "Goal")
    matches = flat.groupBy("match_id").agg(
        F.array_union(F.collect_set("team_id"), F.collect_set("possession_team_id")).alias("teams"),
        F.collect_list(F.when(goal, F.struct("event_index", F.coalesce("team_id", F.lit(-1)).alias("team")))).alias("goals"))

    def by_team(rows: DataFrame, at: str) -> DataFrame:
        before = F.filter("goals", lambda g: g["event_index"] < F.col(at))
        own = F.size(F.filter("before", lambda g: g["team"] == F.col("side")))
        lead = 2 * own - F.size("before")
        return (rows.join(matches, "match_id").withColumn("before", before).withColumn("side", F.explode("teams"))
                .withColumn("state", F.when(lead > 0, "leading").when(lead < 0, "trailing").otherwise("level")))

    key = ["match_id", "side", "state"]
    acted = by_team(flat.select("match_id", "event_index", "team_id", "type_name"), "event_index")
    own = F.col("team_id") == F.col("side")
    counts = acted.groupBy(*key).agg(*[F.count_if(own & (F.col("type_name") == name)).alias(c) for c, name in
                                       (("shots", "Shot"), ("passes", "Pass"), ("fouls", "Foul Committed"))])
    held = by_team(phases.select("match_id", "first_index", "possession_team_id", "length", "recovery_time"), "first_index")
    mine = F.coalesce(F.col("possession_team_id") == F.col("side"), F.lit(False))
    times = held.groupBy(*key).agg(F.sum(F.when(mine, F.col("length"))).alias("own_time"), F.sum(F.when(~mine, F.col("length"))).alias("other_time"),
                                   F.avg(F.when(mine, F.col("recovery_time"))).alias("avg_recovery_time"))
    zero = F.lit(0.0)
    return counts.join(times, key, "left").select(
        "match_id", F.col("side").alias("team_id"), "state", "shots", "passes", "fouls", F.coalesce("own_time", zero).alias("own_time"),
        F.coalesce("other_time", zero).alias("other_time"), "avg_recovery_time")
