"""Per-match, per-team performance metrics.

Counts (shots, passes, fouls, corners, expulsions, receipts) and the mean
possession share belong to the *acting* team of each event; the mean spell
length and the mean recovery time belong to the team *in possession*.
Instead of three aggregates merged by full outer joins, every event is
expanded into its two roles (acting team, team in possession) and a single
``groupBy(match_id, team_name)`` computes all metrics. Grouping keys start
with ``match_id``, so on featured events (already partitioned by
``match_id``) the aggregate needs no further shuffle, and the map-side
partial aggregate bounds what a frequent team contributes per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import EXPULSION_CARDS, to_ms
from .cleaning import EVENT_ORDER

METRIC_COLUMNS = [
    "avg_recovery_time", "avg_player_possession", "shots", "expulsions", "passes",
    "passes_success_rate", "corners", "fouls", "avg_team_possession",
]

# The per-team variant of the model tables counts receipts in place of the rate.
RECEIPT_METRIC_COLUMNS = [
    "avg_recovery_time", "avg_player_possession", "shots", "expulsions", "passes",
    "successful_passes", "corners", "fouls", "avg_team_possession",
]


def _flags(featured: DataFrame) -> DataFrame:
    """Add phase- and spell-start flags if the featured table lacks them."""
    if "phase_start" in featured.columns and "spell_start" in featured.columns:
        return featured
    w_phase = Window.partitionBy("match_id", "offensive_phase").orderBy(*EVENT_ORDER)
    w_spell = Window.partitionBy("match_id", "player_possession").orderBy(*EVENT_ORDER)
    return (featured
            .withColumn("phase_start", F.row_number().over(w_phase) == 1)
            .withColumn("spell_start", F.col("player_possession").isNotNull()
                        & (F.row_number().over(w_spell) == 1)))


# Possession rates are added up in whole units of this share, so that the mean doesn't
# depend on the order in which Spark reads the events.
RATE_UNIT = 2.0 ** -44


def _n(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def team_metric_table(featured: DataFrame) -> DataFrame:
    """All metrics per (match_id, team_name), receipts included."""
    ev = _flags(featured)
    acting = F.struct(
        F.col("team_name").alias("team"),
        F.lit(True).alias("acting"),
        F.col("type_name").alias("type_name"),
        F.col("pass_type_name").alias("pass_type_name"),
        ((F.coalesce(F.col("foul_committed_card_name").isin(*EXPULSION_CARDS), F.lit(False))).cast("int")
         + (F.coalesce(F.col("bad_behaviour_card_name").isin(*EXPULSION_CARDS), F.lit(False))).cast("int")
         ).alias("sent_off"),
        F.col("possession_rate").alias("rate"),
        F.lit(None).cast("bigint").alias("recovery_ms"),
        F.lit(None).cast("bigint").alias("spell_ms"),
    )
    possessing = F.struct(
        F.col("possession_team_name").alias("team"),
        F.lit(False).alias("acting"),
        F.lit(None).cast("string").alias("type_name"),
        F.lit(None).cast("string").alias("pass_type_name"),
        F.lit(0).alias("sent_off"),
        F.lit(None).cast("double").alias("rate"),
        F.when(F.col("phase_start"), to_ms("time_in_last_defensive_phase")).alias("recovery_ms"),
        F.when(F.col("spell_start"), to_ms("player_possession_time")).alias("spell_ms"),
    )
    roles = (ev.select("match_id", F.inline(F.array(acting, possessing)))
             .where(F.col("team").isNotNull()))
    acts = F.col("acting")
    agg = roles.groupBy("match_id", F.col("team").alias("team_name")).agg(
        _n(acts).alias("_acts"),
        _n(acts & (F.col("type_name") == "Shot")).alias("shots"),
        F.sum(F.when(acts, F.col("sent_off")).otherwise(0)).alias("expulsions"),
        _n(acts & (F.col("type_name") == "Pass")).alias("passes"),
        _n(acts & (F.col("type_name") == "Ball Receipt*")).alias("successful_passes"),
        _n(acts & (F.col("pass_type_name") == "Corner")).alias("corners"),
        _n(acts & (F.col("type_name") == "Foul Committed")).alias("fouls"),
        F.sum(F.round(F.col("rate") / RATE_UNIT).cast("bigint")).alias("_rate_sum"), F.count("rate").alias("_rate_n"),
        F.sum("recovery_ms").alias("_rec_sum"), F.count("recovery_ms").alias("_rec_n"),
        F.sum("spell_ms").alias("_spell_sum"), F.count("spell_ms").alias("_spell_n"),
    )

    def when_acts(c: str) -> Column:
        return F.when(F.col("_acts") > 0, F.col(c).cast("bigint"))

    def mean_ms(total: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(total).cast("double") / (F.col(n) * F.lit(1000.0)))

    return agg.select(
        "match_id", "team_name",
        mean_ms("_rec_sum", "_rec_n").alias("avg_recovery_time"),
        mean_ms("_spell_sum", "_spell_n").alias("avg_player_possession"),
        when_acts("shots").alias("shots"),
        when_acts("expulsions").alias("expulsions"),
        when_acts("passes").alias("passes"),
        when_acts("successful_passes").alias("successful_passes"),
        F.when(F.col("passes") > 0, F.col("successful_passes") / F.col("passes")).alias("passes_success_rate"),
        when_acts("corners").alias("corners"),
        when_acts("fouls").alias("fouls"),
        F.when(F.col("_rate_n") > 0, F.col("_rate_sum") * RATE_UNIT / F.col("_rate_n")).alias("avg_team_possession"),
    )


def team_metrics(featured: DataFrame) -> DataFrame:
    """Nine metrics per match and team."""
    return team_metric_table(featured).select("match_id", "team_name", *METRIC_COLUMNS)


def successful_passes(flat: DataFrame) -> DataFrame:
    """Ball receipts (the ``*`` is literal) and passes per match and acting team."""
    return (flat
            .where(F.col("team_name").isNotNull())
            .groupBy("match_id", "team_name")
            .agg(_n(F.col("type_name") == "Ball Receipt*").cast("bigint").alias("successful_passes"),
                 _n(F.col("type_name") == "Pass").cast("bigint").alias("passes")))


def match_goals_check(latest: DataFrame, flat: DataFrame) -> DataFrame:
    """Compare listed scores with goals in the event log, per match.

    ``latest`` is the newest listing version per match (nested). Goals per
    match and team are aggregated first, then joined to the listing once.
    """
    goal = (F.col("type_name") == "Shot") & (F.col("shot_outcome_name") == "Goal")
    per_match = (flat.groupBy("match_id", "team_id")
                 .agg(F.count(F.lit(1)).alias("events"), _n(goal).alias("goals"))
                 .groupBy("match_id")
                 .agg(F.sum("events").alias("_events"),
                      F.map_from_entries(F.collect_list(F.when(
                          F.col("team_id").isNotNull(), F.struct("team_id", "goals")))).alias("_goals")))
    listing = latest.select(
        "match_id", "home_score", "away_score",
        F.col("home_team.home_team_id").alias("_home_id"),
        F.col("away_team.away_team_id").alias("_away_id"),
        F.lit(True).alias("_listed"))
    j = listing.join(per_match, "match_id", "full")

    def side_goals(team: str) -> Column:
        return F.when(F.col("_events").isNotNull(),
                      F.coalesce(F.try_element_at(F.col("_goals"), F.col(team)), F.lit(0)).cast("bigint"))

    eh, ea = side_goals("_home_id"), side_goals("_away_id")
    status = (F.when(F.col("_events").isNull(), F.lit("missing_events"))
              .when(F.col("_listed").isNull(), F.lit("unlisted"))
              .when(F.col("home_score").isNull() | F.col("away_score").isNull()
                    | (F.col("home_score") != eh) | (F.col("away_score") != ea), F.lit("mismatch"))
              .otherwise(F.lit("ok")))
    return j.select("match_id", "home_score", "away_score",
                    eh.alias("event_home_goals"), ea.alias("event_away_goals"),
                    status.alias("status"))


def without_mismatches(model_table: DataFrame, check: DataFrame) -> DataFrame:
    """Keep only model-table rows of matches whose listed score agrees with the log."""
    ok = check.where(F.col("status") == "ok").select("match_id")
    return model_table.join(ok, "match_id", "left_semi")
