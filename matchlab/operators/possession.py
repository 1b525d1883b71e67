"""Possession features of the flat event log.

An *offensive phase* is an unbroken run of events with one match, period and
team in possession; a *player spell* is an unbroken run of one player's
events within a phase of the player's own team (events of the side without
the ball do not break it). From these come the phase length, the length of
the previous phase (the time the team took to win the ball back), running
possession totals and the running possession share.

Every window is partitioned by ``match_id`` (or a finer key starting with
it), so the whole job needs a single exchange on ``match_id`` and no join:
the phase and spell totals that a naive version would join back are window
aggregates here. All time arithmetic runs on whole milliseconds, so sums and
ratios are exact and independent of evaluation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import seconds, to_ms
from ..functions.runs import UNBOUNDED, run_start
from .cleaning import EVENT_ORDER

FEATURE_COLUMNS = [
    "offensive_phase", "time_in_offensive_phase", "time_in_last_defensive_phase",
    "total_possession_time", "time_in_previous_offensive_phases", "possession_rate",
    "player_possession", "player_possession_time",
]

# Row flags kept on the featured table so per-phase and per-spell aggregates
# can be taken without another shuffle.
FLAG_COLUMNS = ["phase_start", "spell_start"]


def add_possession_features(flat: DataFrame, keep_flags: bool = True) -> DataFrame:
    """Add the eight possession features to every row of the flat event table.

    Three groups of windows, each sharing one in-partition sort:
    event order (run starts, phase and spell numbers), phase order (phase
    lengths, the previous phase's length, totals over earlier phases, as
    range frames over the phase number) and spell order (spell lengths). The
    per-team totals use the phase order within ``(match_id, team)``.
    """
    w = Window.partitionBy("match_id").orderBy(*EVENT_ORDER)
    upto = w.rowsBetween(UNBOUNDED, Window.currentRow)
    before = w.rowsBetween(UNBOUNDED, -1)
    by_phase = Window.partitionBy("match_id").orderBy("offensive_phase")
    this_phase = by_phase.rangeBetween(0, 0)
    prev_phase = by_phase.rangeBetween(-1, -1)
    earlier = by_phase.rangeBetween(UNBOUNDED, -1)
    team_earlier = (Window.partitionBy("match_id", "possession_team_id")
                    .orderBy("offensive_phase").rangeBetween(UNBOUNDED, -1))
    this_spell = Window.partitionBy("match_id").orderBy("player_possession").rangeBetween(0, 0)

    df = (flat
          .withColumn("_t", to_ms("elapsed_time"))
          .withColumn("_poss", to_ms("time_in_poss"))
          .withColumn("_own", F.coalesce(F.col("team_id") == F.col("possession_team_id"), F.lit(False)))
          # Phases: a new run whenever period or team in possession changes.
          .withColumn("_start", run_start(["period", "possession_team_id"], w, "event_index"))
          .withColumn("offensive_phase", F.sum("_start").over(upto).cast("bigint"))
          # Spells: among own-team events, a new run whenever phase or player
          # changes; the previous own event is found by skipping the others.
          .withColumn("_prev_own", F.last(
              F.when(F.col("_own"), F.struct(F.col("offensive_phase").alias("ph"),
                                             F.col("player_id").alias("pl"))),
              ignorenulls=True).over(before)))
    spell_start = F.col("_own") & (
        F.col("_prev_own").isNull()
        | ~F.col("_prev_own")["ph"].eqNullSafe(F.col("offensive_phase"))
        | ~F.col("_prev_own")["pl"].eqNullSafe(F.col("player_id")))
    df = (df
          .withColumn("spell_start", spell_start)
          .withColumn("_spell", F.sum(F.when(F.col("spell_start"), 1).otherwise(0)).over(upto))
          .withColumn("player_possession", F.when(F.col("_own"), F.col("_spell")).cast("bigint"))
          .withColumn("phase_start", F.col("_start") == 1)
          # Phase order: length of this phase, then values of earlier phases.
          .withColumn("_d", F.max("_t").over(this_phase) - F.min("_t").over(this_phase)))
    start_d = F.when(F.col("phase_start"), F.col("_d"))
    last_def = (F.when((F.count(F.lit(1)).over(prev_phase) == 0)
                       | ~F.max("period").over(prev_phase).eqNullSafe(F.col("period")),
                       F.lit(0).cast("bigint"))
                .otherwise(F.max(start_d).over(prev_phase)))
    df = (df
          .withColumn("_last_def", last_def)
          .withColumn("_total", F.coalesce(F.sum(start_d).over(earlier), F.lit(0).cast("bigint")))
          .withColumn("_prev_team", F.coalesce(F.sum(start_d).over(team_earlier), F.lit(0).cast("bigint")))
          .withColumn("_spell_len", F.when(
              F.col("_own"), F.max("_t").over(this_spell) - F.min("_t").over(this_spell))))
    divisor = F.col("_total") + F.col("_poss")
    rate = F.try_divide((F.col("_prev_team") + F.col("_poss")).cast("double"), divisor.cast("double"))
    out = (df
           .withColumn("time_in_offensive_phase", seconds("_d"))
           .withColumn("time_in_last_defensive_phase", seconds("_last_def"))
           .withColumn("total_possession_time", seconds("_total"))
           .withColumn("time_in_previous_offensive_phases", seconds("_prev_team"))
           .withColumn("possession_rate", F.when(divisor != 0, rate))
           .withColumn("player_possession_time", seconds("_spell_len")))
    keep = list(flat.columns) + FEATURE_COLUMNS + (FLAG_COLUMNS if keep_flags else [])
    return out.select(*keep)


MAKE_FEATURES_COLUMNS = ["id", "match_id", "event_index"] + FEATURE_COLUMNS


def make_features(flat: DataFrame) -> DataFrame:
    """Featured event table: the flat events plus the eight possession features."""
    return add_possession_features(flat, keep_flags=False)


# --- Tables derived from the featured events ---------------------------------

def phase_table(featured: DataFrame) -> DataFrame:
    """One row per offensive phase: team, period, first/last index, events, length, recovery."""
    return (featured
            .groupBy("match_id", "offensive_phase")
            .agg(F.first("period", ignorenulls=True).alias("period"),
                 F.first("possession_team_id", ignorenulls=True).alias("possession_team_id"),
                 F.first("possession_team_name", ignorenulls=True).alias("possession_team_name"),
                 F.min("event_index").alias("first_index"),
                 F.max("event_index").alias("last_index"),
                 F.count(F.lit(1)).alias("events"),
                 F.max("time_in_offensive_phase").alias("length"),
                 F.max("time_in_last_defensive_phase").alias("recovery_time")))


def player_spells(featured: DataFrame) -> DataFrame:
    """One row per player spell, counting only the spell's own-team events."""
    return (featured
            .where(F.col("player_possession").isNotNull())
            .groupBy("match_id", "player_possession")
            .agg(F.first("offensive_phase").alias("offensive_phase"),
                 F.first("possession_team_name", ignorenulls=True).alias("possession_team_name"),
                 F.first("player_id", ignorenulls=True).alias("player_id"),
                 F.count(F.lit(1)).alias("events"),
                 F.min("event_index").alias("first_index"),
                 F.max("event_index").alias("last_index"),
                 F.max("player_possession_time").alias("length")))


def first_phase_per_period(featured: DataFrame) -> DataFrame:
    """Opening phase of each period of each match and its event count.

    Phases are numbered in event order, so the period's first phase is its
    smallest phase number; its events are counted in the same pass by
    keeping, per period, the count of the smallest phase (``min_by``).
    """
    per_phase = (featured
                 .groupBy("match_id", "period", "offensive_phase")
                 .agg(F.count(F.lit(1)).alias("events")))
    return (per_phase
            .groupBy("match_id", "period")
            .agg(F.min("offensive_phase").alias("first_phase"),
                 F.min_by("events", "offensive_phase").alias("events")))


def possession_events(featured: DataFrame) -> DataFrame:
    """Events made by the team in possession (both ids present and equal)."""
    return featured.where(F.col("team_id") == F.col("possession_team_id"))


def shot_events(featured: DataFrame) -> DataFrame:
    """Shots with their goal flag and the recovery time of their phase."""
    return (featured
            .where(F.col("type_name") == F.lit("Shot"))
            .select("id", "match_id", "team_name",
                    F.coalesce((F.col("shot_outcome_name") == F.lit("Goal")).cast("int"),
                               F.lit(0)).alias("is_goal"),
                    F.col("time_in_last_defensive_phase").alias("recovery_time")))
