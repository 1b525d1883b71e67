"""Flatten and clean the nested feeds.

``compile_events`` turns the nested event log into the flat event table:
one row per distinct event id of a listed match, with names lifted out of
their structs, the feed's ``"NULL"`` strings made null, coordinates split into
x and y, a match clock and a possession clock. ``compile_matches`` keeps the
newest listing version of each match and unnests the manager lists.

Plan shape: the listed-match filter is a semi join (Spark broadcasts the
match ids only when their measured size is under the broadcast threshold,
otherwise it shuffles both sides on ``match_id``); the clocks and the removal
of re-delivered copies are windows partitioned by ``match_id``. So the event
log is shuffled once, and columns that a job does not use are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    clock_ms, first_item, last_item, null_sentinel, second_item, seconds,
)

# Output columns of the flat event table, in order.
FLAT_EVENT_COLUMNS = [
    "id", "match_id", "event_index", "period", "possession",
    "possession_team_id", "possession_team_name", "team_id", "team_name", "player_id",
    "type_name", "pass_type_name", "shot_outcome_name",
    "foul_committed_card_name", "bad_behaviour_card_name",
    "elapsed_time", "time_in_poss",
    "location_x", "location_y", "pass_end_x", "pass_end_y",
    "carry_end_x", "carry_end_y", "goalkeeper_end_x", "goalkeeper_end_y",
]

MATCH_COLUMNS = [
    "match_id", "manager_row", "home_score", "away_score", "match_status",
    "competition_competition_name",
    "home_team_home_team_name", "home_team_home_team_gender",
    "away_team_away_team_name", "away_team_away_team_gender",
    "home_manager_id", "home_manager_name", "away_manager_id", "away_manager_name",
]


def listed_match_ids(matches: DataFrame) -> DataFrame:
    return matches.select("match_id").where(F.col("match_id").isNotNull())


def latest_matches(matches: DataFrame) -> DataFrame:
    """Newest listing version of every match: one nested row per ``match_id``.

    ``max_by`` is an ordinary aggregate, so versions are combined inside each
    input partition before the shuffle on ``match_id``.
    """
    cols = [c for c in matches.columns if c != "match_id"]
    return (matches
            .where(F.col("match_id").isNotNull())
            .groupBy("match_id")
            .agg(F.max_by(F.struct(*cols), F.col("last_updated")).alias("_latest"))
            .select("match_id", "_latest.*"))


def flatten_events(events: DataFrame) -> DataFrame:
    """Project the nested log to flat scalar columns (no clocks yet).

    Only the struct fields used downstream are read, so the Parquet scan
    prunes every other nested column.
    """
    s = null_sentinel
    return events.select(
        s("id").alias("id"),
        F.col("match_id"),
        F.col("index").alias("event_index"),
        F.col("period"),
        F.col("possession"),
        F.col("possession_team.id").alias("possession_team_id"),
        s("possession_team.name").alias("possession_team_name"),
        F.col("team.id").alias("team_id"),
        s("team.name").alias("team_name"),
        F.col("player.id").alias("player_id"),
        s("type.name").alias("type_name"),
        s("pass.type.name").alias("pass_type_name"),
        s("shot.outcome.name").alias("shot_outcome_name"),
        s("foul_committed.card.name").alias("foul_committed_card_name"),
        s("bad_behaviour.card.name").alias("bad_behaviour_card_name"),
        clock_ms("timestamp").alias("clock_ms"),
        first_item("location").alias("location_x"),
        second_item("location").alias("location_y"),
        first_item("pass.end_location").alias("pass_end_x"),
        second_item("pass.end_location").alias("pass_end_y"),
        first_item("carry.end_location").alias("carry_end_x"),
        last_item("carry.end_location").alias("carry_end_y"),
        first_item("goalkeeper.end_location").alias("goalkeeper_end_x"),
        last_item("goalkeeper.end_location").alias("goalkeeper_end_y"),
    )


# Order of events within a match; the id breaks ties of a repeated index.
EVENT_ORDER = ("event_index", "id")


def drop_copies(flat: DataFrame) -> DataFrame:
    """Keep one row per event id of a match; rows without an id all stay.

    Copies are equal in every column, so in event order each follows its twin.
    The possession features need the same order, so they sort no further.
    """
    before = F.lag("id").over(Window.partitionBy("match_id").orderBy(*EVENT_ORDER))
    return (flat.withColumn("_copy", F.coalesce(before == F.col("id"), F.lit(False)))
            .where(~F.col("_copy")).drop("_copy"))


def add_clocks(flat: DataFrame) -> DataFrame:
    """Match clock and possession clock, in whole milliseconds and in seconds.

    ``elapsed_ms`` is the clock within the period plus, for every earlier
    period of the match, the largest clock reading seen in it.
    ``poss_ms`` is ``elapsed_ms`` minus its smallest value in the same
    ``(match_id, possession)``. Both are range frames within a match (one
    ordered by period, one by possession), so the input must only be
    clustered by ``match_id``. The list of earlier period ends holds one
    entry per period, so it stays tiny however long the match is.
    """
    by_period = Window.partitionBy("match_id").orderBy("period")
    same_period = by_period.rangeBetween(0, 0)
    earlier_periods = by_period.rangeBetween(Window.unboundedPreceding, -1)
    same_possession = Window.partitionBy("match_id").orderBy("possession").rangeBetween(0, 0)
    ends = F.collect_set(F.struct(F.col("period").alias("p"), F.col("_period_end").alias("e"))).over(earlier_periods)
    offset = F.aggregate(ends, F.lit(0).cast("bigint"),
                         lambda acc, x: acc + F.coalesce(x["e"], F.lit(0).cast("bigint")))
    return (flat
            .withColumn("_period_end", F.max("clock_ms").over(same_period))
            .withColumn("elapsed_ms", F.col("clock_ms") + offset)
            .withColumn("poss_ms", F.col("elapsed_ms") - F.min("elapsed_ms").over(same_possession))
            .withColumn("elapsed_time", seconds("elapsed_ms"))
            .withColumn("time_in_poss", seconds("poss_ms"))
            .drop("_period_end"))


def compile_events(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Flat event table: one row per distinct event id of a listed match.

    Rows are clustered by ``match_id`` once; every window of a match, here and in
    the possession features, reuses that clustering. Copies change no clock, so
    they go last, in the order that later windows use.
    """
    flat = flatten_events(events).join(listed_match_ids(matches), "match_id", "left_semi")
    return drop_copies(add_clocks(flat)).select(*FLAT_EVENT_COLUMNS)


def _manager(side_list: Column, n_side: Column, row: Column, field: str) -> Column:
    item = F.when(n_side == 1, F.try_element_at(side_list, F.lit(1))).otherwise(
        F.try_element_at(side_list, row + 1))
    return item[field]


def flatten_matches(latest: DataFrame) -> DataFrame:
    """Flat match table from the newest versions, one row per manager pair.

    Home and away manager lists are expanded side by side (row i pairs the
    i-th of each), not crossed. The shorter list pads with null, except that
    a one-item list repeats on every row. A match without managers keeps one
    row of nulls.
    """
    s = null_sentinel
    home, away = F.col("home_team.managers"), F.col("away_team.managers")
    n_home = F.coalesce(F.size(home), F.lit(0))
    n_away = F.coalesce(F.size(away), F.lit(0))
    rows = F.greatest(n_home, n_away, F.lit(1))
    row = F.col("manager_row")
    exploded = latest.withColumn(
        "manager_row", F.explode(F.sequence(F.lit(0), (rows - 1).cast("int"))))
    return exploded.select(
        "match_id",
        "manager_row",
        "home_score",
        "away_score",
        s("match_status").alias("match_status"),
        s("competition.competition_name").alias("competition_competition_name"),
        s("home_team.home_team_name").alias("home_team_home_team_name"),
        s("home_team.home_team_gender").alias("home_team_home_team_gender"),
        s("away_team.away_team_name").alias("away_team_away_team_name"),
        s("away_team.away_team_gender").alias("away_team_away_team_gender"),
        _manager(home, n_home, row, "id").alias("home_manager_id"),
        s(_manager(home, n_home, row, "name")).alias("home_manager_name"),
        _manager(away, n_away, row, "id").alias("away_manager_id"),
        s(_manager(away, n_away, row, "name")).alias("away_manager_name"),
    )


def compile_matches(matches: DataFrame) -> DataFrame:
    """Flat match table: newest version per match, one row per manager pair."""
    return flatten_matches(latest_matches(matches)).select(*MATCH_COLUMNS)


# --- Quarantine ---------------------------------------------------------------

QUARANTINE_REASONS = ("unlisted_match", "duplicate_index", "bad_period", "bad_clock")


def quarantine_events(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Mark each distinct event with the first reason it cannot be ordered in its match.

    Reasons, first wins: the match is not listed; another id shares its
    ``(match_id, index)``; the period is not 1 or 2; the clock is null or not
    ``HH:mm:ss.SSS``. ``reason`` is null on clean rows. Listed ids join in
    with a left outer join, so the check needs no collected id list.
    """
    ids = (listed_match_ids(matches).distinct()
           .withColumn("_listed", F.lit(True)))
    base = (events.select("id", "match_id", "index", "period", "timestamp")
            .distinct()
            .join(ids, "match_id", "left"))
    same_slot = Window.partitionBy("match_id", "index")
    reason = (F.when(F.col("_listed").isNull(), F.lit("unlisted_match"))
              .when(F.count(F.lit(1)).over(same_slot) > 1, F.lit("duplicate_index"))
              .when(~F.coalesce(F.col("period").isin(1, 2), F.lit(False)), F.lit("bad_period"))
              .when(clock_ms("timestamp").isNull(), F.lit("bad_clock")))
    return base.withColumn("reason", reason).drop("_listed")


def event_quarantine(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Quarantine table: one row per distinct id that cannot be placed, with its reason."""
    return (quarantine_events(events, matches)
            .where(F.col("reason").isNotNull())
            .select("id", "match_id", "index", "reason"))


def clean_event_rows(events: DataFrame, matches: DataFrame) -> DataFrame:
    """The raw event rows that pass quarantine, to be compiled further."""
    passed = (quarantine_events(events, matches)
              .where(F.col("reason").isNull()).select("id"))
    return events.join(passed, "id", "left_semi")


# --- Shot geometry --------------------------------------------------------------

GOAL_CENTRE = (120.0, 40.0)


def _listed_shots(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Shots of listed matches, one row per id."""
    return (events
            .where(null_sentinel("type.name") == F.lit("Shot"))
            .join(listed_match_ids(matches), "match_id", "left_semi")
            .select("id", "match_id", "location", "shot")
            .dropDuplicates(["id"]))


def shot_end_locations(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Where each shot ended: across the pitch and, where three values are given, its height."""
    end = F.col("shot.end_location")
    return _listed_shots(events, matches).select("id", "match_id", *[
        F.try_element_at(end, F.lit(k)).alias(f"shot_end_{axis}") for k, axis in enumerate("xyz", 1)])


def shot_context(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Distance and angle to goal, nearest opponent and keeper of each shot.

    Geometry comes from the shot's own location and its freeze frame; all
    of it is array expressions evaluated per row.
    """
    gx, gy = (F.lit(v) for v in GOAL_CENTRE)
    x, y = first_item("location"), second_item("location")
    frame = F.col("shot.freeze_frame")
    opponents = F.filter(frame, lambda e: e["teammate"] == F.lit(False))
    keepers = F.filter(opponents, lambda e: e["position"]["name"] == F.lit("Goalkeeper"))
    keeper_loc = F.try_element_at(keepers, F.lit(1))["location"]
    gaps = F.transform(opponents, lambda e: F.hypot(
        F.try_element_at(e["location"], F.lit(1)) - x,
        F.try_element_at(e["location"], F.lit(2)) - y))
    shots = _listed_shots(events, matches)
    return shots.select(
        "id", "match_id",
        F.hypot(gx - x, gy - y).alias("distance"),
        F.atan2(gy - y, gx - x).alias("angle"),
        F.array_min(gaps).alias("nearest_opponent"),
        first_item(keeper_loc).alias("keeper_x"),
        second_item(keeper_loc).alias("keeper_y"),
    )
