"""End-to-end table jobs over a folder of feed tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``competitions.parquet``, ``matches.parquet`` and ``match_events.parquet``,
and returns a DataFrame. The flat tables and the featured events are written on
first use, bucketed by match, and every later job over the same files reads them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import null_sentinel
from ..operators import (
    cleaning, density, factors, form, inputs, lineups, metrics, networks, possession, ratings, results,
)
from ..session import shared_dir
from ..sources import feeds, snapshots
from ..sources.written import written_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_events_table(spark, data_dir)


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_matches_table(spark, data_dir)


# --- Flat tables -----------------------------------------------------------------

def _inputs(data_dir: str) -> list[str]:
    return [f"{data_dir}/matches.parquet", f"{data_dir}/match_events.parquet"]


def compile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat event table of listed matches, one row per distinct event."""
    return written_table(spark, "events", _inputs(data_dir), lambda: cleaning.compile_events(
        _events(spark, data_dir), _matches(spark, data_dir)), order=["event_index"])


def compile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat match table: newest listing version, one row per manager pair."""
    return written_table(spark, "matches", _inputs(data_dir)[:1], lambda: cleaning.compile_matches(_matches(spark, data_dir)))


def latest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.latest_matches(_matches(spark, data_dir))


def featured_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat events with possession features and the flags of phase and spell starts."""
    return written_table(spark, "featured_events", _inputs(data_dir), lambda: possession.add_possession_features(
        cleaning.compile_events(_events(spark, data_dir), _matches(spark, data_dir))), order=["event_index"])


def make_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possession features of every clean event."""
    return featured_events(spark, data_dir).select(*possession.MAKE_FEATURES_COLUMNS)


def team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine metrics per match and team."""
    return metrics.team_metrics(featured_events(spark, data_dir))


def _metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.team_metric_table(featured_events(spark, data_dir))


# --- Model tables ------------------------------------------------------------------

def classification_input(spark: SparkSession, data_dir: str, neutral: Column | None = None) -> DataFrame:
    """Two rows per match with flags, result and own and opponent metrics."""
    return inputs.classification_input(latest_matches(spark, data_dir),
                                       team_metrics(spark, data_dir), neutral)


def regression_input(spark: SparkSession, data_dir: str, neutral: Column | None = None) -> DataFrame:
    """Two rows per match with flags, goal difference and own and opponent metrics."""
    return inputs.regression_input(latest_matches(spark, data_dir),
                                   team_metrics(spark, data_dir), neutral)


def match_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match with home/away/draw result and both sides' metrics."""
    return inputs.match_input(latest_matches(spark, data_dir), _metric_table(spark, data_dir))


def team_only_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to two rows per match with own result, venue flag and own metrics."""
    return inputs.team_only_input(latest_matches(spark, data_dir), _metric_table(spark, data_dir))


def winners_recover_faster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do winning sides win the ball back faster? Means per result."""
    return inputs.winners_recover_faster(classification_input(spark, data_dir))


# --- Exploration tables --------------------------------------------------------------

def possession_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured events made by the team in possession."""
    return possession.possession_events(featured_events(spark, data_dir)).select(
        "id", "match_id", "event_index", "type_name",
        "time_in_last_defensive_phase", "possession_rate")


def shot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots with goal flag and recovery time."""
    return possession.shot_events(featured_events(spark, data_dir))


def recovery_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of recovery time before shots and before goals."""
    return density.recovery_density(shot_events(spark, data_dir))


def phase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per offensive phase."""
    return possession.phase_table(featured_events(spark, data_dir))


def player_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player spell."""
    return possession.player_spells(featured_events(spark, data_dir))


def first_phase_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening phase of each period and its event count."""
    return possession.first_phase_per_period(featured_events(spark, data_dir))


def successful_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ball receipts and passes per match and acting team."""
    return metrics.successful_passes(compile_events(spark, data_dir))


def shot_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shot geometry from freeze frames."""
    return cleaning.shot_context(_events(spark, data_dir), _matches(spark, data_dir))


def shot_end_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each shot ended."""
    return cleaning.shot_end_locations(_events(spark, data_dir), _matches(spark, data_dir))


def match_goals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed scores against goals in the event log."""
    return metrics.match_goals_check(latest_matches(spark, data_dir), compile_events(spark, data_dir))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that cannot be placed in their match's order, with the reason."""
    return cleaning.event_quarantine(_events(spark, data_dir), _matches(spark, data_dir))


# --- Players and teams ----------------------------------------------------------------

def compile_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat lineup table: one row per player and stint on the pitch."""
    sources = [f"{data_dir}/lineups.parquet", f"{data_dir}/matches.parquet"]
    return written_table(spark, "lineups", sources, lambda: lineups.compile_lineups(
        feeds.read_lineups_table(spark, data_dir), _matches(spark, data_dir)))


def player_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes played, team phases while on the pitch and own spells of every player."""
    return lineups.player_involvement(compile_lineups(spark, data_dir), _events(spark, data_dir),
                                      phase_table(spark, data_dir), player_spells(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str, n: int = form.FORM_MATCHES) -> DataFrame:
    """Mean metrics of both sides of every listed match over their last ``n`` matches before it."""
    return form.team_form(latest_matches(spark, data_dir), team_metrics(spark, data_dir), n)


def passing_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes and centrality of every player in the passing of each side."""
    return networks.passing_network(_events(spark, data_dir), _matches(spark, data_dir))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of every team, adjusted for opponents and home advantage."""
    return ratings.team_ratings(latest_matches(spark, data_dir))


# --- What decides matches ---------------------------------------------------------------

def winning_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each metric separates winners from losers."""
    return factors.winning_factors(classification_input(spark, data_dir))


def winning_combinations(spark: SparkSession, data_dir: str, n: int = factors.CONDITIONS) -> DataFrame:
    """Win rates of sides above or below their opponent in up to ``n`` metrics at once."""
    return factors.winning_combinations(classification_input(spark, data_dir), n)


def home_advantage(spark: SparkSession, data_dir: str, neutral: Column | None = None) -> DataFrame:
    """Results of home sides per competition, on home and on neutral ground."""
    return results.home_advantage(compile_matches(spark, data_dir), neutral)


def deserved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of each result of a match, given the quality of both sides' shots."""
    return results.deserved_results(_events(spark, data_dir), latest_matches(spark, data_dir))


def game_state_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each side plays while leading, level and trailing."""
    return results.game_state_metrics(compile_events(spark, data_dir), phase_table(spark, data_dir))


# --- Competitions -----------------------------------------------------------------------

COMPETITION_COLUMNS = ["competition_id", "season_id", "competition_name", "season_name",
                       "competition_gender", "competition_international"]


def read_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition seasons with the number of listed matches of each."""
    comps = (feeds.read_competitions_table(spark, data_dir)
             .dropDuplicates(["competition_id", "season_id"])
             .select(*[null_sentinel(c).alias(c) if c.endswith("_name") or c == "competition_gender"
                       else F.col(c) for c in COMPETITION_COLUMNS]))
    counts = (_matches(spark, data_dir)
              .select(F.col("competition.competition_id").alias("competition_id"),
                      F.col("season.season_id").alias("season_id"), "match_id")
              .groupBy("competition_id", "season_id")
              .agg(F.count_distinct("match_id").alias("matches")))
    return (comps.join(counts, ["competition_id", "season_id"], "left")
            .withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")))


def women_competitions(comps: DataFrame) -> Column:
    return F.col("competition_gender") == F.lit("female")


def events_for_competitions(spark: SparkSession, data_dir: str,
                            predicate: Callable[[DataFrame], Column] = women_competitions
                            ) -> DataFrame:
    """Flat events of matches in the competition seasons chosen by ``predicate``.

    The choice is a filter on match ids, which is safe to apply before the
    per-match clock windows, so only chosen matches' events are compiled.
    """
    comps = feeds.read_competitions_table(spark, data_dir)
    pairs = comps.where(predicate(comps)).select(
        F.col("competition_id").alias("_cid"), F.col("season_id").alias("_sid")).distinct()
    latest = latest_matches(spark, data_dir)
    chosen = latest.join(pairs, (F.col("competition.competition_id") == F.col("_cid"))
                         & (F.col("season.season_id") == F.col("_sid")), "left_semi")
    return (cleaning.compile_events(_events(spark, data_dir), chosen)
            .select("id", "match_id", "event_index", "type_name"))


# --- Snapshots ------------------------------------------------------------------------------

def _snapshot_root(spark: SparkSession, data_dir: str) -> str:
    """Snapshot folder of ``data_dir``: one per input folder."""
    return shared_dir(spark, "snapshots", hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:16])


def _today() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d")


def snapshot_dataset(spark: SparkSession, data_dir: str, root: str | None = None,
                     snapshot_date: str | None = None) -> DataFrame:
    """Write dated copies of the flat match and event tables, then read the date back.

    ``root`` defaults to a folder for ``data_dir`` under the shared checkpoint folder and
    ``snapshot_date`` to today's UTC date. Returns one row per table with the
    number of rows read back.
    """
    root = root or _snapshot_root(spark, data_dir)
    snapshot_date = snapshot_date or _today()
    snapshots.write_snapshot(compile_matches(spark, data_dir), root, "matches", snapshot_date)
    snapshots.write_snapshot(compile_events(spark, data_dir), root, "events", snapshot_date)
    parts = [snapshots.read_snapshot(spark, root, t, snapshot_date)
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), F.lit(snapshot_date).alias("snapshot_date"), "rows")
             for t in snapshots.SNAPSHOT_TABLES]
    return parts[0].unionByName(parts[1])


def load_snapshot(spark: SparkSession, data_dir: str, root: str | None = None,
                  snapshot_date: str | None = None) -> DataFrame:
    """Per-match summary (event rows, largest index) of one snapshot's events.

    Without a date, the newest written date is loaded; if none was ever
    written, a snapshot of ``data_dir`` is taken first.
    """
    root = root or _snapshot_root(spark, data_dir)
    if snapshot_date is None:
        dates = snapshots.snapshot_dates(spark, root, "events")
        if not dates:
            snapshot_dataset(spark, data_dir, root)
            dates = snapshots.snapshot_dates(spark, root, "events")
        snapshot_date = dates[-1]
    events = snapshots.read_snapshot(spark, root, "events", snapshot_date)
    return (events.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("events"), F.max("event_index").alias("max_index")))
