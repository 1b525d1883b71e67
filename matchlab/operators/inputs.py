"""Model tables: matches joined with their teams' metrics.

Each match is expanded into its two sides with ``inline`` (one scan, no
union); each side takes its own metrics and its opponent's by
``(match_id, team name)``, reading the metric table once. Names must match exactly; a match whose listed
names do not both appear in the metrics gives no rows. ``match_id`` and
``team_name`` stay in every table as keys, never as features, so folds can
keep a match's two rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    home_flag, neutral_by_name, neutral_by_suffix, result_label, women_flag,
)
from ..functions.columns import null_sentinel as s
from .metrics import METRIC_COLUMNS, RECEIPT_METRIC_COLUMNS

FEATURES_TEAM = [f"{m}_team" for m in METRIC_COLUMNS]
FEATURES_ADV = [f"{m}_adv" for m in METRIC_COLUMNS]
# Features of the classification and regression tables, in order.
MODEL_FEATURES = ["women", "home"] + FEATURES_TEAM + FEATURES_ADV


def match_sides(latest: DataFrame) -> DataFrame:
    """Two rows per match, home side (``side_order`` 0) then away side (1)."""
    def side(order: int, own: str, other: str) -> Column:
        return F.struct(
            F.lit(order).alias("side_order"),
            F.lit(order == 0).alias("is_home"),
            s(f"{own}_team.{own}_team_name").alias("team_name"),
            s(f"{other}_team.{other}_team_name").alias("adv_name"),
            F.col(f"{own}_team.{own}_team_id").alias("team_id"),
            s(f"{own}_team.{own}_team_gender").alias("gender"),
            F.col(f"{own}_score").alias("own_score"),
            F.col(f"{other}_score").alias("other_score"),
        )
    return latest.select(
        "match_id",
        s("competition.competition_name").alias("competition_name"),
        F.inline(F.array(side(0, "home", "away"), side(1, "away", "home"))))


def _paired(latest: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each side with its own and its opponent's metrics.

    The metric table is read once: every (match, team) row carries the list of
    its match's team rows, gathered by a window over ``match_id`` (a match has
    a handful of rows), and the opponent is picked from that list by name.
    Joining the metric table a second time would recompute the whole event
    pipeline beneath it. As with an inner join, a side whose opponent name is
    missing from its match's metrics gives no row.
    """
    teams = F.collect_list(F.struct(F.col("team_name").alias("_name"), *METRIC_COLUMNS)).over(
        Window.partitionBy("match_id"))
    own = metrics.select("match_id", "team_name",
                         *[F.col(c).alias(f"{c}_team") for c in METRIC_COLUMNS],
                         teams.alias("_teams"))
    paired = (match_sides(latest).join(own, ["match_id", "team_name"], "inner")
              .withColumn("_adv", F.filter("_teams", lambda t: t["_name"] == F.col("adv_name")))
              .where(F.size("_adv") > 0))
    adv = F.try_element_at("_adv", F.lit(1))
    return paired.select(*[c for c in paired.columns if c not in ("_teams", "_adv")],
                         *[adv[c].alias(f"{c}_adv") for c in METRIC_COLUMNS])


def _flags(neutral: Column | None) -> list[Column]:
    rule = neutral_by_suffix("competition_name") if neutral is None else F.coalesce(neutral, F.lit(False))
    return [women_flag("gender").alias("women"), home_flag("is_home", rule).alias("home")]


def classification_input(latest: DataFrame, metrics: DataFrame, neutral: Column | None = None) -> DataFrame:
    """Two rows per match: flags, win/loss/draw result, own and opponent metrics.

    ``neutral`` is a condition over ``match_id`` and ``competition_name`` for matches in
    which no side is at home; by default, those of World Cups.
    """
    p = _paired(latest, metrics)
    return p.select("match_id", "team_name", *_flags(neutral),
                    result_label("own_score", "other_score").alias("result"),
                    *FEATURES_TEAM, *FEATURES_ADV)


def regression_input(latest: DataFrame, metrics: DataFrame, neutral: Column | None = None) -> DataFrame:
    """Two rows per match: flags, goal difference, own and opponent metrics.

    ``neutral`` is as for :func:`classification_input`.
    """
    p = _paired(latest, metrics)
    return p.select("match_id", "team_name", *_flags(neutral),
                    (F.col("own_score") - F.col("other_score")).alias("goal_difference"),
                    *FEATURES_TEAM, *FEATURES_ADV)


def match_input(latest: DataFrame, receipt_metrics: DataFrame) -> DataFrame:
    """One row per match: home/away/draw result and both sides' metrics.

    Receipts (``successful_passes``) replace the pass success rate.
    """
    m = latest.select(
        "match_id",
        s("home_team.home_team_name").alias("_home"),
        s("away_team.away_team_name").alias("_away"),
        result_label("home_score", "away_score", ("home", "away", "draw")).alias("result"))
    # One pass over the metric table: a match's team rows are gathered into a
    # short list and each side is picked from it by its listed name.
    teams = receipt_metrics.groupBy("match_id").agg(F.collect_list(
        F.struct(F.col("team_name").alias("_name"), *RECEIPT_METRIC_COLUMNS)).alias("_teams"))
    j = (m.join(teams, "match_id", "inner")
         .withColumn("_h", F.filter("_teams", lambda t: t["_name"] == F.col("_home")))
         .withColumn("_a", F.filter("_teams", lambda t: t["_name"] == F.col("_away")))
         .where((F.size("_h") > 0) & (F.size("_a") > 0)))
    home, away = F.try_element_at("_h", F.lit(1)), F.try_element_at("_a", F.lit(1))
    return j.select("match_id", "result",
                    *[home[c].alias(f"{c}_home") for c in RECEIPT_METRIC_COLUMNS],
                    *[away[c].alias(f"{c}_away") for c in RECEIPT_METRIC_COLUMNS])


def team_only_input(latest: DataFrame, receipt_metrics: DataFrame) -> DataFrame:
    """Two rows per match at most: own result, venue flag and own metrics only.

    Each side joins its own metrics on its own; the venue is neutral only for
    a competition named exactly ``FIFA World Cup``.
    """
    sides = match_sides(latest)
    own = receipt_metrics.select("match_id", "team_name", *RECEIPT_METRIC_COLUMNS)
    j = sides.join(own, ["match_id", "team_name"], "inner")
    return j.select(
        "match_id", "team_name",
        home_flag("is_home", neutral_by_name("competition_name")).alias("home"),
        result_label("own_score", "other_score").alias("result"),
        *RECEIPT_METRIC_COLUMNS)


def winners_recover_faster(classification: DataFrame) -> DataFrame:
    """Mean recovery time, possession share and shots of winning, drawing and losing sides."""
    return (classification
            .where(F.col("result").isNotNull())
            .groupBy("result")
            .agg(F.count(F.lit(1)).alias("sides"),
                 F.avg("avg_recovery_time_team").alias("mean_recovery_time"),
                 F.avg("avg_team_possession_team").alias("mean_team_possession"),
                 F.avg("shots_team").alias("mean_shots")))
