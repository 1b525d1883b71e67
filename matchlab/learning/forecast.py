"""Forecasts of matches from both sides' form, and how good they would have been."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import neutral_by_suffix, result_label, women_flag
from ..operators.measures import most_probable
from ..operators.metrics import METRIC_COLUMNS
from ..operators.resampling import DEFAULT_SEED
from .benchmark import Fitted, Task, persist_table, tune_and_fit
from .learners import Learner

RESULTS = ("home", "draw", "away")
SIDES = ("home", "away")
HISTORY = [f"{side}_history" for side in SIDES]
FEATURES = ["women", "neutral", *[f"{side}_{m}" for side in SIDES for m in ("matches", *METRIC_COLUMNS)]]


def forecast_table(latest: DataFrame, form: DataFrame) -> DataFrame:
    """One row per listed match: what was known before it, and its result.

    ``form`` holds both sides' metrics over their matches of earlier days, so
    nothing of a match's own day is among the features. ``result`` is null for a match
    that is scheduled or lacks a score.
    """
    sides = form.groupBy("match_id").agg(*[
        F.max(F.when(F.col("side") == side, F.col(m))).alias(f"{side}_{m}") for side in SIDES for m in ("matches", *METRIC_COLUMNS)])
    sides = sides.select("*", *[F.col(f"{side}_matches").alias(f"{side}_history") for side in SIDES])
    scheduled = F.coalesce(F.col("match_status") == "scheduled", F.lit(False))
    return latest.select(
        "match_id", F.substring("match_date", 1, 4).alias("year"), scheduled.alias("scheduled"),
        women_flag("home_team.home_team_gender").alias("women"), neutral_by_suffix("competition.competition_name").cast("int").alias("neutral"),
        F.when(~scheduled, result_label("home_score", "away_score", ("home", "away", "draw"))).alias("result")).join(sides, "match_id")


def _fit(learner: Learner, train: DataFrame, n_candidates: int, seed: int) -> Fitted | str | None:
    """The tuned model; the result itself if ``train`` holds just one; None without matches."""
    results = [r["result"] for r in train.select("result").distinct().collect()]
    if len(results) < 2:
        return results[0] if results else None
    task = Task("forecast", train, "result", FEATURES, classes=RESULTS, keys=("match_id",))
    return tune_and_fit(learner, task, train, n_candidates, seed)


def _apply(model: Fitted | str | None, matches: DataFrame, keep: list[str]) -> DataFrame:
    if isinstance(model, Fitted):
        return model.predict(matches, keep)
    chances = [1 / len(RESULTS) if model is None else float(r == model) for r in RESULTS]
    return matches.select("match_id", *keep, *[F.lit(p).alias(f"p_{r}") for r, p in zip(RESULTS, chances)]).withColumn("prediction", most_probable(RESULTS))


def forecast(table: DataFrame, learner: Learner, n_candidates: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Chances of each result of every scheduled match, learned from all matches with a result.

    If all known matches ended alike, that result is certain; if there are none,
    all results are equally likely.
    """
    table = persist_table(table)
    model = _fit(learner, table.where("result is not null"), n_candidates, seed)
    return _apply(model, table.where("scheduled"), HISTORY).select(
        "match_id", *HISTORY, "prediction", *[f"p_{r}" for r in RESULTS])


def backtest(table: DataFrame, learner: Learner, n_candidates: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Would the forecasts of each year have been better than the plain rates of earlier years?

    Every year's matches are forecast by a model that was tuned and fitted on the matches of
    earlier years alone. Both errors are ranked probability scores, 0 being perfect; they are
    null for the first year.
    """
    table = persist_table(table.where("result is not null"))
    years = [r["year"] for r in table.select("year").distinct().orderBy("year").collect()]
    home, away = F.col("result") == "home", F.col("result") == "away"

    def error(p_home, p_away):
        return F.avg((F.pow(p_home - home.cast("double"), F.lit(2)) + F.pow(p_away - away.cast("double"), F.lit(2))) / 2)

    scored = None
    for year in years:
        train, test = table.where(F.col("year") < year), table.where(F.col("year") == year)
        rates = train.agg(F.count("*").alias("train_matches"), F.avg(home.cast("double")).alias("home_rate"), F.avg(away.cast("double")).alias("away_rate"))
        forecasts = _apply(_fit(learner, train, n_candidates, seed), test, ["year", "result"])
        row = forecasts.crossJoin(F.broadcast(rates)).groupBy("year", "train_matches").agg(
            F.count("*").alias("matches"), error(F.col("p_home"), F.col("p_away")).alias("rps"),
            error(F.col("home_rate"), F.col("away_rate")).alias("baseline_rps"))
        scored = row if scored is None else scored.unionByName(row)
    if scored is None:
        return table.sparkSession.createDataFrame([], "year string, matches long, train_matches long, rps double, baseline_rps double")
    known = F.col("train_matches") > 0
    return scored.select("year", "matches", "train_matches", F.when(known, F.col("rps")).alias("rps"), F.when(known, F.col("baseline_rps")).alias("baseline_rps"))
