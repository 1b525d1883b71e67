"""Forecasts learn from earlier matches only and always give whole probabilities."""

from __future__ import annotations

import math
import random

import pytest

from matchlab.learning import forecast as X
from matchlab.learning.learners import classification_learners
from matchlab.operators.measures import most_probable
from matchlab.plans import models, tables

from .conftest import sf_dir


@pytest.fixture(scope="module")
def history(spark):
    """Made-up matches of four years; the side with more shots before wins, and some features are missing."""
    rng = random.Random(5)
    rows = []
    for k in range(60):
        home, away = rng.randint(0, 9), rng.randint(0, 9)
        row = dict.fromkeys(X.FEATURES, None) | {
            "match_id": k, "year": str(2000 + k // 15), "scheduled": False, "women": 0, "neutral": 0, "home_history": 1, "away_history": 1,
            "home_shots": float(home), "away_shots": float(away), "result": "home" if home > away else "away" if home < away else "draw"}
        rows.append(row)
    kinds = {"match_id": "long", "year": "string", "scheduled": "boolean", "result": "string", "home_history": "long", "away_history": "long"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'double')}" for c in [*kinds, *X.FEATURES]).replace("women double", "women int").replace("neutral double", "neutral int"))


def test_years_are_forecast_from_earlier_years(history):
    glm = classification_learners()["glm"]
    found = {r["year"]: r for r in X.backtest(history, glm, 1).collect()}
    assert sorted(found) == ["2000", "2001", "2002", "2003"]
    assert (found["2000"]["rps"], found["2000"]["baseline_rps"], found["2000"]["train_matches"]) == (None, None, 0)
    assert all(found[y]["matches"] == 15 and 0 <= found[y]["rps"] < found[y]["baseline_rps"] for y in ("2001", "2002", "2003"))
    early = {r["year"]: r for r in X.backtest(history.where("year < '2003'"), glm, 1).collect()}
    assert all(early[y] == found[y] for y in early)


@pytest.mark.parametrize("known, chances", [("false", (1 / 3, 1 / 3, 1 / 3)), ("result = 'away'", (0.0, 0.0, 1.0))])
def test_one_result_or_none_needs_no_model(history, known, chances):
    coming = history.limit(2).selectExpr("*").drop("scheduled", "result").selectExpr("*", "true as scheduled", "cast(null as string) as result")
    rows = X.forecast(history.where(known).unionByName(coming), classification_learners()["glm"], 3).collect()
    assert len(rows) == 2 and all((r["p_home"], r["p_draw"], r["p_away"]) == chances for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_scheduled_match_is_forecast(spark, folder):
    latest = tables.latest_matches(spark, sf_dir(folder)).where("match_status = 'scheduled'")
    found = models.match_forecast(spark, sf_dir(folder), n_candidates=1)
    rows = found.withColumn("expected", most_probable(X.RESULTS)).collect()
    assert sorted(r["match_id"] for r in rows) == sorted(r["match_id"] for r in latest.collect()) != []
    for r in rows:
        assert math.isclose(r["p_home"] + r["p_draw"] + r["p_away"], 1, abs_tol=1e-9) and r["prediction"] == r["expected"]
