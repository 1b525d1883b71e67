"""Analyses of results against their SQL, and ratings and passing networks against numpy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.operators.analysis_sql import ANALYSIS_QUERIES_SQL
from matchlab.operators.factors import winning_factors
from matchlab.operators.metrics import METRIC_COLUMNS
from matchlab.plans import tables

from .conftest import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark, sf_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ANALYSIS_QUERIES_SQL))
def test_analysis_matches_sql(spark, folder, name):
    found = getattr(tables, name)(spark, sf_dir(folder))
    expected = rows_of_duck(duck_connection(sf_dir(folder)), ANALYSIS_QUERIES_SQL[name], found.columns, digits=7)
    assert expected
    assert_same_rows(rows_of_spark(found, digits=7), expected, rel=1e-6)


def test_factors_have_all_rows_without_any_match(spark):
    empty = tables.classification_input(spark, sf_dir("sf0.001")).where("false")
    rows = winning_factors(empty).collect()
    assert [r["metric"] for r in rows] == METRIC_COLUMNS
    assert all(tuple(r)[1:] == (0, None, None, None) for r in rows)


def test_another_neutral_rule_moves_matches_but_keeps_totals(spark):
    folder = sf_dir("sf0.01")
    chosen = F.col("match_id") % 2 == 0
    by_default = tables.home_advantage(spark, folder).groupBy("competition_name").agg(F.sum("matches")).collect()
    by_rule = tables.home_advantage(spark, folder, chosen)
    assert Counter(map(tuple, by_default)) == Counter(map(tuple, by_rule.groupBy("competition_name").agg(F.sum("matches")).collect()))
    assert {r["neutral"] for r in by_rule.collect()} == {False, True}
    flags = tables.classification_input(spark, folder, chosen).groupBy("match_id").agg(F.sum("home").alias("home")).collect()
    assert flags and all(r["home"] == r["match_id"] % 2 for r in flags)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ratings_are_the_penalised_least_squares_fit(spark, folder):
    games = [r for r in tables.latest_matches(spark, sf_dir(folder)).select(
        F.col("home_team.home_team_id").alias("home"), F.col("away_team.away_team_id").alias("away"), "home_score", "away_score",
        F.coalesce(~F.col("competition.competition_name").endswith("World Cup"), F.lit(True)).alias("venue")).collect()
        if None not in (r["home"], r["away"], r["home_score"], r["away_score"]) and r["home"] != r["away"]]
    teams = sorted({t for r in games for t in (r["home"], r["away"])})
    place = {t: i for i, t in enumerate(teams)}
    design = np.zeros((len(games) + len(teams), len(teams) + 1))
    design[len(games):, :-1] = np.eye(len(teams))
    for i, r in enumerate(games):
        design[i, place[r["home"]]], design[i, place[r["away"]]], design[i, -1] = 1, -1, r["venue"]
    gaps = [r["home_score"] - r["away_score"] for r in games] + [0] * len(teams)
    best = np.linalg.lstsq(design, np.array(gaps, float), rcond=None)[0]
    found = {r["team_id"]: r for r in tables.team_ratings(spark, sf_dir(folder)).collect()}
    assert sorted(found) == teams
    for t, row in found.items():
        met = [r["away"] if r["home"] == t else r["home"] for r in games if t in (r["home"], r["away"])]
        assert row["matches"] == len(met)
        assert math.isclose(row["rating"], best[place[t]], abs_tol=1e-8)
        assert math.isclose(row["home_advantage"], best[-1], abs_tol=1e-8)
        assert math.isclose(row["opposition"], np.mean([best[place[o]] for o in met]), abs_tol=1e-8)


@pytest.mark.parametrize("folder", FOLDERS)
def test_centrality_follows_the_passes(spark, folder):
    con = duck_connection(sf_dir(folder))
    passes = con.execute("""SELECT match_id, team['id'], player['id'], pass['recipient']['id'] FROM (
        SELECT DISTINCT ON (id) * FROM match_events) WHERE "type"['name'] = 'Pass' AND team['id'] IS NOT NULL
        AND player['id'] <> pass['recipient']['id'] AND coalesce(pass['outcome']['name'], 'NULL') = 'NULL'
        AND match_id IN (SELECT match_id FROM matches)""").fetchall()
    networks: dict = {}
    for match, team, player, recipient in passes:
        networks.setdefault((match, team), Counter())[player, recipient] += 1
    found: dict = {}
    for r in tables.passing_network(spark, sf_dir(folder)).collect():
        found.setdefault((r["match_id"], r["team_id"]), {})[r["player_id"]] = (r["made"], r["received"], r["centrality"])
    assert found.keys() == networks.keys() and networks
    for key, pairs in networks.items():
        players = {p for pair in pairs for p in pair}
        made, received = Counter(), Counter()
        for (a, b), n in pairs.items():
            made[a] += n
            received[b] += n
        c = dict.fromkeys(players, 1 / len(players))
        for _ in range(150):
            idle = sum(c[p] for p in players if not made[p]) / len(players)
            flow = Counter()
            for (a, b), n in pairs.items():
                flow[b] += c[a] * n / made[a]
            c = {p: 0.15 / len(players) + 0.85 * (flow[p] + idle) for p in players}
        assert found[key].keys() == players
        for p in players:
            assert found[key][p][:2] == (made[p], received[p])
            assert math.isclose(found[key][p][2], c[p], abs_tol=1e-8)
