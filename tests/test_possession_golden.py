"""Possession features and team metrics on two small hand-built matches.

The rows are made up for the test. They cover tied clock times, a missing
player, two feed possessions inside one phase, an opponent event inside a
spell, one player on both sides of half time and a team that never has the
ball.
"""

from __future__ import annotations

import math

import pytest

from matchlab.operators.cleaning import FLAT_EVENT_COLUMNS
from matchlab.operators.metrics import METRIC_COLUMNS, team_metrics
from matchlab.operators.possession import add_possession_features

TEAMS = {"A": 1, "B": 2, "C": 3, "D": 4}

# match, index, period, possession, team with the ball, acting team, player,
# type, detail, elapsed seconds, then the expected possession clock, phase,
# phase length, recovery, total, previous own total, rate, spell, spell length.
GOLDEN = [
    (1, 1, 1, 1, "A", "A", None, "Half Start", None, 0, 0, 1, 10, 0, 0, 0, None, 1, 0),
    (1, 2, 1, 1, "A", "B", None, "Half Start", None, 0, 0, 1, 10, 0, 0, 0, None, None, None),
    (1, 3, 1, 2, "A", "A", 11, "Pass", None, 1, 0, 1, 10, 0, 0, 0, None, 2, 0),
    (1, 4, 1, 2, "A", "A", 12, "Ball Receipt*", None, 3, 2, 1, 10, 0, 0, 0, 1, 3, 7),
    (1, 5, 1, 2, "A", "B", 21, "Pressure", None, 4, 3, 1, 10, 0, 0, 0, 1, None, None),
    (1, 6, 1, 2, "A", "A", 12, "Shot", "Goal", 10, 9, 1, 10, 0, 0, 0, 1, 3, 7),
    (1, 7, 1, 3, "B", "B", 21, "Pass", None, 12, 0, 2, 6, 10, 10, 0, 0, 4, 0),
    (1, 8, 1, 3, "B", "B", 22, "Ball Receipt*", None, 14, 2, 2, 6, 10, 10, 0, 0.166667, 5, 0),
    (1, 9, 1, 3, "B", "A", 11, "Foul Committed", "Red Card", 18, 6, 2, 6, 10, 10, 0, 0.375, None, None),
    (1, 10, 1, 4, "A", "A", 12, "Pass", "Corner", 20, 0, 3, 4, 6, 16, 10, 0.625, 6, 4),
    (1, 11, 1, 4, "A", "A", 12, "Shot", None, 24, 4, 3, 4, 6, 16, 10, 0.7, 6, 4),
    (1, 12, 2, 5, "A", "A", 12, "Pass", None, 30, 0, 4, 2, 0, 20, 14, 0.7, 7, 0),
    (1, 13, 2, 5, "A", "A", 13, "Ball Receipt*", None, 32, 2, 4, 2, 0, 20, 14, 0.727273, 8, 0),
    (1, 14, 2, 6, "B", "B", 22, "Pass", None, 35, 0, 5, 5, 2, 22, 6, 0.272727, 9, 5),
    (1, 15, 2, 6, "B", "B", 22, "Bad Behaviour", "Second Yellow", 40, 5, 5, 5, 2, 22, 6, 0.407407, 9, 5),
    (2, 1, 1, 1, "C", "C", 31, "Pass", None, 0, 0, 1, 5, 0, 0, 0, None, 1, 0),
    (2, 2, 1, 1, "C", "D", 41, "Foul Committed", "Yellow Card", 5, 5, 1, 5, 0, 0, 0, 1, None, None),
]

EXPECTED_METRICS = {
    (1, "A"): (2, 1.833333, 2, 1, 3, 0.666667, 1, 1, 0.732468),
    (1, "B"): (6, 1.666667, 0, 1, 2, 0.5, 0, 0, 0.369360),
    (2, "C"): (0, 0, 0, 0, 1, 0, 0, 0, None),
    (2, "D"): (None, None, 0, 0, 0, None, 0, 1, 1),
}


def _flat_rows():
    rows = []
    for (m, idx, period, poss, ball, team, player, typ, detail, t, tip, *_rest) in GOLDEN:
        row = dict.fromkeys(FLAT_EVENT_COLUMNS)
        row.update(id=f"{m}-{idx}", match_id=m, event_index=idx, period=period, possession=poss,
                   possession_team_id=TEAMS[ball], possession_team_name=ball,
                   team_id=TEAMS[team], team_name=team,
                   player_id=None if player is None else player + 100 * m,
                   type_name=typ, elapsed_time=float(t), time_in_poss=float(tip))
        if typ == "Pass" and detail:
            row["pass_type_name"] = detail
        elif typ == "Shot":
            row["shot_outcome_name"] = detail
        elif typ == "Foul Committed":
            row["foul_committed_card_name"] = detail
        elif typ == "Bad Behaviour":
            row["bad_behaviour_card_name"] = detail
        rows.append(tuple(row[c] for c in FLAT_EVENT_COLUMNS))
    return rows


SCHEMA = ", ".join(
    f"{c} {'bigint' if c in ('match_id', 'event_index', 'period', 'possession', 'possession_team_id', 'team_id', 'player_id') else 'double' if c.endswith(('_x', '_y')) or c in ('elapsed_time', 'time_in_poss') else 'string'}"
    for c in FLAT_EVENT_COLUMNS)


@pytest.fixture(scope="module")
def featured(spark):
    flat = spark.createDataFrame(_flat_rows(), SCHEMA)
    # Shuffle the physical order: features must follow event_index, not file order.
    return add_possession_features(flat.orderBy("player_id", "type_name").repartition(3))


def _close(got, want, tol=1e-6):
    if want is None:
        return got is None
    return got is not None and math.isclose(got, want, abs_tol=tol)


def test_features_match_golden_values(featured):
    got = {(r["match_id"], r["event_index"]): r for r in featured.collect()}
    assert len(got) == len(GOLDEN)
    for (m, idx, *_x, phase, d, rec, total, prev, rate, spell, spell_len) in GOLDEN:
        r = got[(m, idx)]
        assert r["offensive_phase"] == phase, (m, idx)
        assert _close(r["time_in_offensive_phase"], d)
        assert _close(r["time_in_last_defensive_phase"], rec)
        assert _close(r["total_possession_time"], total)
        assert _close(r["time_in_previous_offensive_phases"], prev)
        assert _close(r["possession_rate"], rate), (m, idx, r["possession_rate"], rate)
        assert r["player_possession"] == spell, (m, idx)
        assert _close(r["player_possession_time"], spell_len)


def test_team_metrics_match_golden_values(featured):
    got = {(r["match_id"], r["team_name"]): r for r in team_metrics(featured).collect()}
    assert set(got) == set(EXPECTED_METRICS)
    for key, want in EXPECTED_METRICS.items():
        for name, value in zip(METRIC_COLUMNS, want):
            assert _close(got[key][name], value), (key, name, got[key][name], value)
