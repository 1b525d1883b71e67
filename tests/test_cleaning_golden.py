"""Flattening and cleaning of nested feed rows built by the test.

The feed rows below are made up for the test; only the fields each case
needs are filled.
"""

from __future__ import annotations

import json

from matchlab.operators.cleaning import compile_events, compile_matches, shot_context
from matchlab.operators.metrics import successful_passes
from matchlab.operators.possession import make_features
from matchlab.sources.schemas import DDL


def _frame(spark, name, rows):
    lines = spark.sparkContext.parallelize([json.dumps(r) for r in rows])
    return spark.read.schema(DDL[name]).json(lines)


def _match(mid, home_managers, away_managers, updated="2024-01-01T00:00:00Z", **kw):
    return {"match_id": mid, "last_updated": updated, "match_status": kw.get("status", "available"),
            "home_score": kw.get("hs", 1), "away_score": kw.get("as_", 0),
            "competition": {"competition_id": 1, "competition_name": "League"},
            "season": {"season_id": 1},
            "home_team": {"home_team_name": "H", "home_team_gender": "male", "managers": home_managers},
            "away_team": {"away_team_name": "A", "away_team_gender": "male", "managers": away_managers}}


def test_managers_expand_side_by_side(spark):
    h1, h2, a1 = {"id": 1, "name": "h1"}, {"id": 2, "name": "h2"}, {"id": 3, "name": "a1"}
    rows = [_match(1, [h1], None), _match(2, None, None), _match(3, [h1, h2], [a1]),
            _match(4, [h1], []),
            # An older version of match 3 loses to the newer one.
            _match(3, [], [], updated="2023-01-01T00:00:00Z", status="processing")]
    got = sorted((r["match_id"], r["manager_row"], r["home_manager_name"], r["away_manager_name"],
                  r["match_status"]) for r in compile_matches(_frame(spark, "matches", rows)).collect())
    assert got == [(1, 0, "h1", None, "available"), (2, 0, None, None, "available"),
                   (3, 0, "h1", "a1", "available"), (3, 1, "h2", "a1", "available"),
                   (4, 0, "h1", None, "available")]


def _event(eid, idx, period, ts, **extra):
    base = {"id": eid, "match_id": 1, "index": idx, "period": period, "timestamp": ts, "possession": 1,
            "type": {"name": "Pass"}, "team": {"id": 1, "name": "H"},
            "possession_team": {"id": 1, "name": "H"}, "play_pattern": {"name": "Regular Play"}}
    base.update(extra)
    return base


def test_clock_end_locations_and_null_sentinel(spark):
    events = [
        _event("e1", 1, 1, "00:00:01.000", carry={"end_location": [10.0, 20.0]}),
        _event("e2", 2, 1, "00:46:10.500", goalkeeper={"end_location": [10.0, 20.0, 3.0]}),
        _event("e3", 3, 2, "00:00:02.000", carry={"end_location": []},
               type={"name": "NULL"}, team={"id": 1, "name": "null"}),
        _event("e3", 3, 2, "00:00:02.000", carry={"end_location": []},
               type={"name": "NULL"}, team={"id": 1, "name": "null"}),  # a re-delivered copy
        _event("e4", 4, 2, None),
    ]
    matches = _frame(spark, "matches", [_match(1, None, None)])
    got = {r["id"]: r for r in compile_events(_frame(spark, "match_events", events), matches).collect()}
    assert sorted(got) == ["e1", "e2", "e3", "e4"]
    assert got["e3"]["elapsed_time"] == 2772.5
    assert got["e4"]["elapsed_time"] is None
    assert (got["e1"]["carry_end_x"], got["e1"]["carry_end_y"]) == (10.0, 20.0)
    assert (got["e2"]["goalkeeper_end_x"], got["e2"]["goalkeeper_end_y"]) == (10.0, 3.0)
    assert (got["e3"]["carry_end_x"], got["e3"]["carry_end_y"]) == (None, None)
    assert got["e3"]["type_name"] is None and got["e3"]["team_name"] == "null"
    assert got["e2"]["time_in_poss"] == 2769.5


def test_events_are_shuffled_once_and_unused_columns_not_read(spark):
    """Copies of one event, delivered in several files, leave one row."""
    events = _frame(spark, "match_events", [_event("e1", 1, 1, "00:00:01.000"),
                                            _event("e2", 1, 1, "00:00:02.000")] * 50).repartition(7)
    flat = compile_events(events, _frame(spark, "matches", [_match(1, None, None)]))
    assert sorted(r["id"] for r in flat.collect()) == ["e1", "e2"]
    plan = make_features(flat)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(match_id") <= 2  # events, and matches if not broadcast
    assert [r["passes"] for r in successful_passes(flat).collect()] == [2]
    assert "end_location" not in successful_passes(flat)._jdf.queryExecution().optimizedPlan().toString()


def test_shot_geometry(spark):
    frame = [{"location": [111.0, 39.0], "teammate": False, "position": {"name": "Centre Back"}},
             {"location": [119.0, 40.0], "teammate": False, "position": {"name": "Goalkeeper"}},
             {"location": [109.0, 35.0], "teammate": True, "position": {"name": "Striker"}}]
    events = [_event("s1", 1, 1, "00:00:01.000", type={"name": "Shot"}, location=[108.0, 35.0],
                     shot={"outcome": {"name": "Goal"}, "freeze_frame": frame})]
    matches = _frame(spark, "matches", [_match(1, None, None)])
    r = shot_context(_frame(spark, "match_events", events), matches).collect()[0]
    assert r["distance"] == 13.0 and r["nearest_opponent"] == 5.0
    assert (r["keeper_x"], r["keeper_y"]) == (119.0, 40.0)
