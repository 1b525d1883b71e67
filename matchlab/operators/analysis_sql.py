"""Analyses of results restated in plain SQL (DuckDB dialect), for testing."""

from __future__ import annotations

from .metrics import METRIC_COLUMNS
from .reference_sql import CLASSIFICATION_INPUT_SQL, COMPILE_EVENTS_SQL, COMPILE_MATCHES_SQL, LATEST_MATCHES_CTE, PHASE_TABLE_SQL

_DIFFERENCES = " UNION ALL ".join(
    f"SELECT match_id, team_name, result, '{m}' AS metric, {m}_team::DOUBLE AS own, {m}_adv::DOUBLE AS other FROM model" for m in METRIC_COLUMNS)

WINNING_FACTORS_SQL = f"""WITH model AS ({CLASSIFICATION_INPUT_SQL}), pairs AS ({_DIFFERENCES}),
won AS (SELECT metric, own, other FROM pairs WHERE result = 'win' AND own IS NOT NULL AND other IS NOT NULL)
SELECT m.metric, count(own) AS matches,
  avg(CASE WHEN own > other THEN 1.0 WHEN own = other THEN 0.5 WHEN own < other THEN 0.0 END) AS winner_higher,
  avg(own - other) AS mean_difference, avg(own - other) / nullif(stddev_samp(own - other), 0) AS effect_size
FROM (SELECT unnest({list(METRIC_COLUMNS)}) AS metric) m LEFT JOIN won USING (metric) GROUP BY m.metric"""

WINNING_COMBINATIONS_SQL = f"""WITH model AS ({CLASSIFICATION_INPUT_SQL}), pairs AS ({_DIFFERENCES}),
held AS (
  SELECT match_id, team_name, result, metric, metric || CASE WHEN own > other THEN ' higher' ELSE ' lower' END AS condition
  FROM pairs WHERE result IS NOT NULL AND abs(own - other) > 1e-9
), combinations AS (
  SELECT [condition] AS cs, result FROM held
  UNION ALL
  SELECT [a.condition, b.condition], a.result FROM held a JOIN held b
    ON a.match_id = b.match_id AND a.team_name = b.team_name AND a.metric < b.metric
  UNION ALL
  SELECT [a.condition, b.condition, c.condition], a.result FROM held a
    JOIN held b ON a.match_id = b.match_id AND a.team_name = b.team_name AND a.metric < b.metric
    JOIN held c ON a.match_id = c.match_id AND a.team_name = c.team_name AND b.metric < c.metric
), counted AS (
  SELECT cs, count(*) AS sides, count(*) FILTER (result = 'win') AS wins FROM combinations GROUP BY cs
), fewer AS (
  SELECT k.cs, max(p.wins / p.sides) AS rate FROM counted k JOIN counted p ON len(p.cs) = len(k.cs) - 1 AND list_has_all(k.cs, p.cs) GROUP BY k.cs
)
SELECT array_to_string(cs, ', ') AS conditions, sides, wins, wins / sides AS win_rate,
  wins / sides - coalesce(rate, (SELECT count(*) FILTER (result = 'win') / count(*) FROM model WHERE result IS NOT NULL)) AS gain
FROM counted LEFT JOIN fewer USING (cs)"""

HOME_ADVANTAGE_SQL = f"""SELECT competition_competition_name AS competition_name,
  coalesce(competition_competition_name LIKE '%World Cup', false) AS neutral, count(*) AS matches,
  count(*) FILTER (home_score > away_score) AS home_wins, count(*) FILTER (home_score = away_score) AS draws,
  count(*) FILTER (home_score < away_score) AS away_wins, avg(home_score - away_score) AS mean_goal_difference
FROM ({COMPILE_MATCHES_SQL}) WHERE manager_row = 0 AND home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY ALL"""

# Each side's goals are spread shot by shot; the two spreads are then set against each other.
DESERVED_RESULTS_SQL = f"""WITH RECURSIVE {LATEST_MATCHES_CTE}, sides AS (
  SELECT match_id, 'home' AS side, home_team['home_team_id'] AS team FROM latest
  UNION ALL SELECT match_id, 'away', away_team['away_team_id'] FROM latest
), chances AS (
  SELECT DISTINCT match_id, id, team['id'] AS team, shot['expected_goals'] AS chance FROM match_events
  WHERE "type"['name'] = 'Shot' AND shot['expected_goals'] BETWEEN 0 AND 1
), shots AS (
  SELECT match_id, side, chance, row_number() OVER (PARTITION BY match_id, side ORDER BY id) AS k FROM sides JOIN chances USING (match_id, team)
), spread AS (
  SELECT match_id, side, 0::BIGINT AS k, 0 AS goals, 1::DOUBLE AS p FROM sides
  UNION ALL
  SELECT d.match_id, d.side, s.k, d.goals + g, sum(d.p * CASE g WHEN 1 THEN s.chance ELSE 1 - s.chance END)
  FROM spread d JOIN shots s ON s.match_id = d.match_id AND s.side = d.side AND s.k = d.k + 1 CROSS JOIN (VALUES (0), (1)) t(g)
  GROUP BY d.match_id, d.side, s.k, d.goals + g
), final AS (
  SELECT * FROM spread QUALIFY k = max(k) OVER (PARTITION BY match_id, side)
), matched AS (
  SELECT h.match_id, coalesce(sum(h.p * a.p) FILTER (h.goals > a.goals), 0) AS p_home,
    sum(h.p * a.p) FILTER (h.goals = a.goals) AS p_draw, coalesce(sum(h.p * a.p) FILTER (h.goals < a.goals), 0) AS p_away
  FROM final h JOIN final a ON h.match_id = a.match_id AND h.side = 'home' AND a.side = 'away' GROUP BY h.match_id
), results AS (
  SELECT match_id, CASE WHEN home_score > away_score THEN 'home' WHEN home_score < away_score THEN 'away' WHEN home_score = away_score THEN 'draw' END AS result
  FROM latest
)
SELECT match_id, (SELECT coalesce(sum(chance), 0) FROM shots s WHERE s.match_id = m.match_id AND side = 'home') AS expected_home,
  (SELECT coalesce(sum(chance), 0) FROM shots s WHERE s.match_id = m.match_id AND side = 'away') AS expected_away,
  p_home, p_draw, p_away, result, CASE result WHEN 'home' THEN p_home WHEN 'draw' THEN p_draw WHEN 'away' THEN p_away END AS p_result
FROM matched m JOIN results USING (match_id) WHERE match_id IN (SELECT match_id FROM match_events)"""

GAME_STATE_METRICS_SQL = f"""WITH flat AS ({COMPILE_EVENTS_SQL}), phases AS ({PHASE_TABLE_SQL}), teams AS (
  SELECT match_id, team_id AS side FROM flat WHERE team_id IS NOT NULL
  UNION SELECT match_id, possession_team_id FROM flat WHERE possession_team_id IS NOT NULL
), goals AS (
  SELECT match_id, event_index AS scored, team_id AS scorer FROM flat WHERE type_name = 'Shot' AND shot_outcome_name = 'Goal'
), places AS (
  SELECT DISTINCT match_id, event_index AS place FROM flat
), states AS (
  SELECT match_id, side, place, CASE sign(coalesce(sum(CASE WHEN scored IS NULL THEN 0 WHEN scorer = side THEN 1 ELSE -1 END), 0))
    WHEN 1 THEN 'leading' WHEN -1 THEN 'trailing' ELSE 'level' END AS state
  FROM places JOIN teams USING (match_id) LEFT JOIN goals ON goals.match_id = places.match_id AND scored < place GROUP BY places.match_id, side, place
), acts AS (
  SELECT s.match_id, side, state, count(*) FILTER (team_id = side AND type_name = 'Shot') AS shots,
    count(*) FILTER (team_id = side AND type_name = 'Pass') AS passes, count(*) FILTER (team_id = side AND type_name = 'Foul Committed') AS fouls
  FROM states s JOIN flat f ON f.match_id = s.match_id AND f.event_index = s.place GROUP BY s.match_id, side, state
), held AS (
  SELECT s.match_id, side, state, sum(length) FILTER (possession_team_id IS NOT DISTINCT FROM side) AS own_time,
    sum(length) FILTER (possession_team_id IS DISTINCT FROM side) AS other_time,
    avg(recovery_time) FILTER (possession_team_id IS NOT DISTINCT FROM side) AS avg_recovery_time
  FROM states s JOIN phases p ON p.match_id = s.match_id AND p.first_index = s.place GROUP BY s.match_id, side, state
)
SELECT match_id, side AS team_id, state, shots, passes, fouls, coalesce(own_time, 0) AS own_time, coalesce(other_time, 0) AS other_time, avg_recovery_time
FROM acts LEFT JOIN held USING (match_id, side, state)"""

# Queries keyed by the name of the job they restate.
ANALYSIS_QUERIES_SQL = {
    "winning_factors": WINNING_FACTORS_SQL,
    "winning_combinations": WINNING_COMBINATIONS_SQL,
    "home_advantage": HOME_ADVANTAGE_SQL,
    "deserved_results": DESERVED_RESULTS_SQL,
    "game_state_metrics": GAME_STATE_METRICS_SQL,
}
