"""The table jobs restated in plain SQL (DuckDB dialect), for testing.

Each constant is a complete query over the raw feed tables registered as
views ``competitions``, ``matches``, ``match_events`` and ``lineups``. The SQL follows a
different route from the Spark jobs on purpose: phases and spells go through
a phase table joined back, metrics through three aggregates merged by outer
joins, so agreement between the two is a real check. Times are whole
milliseconds until the final division, as in the jobs.
"""

from __future__ import annotations

_CLOCK = ("CASE WHEN regexp_matches(e.\"timestamp\", '^[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}$') THEN "
          "CAST(substr(e.\"timestamp\", 1, 2) AS BIGINT) * 3600000 "
          "+ CAST(substr(e.\"timestamp\", 4, 2) AS BIGINT) * 60000 "
          "+ CAST(substr(e.\"timestamp\", 7, 2) AS BIGINT) * 1000 "
          "+ CAST(substr(e.\"timestamp\", 10, 3) AS BIGINT) END")


def _secs(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE) / CAST(1000.0 AS DOUBLE)"


# Newest listing version per match.
LATEST_MATCHES_CTE = """
latest AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) AS _rn
    FROM matches m WHERE match_id IS NOT NULL) WHERE _rn = 1
)"""

# Flat events of listed matches, copies removed, with clocks in milliseconds.
FLAT_EVENTS_CTE = f"""
flat0 AS (
  SELECT DISTINCT
    nullif(e.id, 'NULL') AS id, e.match_id, e."index" AS event_index, e.period, e.possession,
    e.possession_team['id'] AS possession_team_id,
    nullif(e.possession_team['name'], 'NULL') AS possession_team_name,
    e.team['id'] AS team_id, nullif(e.team['name'], 'NULL') AS team_name,
    e.player['id'] AS player_id,
    nullif(e."type"['name'], 'NULL') AS type_name,
    nullif(e."pass"['type']['name'], 'NULL') AS pass_type_name,
    nullif(e.shot['outcome']['name'], 'NULL') AS shot_outcome_name,
    nullif(e.foul_committed['card']['name'], 'NULL') AS foul_committed_card_name,
    nullif(e.bad_behaviour['card']['name'], 'NULL') AS bad_behaviour_card_name,
    {_CLOCK} AS clock_ms,
    e.location[1] AS location_x, e.location[2] AS location_y,
    e."pass"['end_location'][1] AS pass_end_x, e."pass"['end_location'][2] AS pass_end_y,
    e.carry['end_location'][1] AS carry_end_x, e.carry['end_location'][-1] AS carry_end_y,
    e.goalkeeper['end_location'][1] AS goalkeeper_end_x,
    e.goalkeeper['end_location'][-1] AS goalkeeper_end_y
  FROM match_events e
  WHERE e.match_id IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
),
period_ends AS (
  SELECT match_id, period, max(clock_ms) AS period_end FROM flat0 GROUP BY match_id, period
),
offsets AS (
  SELECT a.match_id, a.period, coalesce(sum(coalesce(b.period_end, 0)), 0) AS offset_ms
  FROM period_ends a LEFT JOIN period_ends b ON a.match_id = b.match_id AND b.period < a.period
  GROUP BY a.match_id, a.period
),
flat1 AS (
  SELECT f.*, f.clock_ms + o.offset_ms AS elapsed_ms
  FROM flat0 f JOIN offsets o ON f.match_id = o.match_id AND f.period = o.period
),
flat AS (
  SELECT *, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY match_id, possession) AS poss_ms
  FROM flat1
)"""

_FLAT_SELECT = f"""
  id, match_id, event_index, period, possession, possession_team_id, possession_team_name,
  team_id, team_name, player_id, type_name, pass_type_name, shot_outcome_name,
  foul_committed_card_name, bad_behaviour_card_name,
  {_secs('elapsed_ms')} AS elapsed_time, {_secs('poss_ms')} AS time_in_poss,
  location_x, location_y, pass_end_x, pass_end_y, carry_end_x, carry_end_y,
  goalkeeper_end_x, goalkeeper_end_y"""

COMPILE_EVENTS_SQL = f"WITH {FLAT_EVENTS_CTE}\nSELECT {_FLAT_SELECT}\nFROM flat"

# Possession features through a phase table joined back to the events.
FEATURED_CTE = FLAT_EVENTS_CTE + """,
ph0 AS (
  SELECT *,
    CASE WHEN lag(event_index) OVER w IS NULL
           OR period IS DISTINCT FROM lag(period) OVER w
           OR possession_team_id IS DISTINCT FROM lag(possession_team_id) OVER w
         THEN 1 ELSE 0 END AS phase_start_flag,
    coalesce(team_id = possession_team_id, false) AS own
  FROM flat WINDOW w AS (PARTITION BY match_id ORDER BY event_index, id)
),
ph1 AS (
  SELECT *, sum(phase_start_flag) OVER (PARTITION BY match_id ORDER BY event_index, id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS offensive_phase
  FROM ph0
),
sp0 AS (
  SELECT *,
    CASE WHEN own AND (lag(event_index) OVER wo IS NULL
                       OR offensive_phase IS DISTINCT FROM lag(offensive_phase) OVER wo
                       OR player_id IS DISTINCT FROM lag(player_id) OVER wo)
         THEN 1 ELSE 0 END AS spell_start_flag
  FROM ph1 WINDOW wo AS (PARTITION BY match_id, own ORDER BY event_index, id)
),
sp1 AS (
  SELECT *, CASE WHEN own THEN sum(spell_start_flag) OVER (
                PARTITION BY match_id ORDER BY event_index, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS player_possession
  FROM sp0
),
phases0 AS (
  SELECT match_id, offensive_phase, any_value(period) AS period,
         any_value(possession_team_id) AS possession_team_id,
         max(elapsed_ms) - min(elapsed_ms) AS d
  FROM sp1 GROUP BY match_id, offensive_phase
),
phases AS (
  SELECT *,
    CASE WHEN lag(offensive_phase) OVER wp IS NOT NULL AND lag(period) OVER wp = period
         THEN lag(d) OVER wp ELSE 0 END AS last_def_ms,
    coalesce(sum(d) OVER (PARTITION BY match_id ORDER BY offensive_phase
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS total_ms,
    coalesce(sum(d) OVER (PARTITION BY match_id, possession_team_id ORDER BY offensive_phase
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_team_ms
  FROM phases0 WINDOW wp AS (PARTITION BY match_id ORDER BY offensive_phase)
),
feat AS (
  SELECT s.*, p.d, p.last_def_ms, p.total_ms, p.prev_team_ms,
    CASE WHEN s.own THEN max(s.elapsed_ms) OVER (PARTITION BY s.match_id, s.player_possession)
                       - min(s.elapsed_ms) OVER (PARTITION BY s.match_id, s.player_possession) END AS spell_ms
  FROM sp1 s JOIN phases p ON s.match_id = p.match_id AND s.offensive_phase = p.offensive_phase
),
featured AS (
  SELECT *,
    CASE WHEN total_ms + poss_ms <> 0
         THEN CAST(prev_team_ms + poss_ms AS DOUBLE) / CAST(total_ms + poss_ms AS DOUBLE) END AS possession_rate
  FROM feat
)"""

MAKE_FEATURES_SQL = f"""WITH {FEATURED_CTE}
SELECT id, match_id, event_index, offensive_phase,
  {_secs('d')} AS time_in_offensive_phase,
  {_secs('last_def_ms')} AS time_in_last_defensive_phase,
  {_secs('total_ms')} AS total_possession_time,
  {_secs('prev_team_ms')} AS time_in_previous_offensive_phases,
  possession_rate, player_possession,
  {_secs('spell_ms')} AS player_possession_time
FROM featured"""

# Metrics: acting-team counts, spell means and recovery means, merged by outer joins.
METRICS_CTE = FEATURED_CTE + """,
acting AS (
  SELECT match_id, team_name,
    count(*) FILTER (WHERE type_name = 'Shot') AS shots,
    count(*) FILTER (WHERE foul_committed_card_name IN ('Red Card', 'Second Yellow'))
      + count(*) FILTER (WHERE bad_behaviour_card_name IN ('Red Card', 'Second Yellow')) AS expulsions,
    count(*) FILTER (WHERE type_name = 'Pass') AS passes,
    count(*) FILTER (WHERE type_name = 'Ball Receipt*') AS successful_passes,
    count(*) FILTER (WHERE pass_type_name = 'Corner') AS corners,
    count(*) FILTER (WHERE type_name = 'Foul Committed') AS fouls,
    avg(possession_rate) AS avg_team_possession
  FROM featured WHERE team_name IS NOT NULL GROUP BY match_id, team_name
),
spell_means AS (
  SELECT match_id, team_name,
    CAST(sum(spell_ms) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * CAST(1000.0 AS DOUBLE)) AS avg_player_possession
  FROM (SELECT DISTINCT match_id, possession_team_name AS team_name, player_possession, spell_ms
        FROM featured WHERE player_possession IS NOT NULL AND spell_ms IS NOT NULL
          AND possession_team_name IS NOT NULL)
  GROUP BY match_id, team_name
),
recovery_means AS (
  SELECT match_id, team_name,
    CAST(sum(last_def_ms) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * CAST(1000.0 AS DOUBLE)) AS avg_recovery_time
  FROM (SELECT DISTINCT match_id, possession_team_name AS team_name, offensive_phase, last_def_ms
        FROM featured WHERE last_def_ms IS NOT NULL AND possession_team_name IS NOT NULL)
  GROUP BY match_id, team_name
),
team_keys AS (
  SELECT match_id, team_name FROM featured WHERE team_name IS NOT NULL
  UNION
  SELECT match_id, possession_team_name FROM featured WHERE possession_team_name IS NOT NULL
),
metrics_all AS (
  SELECT k.match_id, k.team_name, r.avg_recovery_time, s.avg_player_possession,
    a.shots, a.expulsions, a.passes, a.successful_passes,
    CASE WHEN a.passes > 0 THEN CAST(a.successful_passes AS DOUBLE) / CAST(a.passes AS DOUBLE) END
      AS passes_success_rate,
    a.corners, a.fouls, a.avg_team_possession
  FROM team_keys k
  LEFT JOIN acting a ON a.match_id = k.match_id AND a.team_name = k.team_name
  LEFT JOIN spell_means s ON s.match_id = k.match_id AND s.team_name = k.team_name
  LEFT JOIN recovery_means r ON r.match_id = k.match_id AND r.team_name = k.team_name
)"""

_METRICS = ("avg_recovery_time, avg_player_possession, shots, expulsions, passes, "
            "passes_success_rate, corners, fouls, avg_team_possession")
_METRIC_LIST = [m.strip() for m in _METRICS.split(",")]

TEAM_METRICS_SQL = f"WITH {METRICS_CTE}\nSELECT match_id, team_name, {_METRICS} FROM metrics_all"

_SIDES_CTE = LATEST_MATCHES_CTE + """,
sides AS (
  SELECT match_id, nullif(competition['competition_name'], 'NULL') AS competition_name, TRUE AS is_home,
    nullif(home_team['home_team_name'], 'NULL') AS team_name, nullif(away_team['away_team_name'], 'NULL') AS adv_name,
    nullif(home_team['home_team_gender'], 'NULL') AS gender, home_score AS own_score, away_score AS other_score
  FROM latest
  UNION ALL
  SELECT match_id, nullif(competition['competition_name'], 'NULL'), FALSE,
    nullif(away_team['away_team_name'], 'NULL'), nullif(home_team['home_team_name'], 'NULL'),
    nullif(away_team['away_team_gender'], 'NULL'), away_score, home_score
  FROM latest
)"""


def _model_table(target_sql: str, target_name: str) -> str:
    team_cols = ", ".join(f"t.{m} AS {m}_team" for m in _METRIC_LIST)
    adv_cols = ", ".join(f"a.{m} AS {m}_adv" for m in _METRIC_LIST)
    return f"""WITH {METRICS_CTE}, {_SIDES_CTE}
SELECT s.match_id, s.team_name,
  CASE WHEN s.gender = 'female' THEN 1 ELSE 0 END AS women,
  CASE WHEN s.is_home AND NOT coalesce(ends_with(s.competition_name, 'World Cup'), false) THEN 1 ELSE 0 END AS home,
  {target_sql} AS {target_name},
  {team_cols},
  {adv_cols}
FROM sides s
JOIN metrics_all t ON t.match_id = s.match_id AND t.team_name = s.team_name
JOIN metrics_all a ON a.match_id = s.match_id AND a.team_name = s.adv_name"""


_RESULT = ("CASE WHEN s.own_score IS NULL OR s.other_score IS NULL THEN NULL "
           "WHEN s.own_score > s.other_score THEN 'win' "
           "WHEN s.own_score < s.other_score THEN 'loss' ELSE 'draw' END")

CLASSIFICATION_INPUT_SQL = _model_table(_RESULT, "result")
REGRESSION_INPUT_SQL = _model_table("s.own_score - s.other_score", "goal_difference")

_RECEIPT_METRICS = [m if m != "passes_success_rate" else "successful_passes" for m in _METRIC_LIST]

MATCH_INPUT_SQL = f"""WITH {METRICS_CTE}, {LATEST_MATCHES_CTE}
SELECT l.match_id,
  CASE WHEN l.home_score IS NULL OR l.away_score IS NULL THEN NULL
       WHEN l.home_score > l.away_score THEN 'home'
       WHEN l.home_score < l.away_score THEN 'away' ELSE 'draw' END AS result,
  {", ".join(f"h.{m} AS {m}_home" for m in _RECEIPT_METRICS)},
  {", ".join(f"a.{m} AS {m}_away" for m in _RECEIPT_METRICS)}
FROM latest l
JOIN metrics_all h ON h.match_id = l.match_id AND h.team_name = nullif(l.home_team['home_team_name'], 'NULL')
JOIN metrics_all a ON a.match_id = l.match_id AND a.team_name = nullif(l.away_team['away_team_name'], 'NULL')"""

TEAM_ONLY_INPUT_SQL = f"""WITH {METRICS_CTE}, {_SIDES_CTE}
SELECT s.match_id, s.team_name,
  CASE WHEN s.is_home AND NOT coalesce(s.competition_name = 'FIFA World Cup', false) THEN 1 ELSE 0 END AS home,
  {_RESULT} AS result,
  {", ".join(f"t.{m}" for m in _RECEIPT_METRICS)}
FROM sides s JOIN metrics_all t ON t.match_id = s.match_id AND t.team_name = s.team_name"""

WINNERS_RECOVER_FASTER_SQL = f"""WITH model AS ({CLASSIFICATION_INPUT_SQL})
SELECT result, count(*) AS sides, avg(avg_recovery_time_team) AS mean_recovery_time,
  avg(avg_team_possession_team) AS mean_team_possession, avg(shots_team) AS mean_shots
FROM model WHERE result IS NOT NULL GROUP BY result"""

COMPILE_MATCHES_SQL = f"""WITH {LATEST_MATCHES_CTE},
sized AS (
  SELECT *, coalesce(len(home_team['managers']), 0) AS nh, coalesce(len(away_team['managers']), 0) AS na
  FROM latest
),
rowsx AS (
  SELECT s.*, r.manager_row
  FROM sized s, LATERAL (SELECT CAST(unnest(range(0, greatest(s.nh, s.na, 1))) AS INTEGER) AS manager_row) r
)
SELECT match_id, manager_row, home_score, away_score, nullif(match_status, 'NULL') AS match_status,
  nullif(competition['competition_name'], 'NULL') AS competition_competition_name,
  nullif(home_team['home_team_name'], 'NULL') AS home_team_home_team_name,
  nullif(home_team['home_team_gender'], 'NULL') AS home_team_home_team_gender,
  nullif(away_team['away_team_name'], 'NULL') AS away_team_away_team_name,
  nullif(away_team['away_team_gender'], 'NULL') AS away_team_away_team_gender,
  (CASE WHEN nh = 1 THEN home_team['managers'][1] ELSE home_team['managers'][manager_row + 1] END)['id'] AS home_manager_id,
  nullif((CASE WHEN nh = 1 THEN home_team['managers'][1] ELSE home_team['managers'][manager_row + 1] END)['name'], 'NULL') AS home_manager_name,
  (CASE WHEN na = 1 THEN away_team['managers'][1] ELSE away_team['managers'][manager_row + 1] END)['id'] AS away_manager_id,
  nullif((CASE WHEN na = 1 THEN away_team['managers'][1] ELSE away_team['managers'][manager_row + 1] END)['name'], 'NULL') AS away_manager_name
FROM rowsx"""

POSSESSION_EVENTS_SQL = f"""WITH {FEATURED_CTE}
SELECT id, match_id, event_index, type_name, {_secs('last_def_ms')} AS time_in_last_defensive_phase,
  possession_rate
FROM featured WHERE team_id = possession_team_id"""

SHOT_EVENTS_SQL = f"""WITH {FEATURED_CTE}
SELECT id, match_id, team_name, CASE WHEN shot_outcome_name = 'Goal' THEN 1 ELSE 0 END AS is_goal,
  {_secs('last_def_ms')} AS recovery_time
FROM featured WHERE type_name = 'Shot'"""

PHASE_TABLE_SQL = f"""WITH {FEATURED_CTE}
SELECT match_id, offensive_phase, any_value(period) AS period,
  any_value(possession_team_id) AS possession_team_id, any_value(possession_team_name) AS possession_team_name,
  min(event_index) AS first_index, max(event_index) AS last_index, count(*) AS events,
  {_secs('any_value(d)')} AS length, {_secs('any_value(last_def_ms)')} AS recovery_time
FROM featured GROUP BY match_id, offensive_phase"""

PLAYER_SPELLS_SQL = f"""WITH {FEATURED_CTE}
SELECT match_id, player_possession, any_value(offensive_phase) AS offensive_phase,
  any_value(possession_team_name) AS possession_team_name, any_value(player_id) AS player_id,
  count(*) AS events, min(event_index) AS first_index, max(event_index) AS last_index,
  {_secs('any_value(spell_ms)')} AS length
FROM featured WHERE player_possession IS NOT NULL GROUP BY match_id, player_possession"""

FIRST_PHASE_PER_PERIOD_SQL = f"""WITH {FEATURED_CTE},
firsts AS (SELECT match_id, period, min(offensive_phase) AS first_phase FROM featured GROUP BY match_id, period)
SELECT f.match_id, f.period, f.first_phase,
  (SELECT count(*) FROM featured e WHERE e.match_id = f.match_id AND e.offensive_phase = f.first_phase) AS events
FROM firsts f"""

SUCCESSFUL_PASSES_SQL = f"""WITH {FLAT_EVENTS_CTE}
SELECT match_id, team_name,
  count(*) FILTER (WHERE type_name = 'Ball Receipt*') AS successful_passes,
  count(*) FILTER (WHERE type_name = 'Pass') AS passes
FROM flat WHERE team_name IS NOT NULL GROUP BY match_id, team_name"""

MATCH_GOALS_CHECK_SQL = f"""WITH {FLAT_EVENTS_CTE}, {LATEST_MATCHES_CTE},
ev AS (SELECT match_id, count(*) AS n FROM flat GROUP BY match_id),
goals AS (
  SELECT match_id, team_id, count(*) AS g FROM flat
  WHERE type_name = 'Shot' AND shot_outcome_name = 'Goal' GROUP BY match_id, team_id
),
joined AS (
  SELECT coalesce(l.match_id, ev.match_id) AS match_id, l.home_score, l.away_score,
    l.match_id IS NOT NULL AS listed, ev.n,
    CASE WHEN ev.n IS NOT NULL THEN coalesce((SELECT g FROM goals WHERE goals.match_id = ev.match_id
         AND goals.team_id = l.home_team['home_team_id']), 0) END AS event_home_goals,
    CASE WHEN ev.n IS NOT NULL THEN coalesce((SELECT g FROM goals WHERE goals.match_id = ev.match_id
         AND goals.team_id = l.away_team['away_team_id']), 0) END AS event_away_goals
  FROM latest l FULL OUTER JOIN ev ON l.match_id = ev.match_id
)
SELECT match_id, home_score, away_score, event_home_goals, event_away_goals,
  CASE WHEN n IS NULL THEN 'missing_events' WHEN NOT listed THEN 'unlisted'
       WHEN home_score IS NULL OR away_score IS NULL OR home_score <> event_home_goals
            OR away_score <> event_away_goals THEN 'mismatch' ELSE 'ok' END AS status
FROM joined"""

EVENT_QUARANTINE_SQL = """WITH d AS (SELECT DISTINCT id, match_id, "index", period, "timestamp" FROM match_events),
q AS (
  SELECT id, match_id, "index",
    CASE WHEN match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL) THEN 'unlisted_match'
         WHEN count(*) OVER (PARTITION BY match_id, "index") > 1 THEN 'duplicate_index'
         WHEN period IS NULL OR period NOT IN (1, 2) THEN 'bad_period'
         WHEN "timestamp" IS NULL OR NOT regexp_matches("timestamp", '^[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}$')
           THEN 'bad_clock' END AS reason
  FROM d
)
SELECT id, match_id, "index", reason FROM q WHERE reason IS NOT NULL"""

READ_COMPETITIONS_SQL = """WITH c AS (
  SELECT DISTINCT ON (competition_id, season_id) * FROM competitions
),
n AS (
  SELECT competition['competition_id'] AS competition_id, season['season_id'] AS season_id,
    count(DISTINCT match_id) AS matches
  FROM matches GROUP BY 1, 2
)
SELECT c.competition_id, c.season_id, nullif(c.competition_name, 'NULL') AS competition_name,
  nullif(c.season_name, 'NULL') AS season_name, nullif(c.competition_gender, 'NULL') AS competition_gender,
  c.competition_international, coalesce(n.matches, 0) AS matches
FROM c LEFT JOIN n ON c.competition_id = n.competition_id AND c.season_id = n.season_id"""

EVENTS_FOR_COMPETITIONS_SQL = f"""WITH {FLAT_EVENTS_CTE}, {LATEST_MATCHES_CTE},
chosen AS (
  SELECT l.match_id FROM latest l JOIN competitions c
    ON l.competition['competition_id'] = c.competition_id AND l.season['season_id'] = c.season_id
  WHERE c.competition_gender = 'female'
)
SELECT id, match_id, event_index, type_name FROM flat WHERE match_id IN (SELECT match_id FROM chosen)"""

SHOT_CONTEXT_SQL = """WITH s AS (
  SELECT DISTINCT ON (id) id, match_id, location, shot FROM match_events
  WHERE nullif("type"['name'], 'NULL') = 'Shot'
    AND match_id IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
),
opp AS (
  SELECT s.id, f.ff AS entry
  FROM s, LATERAL (SELECT unnest(s.shot['freeze_frame']) AS ff) f
  WHERE f.ff['teammate'] = false
),
near AS (
  SELECT s.id,
    min(sqrt(power(entry['location'][1] - s.location[1], 2) + power(entry['location'][2] - s.location[2], 2))) AS nearest_opponent
  FROM s JOIN opp ON s.id = opp.id GROUP BY s.id
),
keeper AS (
  SELECT s.id,
    list_filter(s.shot['freeze_frame'], lambda x: x['teammate'] = false AND x['position']['name'] = 'Goalkeeper')[1]['location'] AS loc
  FROM s
)
SELECT s.id, s.match_id,
  sqrt(power(120.0 - s.location[1], 2) + power(40.0 - s.location[2], 2)) AS distance,
  atan2(40.0 - s.location[2], 120.0 - s.location[1]) AS angle,
  near.nearest_opponent, keeper.loc[1] AS keeper_x, keeper.loc[2] AS keeper_y
FROM s LEFT JOIN near ON s.id = near.id LEFT JOIN keeper ON s.id = keeper.id"""

RECOVERY_DENSITY_SQL = f"""WITH {FEATURED_CTE},
shots AS (
  SELECT CASE WHEN shot_outcome_name = 'Goal' THEN 1 ELSE 0 END AS is_goal,
    {_secs('last_def_ms')} AS x
  FROM featured WHERE type_name = 'Shot' AND last_def_ms IS NOT NULL
),
vals AS (
  SELECT 'shot' AS cohort, x FROM shots UNION ALL SELECT 'goal', x FROM shots WHERE is_goal = 1
),
stats AS (
  SELECT cohort, count(*) AS n, stddev_samp(x) AS sd,
    quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, min(x) AS lo, max(x) AS hi,
    abs(any_value(x)) AS first_abs
  FROM vals GROUP BY cohort HAVING count(*) >= 2
),
bw0 AS (
  SELECT *, least(sd, iqr / 1.34) AS lo0 FROM stats
),
bw AS (
  SELECT cohort, n, lo, hi,
    0.9 * (CASE WHEN lo0 <> 0 THEN lo0 WHEN sd <> 0 THEN sd WHEN first_abs <> 0 THEN first_abs ELSE 1.0 END)
      * power(CAST(n AS DOUBLE), -0.2) AS bandwidth
  FROM bw0
),
grid AS (
  SELECT b.*, CAST(p.point AS INTEGER) AS point,
    (b.lo - 3.0 * b.bandwidth) + p.point * ((b.hi - b.lo + 6.0 * b.bandwidth) / 511.0) AS gx
  FROM bw b, range(0, 512) p(point)
)
SELECT g.cohort, g.point, g.gx AS x,
  sum(exp(-0.5 * ((g.gx - v.x) / g.bandwidth) * ((g.gx - v.x) / g.bandwidth)) / sqrt(2 * pi()))
    / (g.n * g.bandwidth) AS density,
  g.bandwidth
FROM grid g JOIN vals v ON g.cohort = v.cohort
GROUP BY g.cohort, g.point, g.gx, g.n, g.bandwidth"""

SHOT_END_LOCATIONS_SQL = """SELECT DISTINCT id, match_id, shot['end_location'][1] AS shot_end_x,
  shot['end_location'][2] AS shot_end_y, shot['end_location'][3] AS shot_end_z
FROM match_events WHERE "type"['name'] = 'Shot' AND match_id IN (SELECT match_id FROM matches)"""

COMPILE_LINEUPS_SQL = """WITH sides AS (
  SELECT DISTINCT ON (match_id, team_id) * FROM lineups WHERE match_id IN (SELECT match_id FROM matches)
), players AS (
  SELECT match_id, team_id, team_name, i - 1 AS player_row, lineup[i] AS p
  FROM (SELECT *, unnest(range(1, len(lineup) + 1)) AS i FROM sides)
), stints AS (
  SELECT *, k - 1 AS stint, p['positions'][k] AS s
  FROM (SELECT *, unnest(range(1, greatest(coalesce(len(p['positions']), 0), 1) + 1)) AS k FROM players)
)
SELECT match_id, team_id, nullif(team_name, 'NULL') AS team_name, player_row, stint, p['player_id'] AS player_id,
  nullif(p['player_name'], 'NULL') AS player_name, p['jersey_number'] AS jersey_number, nullif(s['position'], 'NULL') AS position,
  s['from_period'] AS from_period,
  split_part(s['from'], ':', 1)::BIGINT * 60 + split_part(s['from'], ':', 2)::BIGINT AS from_second,
  s['to_period'] AS to_period, split_part(s['to'], ':', 1)::BIGINT * 60 + split_part(s['to'], ':', 2)::BIGINT AS to_second,
  nullif(s['start_reason'], 'NULL') AS start_reason, nullif(s['end_reason'], 'NULL') AS end_reason
FROM stints"""

# Minutes are counted second by second, and times compare as (period, second).
PLAYER_INVOLVEMENT_SQL = f"""WITH stints AS (
  SELECT * FROM ({COMPILE_LINEUPS_SQL}) WHERE player_id IS NOT NULL AND from_period IS NOT NULL AND from_second IS NOT NULL
), phases AS ({PHASE_TABLE_SQL}), spells AS ({PLAYER_SPELLS_SQL}),
clock AS (
  SELECT match_id, "index" AS first_index, period, minute * 60 + second AS at
  FROM match_events QUALIFY row_number() OVER (PARTITION BY match_id, "index" ORDER BY id) = 1
), periods AS (
  SELECT match_id, period, min(minute * 60 + second) AS low, max(minute * 60 + second) AS high FROM match_events GROUP BY ALL
), seconds AS (
  SELECT DISTINCT match_id, team_id, player_id, period, unnest(range(
    CASE WHEN from_period < period THEN low ELSE greatest(low, from_second) END,
    CASE WHEN to_period IS NULL OR to_second IS NULL OR to_period > period THEN high ELSE least(high, to_second) END)) AS second
  FROM stints JOIN periods USING (match_id)
  WHERE from_period <= period AND (to_period IS NULL OR to_second IS NULL OR to_period >= period)
), played AS (
  SELECT match_id, team_id, player_id, count(*) / 60.0::DOUBLE AS minutes_played FROM seconds GROUP BY ALL
), on_phase AS (
  SELECT DISTINCT s.match_id, s.team_id, s.player_id, p.offensive_phase, p.length, p.recovery_time
  FROM stints s JOIN phases p ON p.match_id = s.match_id AND p.possession_team_id = s.team_id
  JOIN clock c ON c.match_id = p.match_id AND c.first_index = p.first_index
  WHERE (c.period, c.at) >= (from_period, from_second)
    AND (to_period IS NULL OR to_second IS NULL OR (c.period, c.at) < (to_period, to_second))
), on_spell AS (
  SELECT DISTINCT s.match_id, s.team_id, s.player_id, p.player_possession, p.length
  FROM stints s JOIN spells p ON p.match_id = s.match_id AND p.player_id = s.player_id
  JOIN clock c ON c.match_id = p.match_id AND c.first_index = p.first_index
  WHERE (c.period, c.at) >= (from_period, from_second)
    AND (to_period IS NULL OR to_second IS NULL OR (c.period, c.at) < (to_period, to_second))
)
SELECT match_id, team_id, player_id, coalesce(any_value(minutes_played), 0) AS minutes_played,
  (SELECT count(*) FROM on_phase p WHERE p.match_id = s.match_id AND p.team_id = s.team_id AND p.player_id = s.player_id) AS phases,
  (SELECT coalesce(sum(length), 0) FROM on_phase p WHERE p.match_id = s.match_id AND p.team_id = s.team_id AND p.player_id = s.player_id) AS phase_time,
  (SELECT avg(recovery_time) FROM on_phase p WHERE p.match_id = s.match_id AND p.team_id = s.team_id AND p.player_id = s.player_id) AS avg_recovery_time,
  (SELECT count(*) FROM on_spell p WHERE p.match_id = s.match_id AND p.team_id = s.team_id AND p.player_id = s.player_id) AS spells,
  (SELECT coalesce(sum(length), 0) FROM on_spell p WHERE p.match_id = s.match_id AND p.team_id = s.team_id AND p.player_id = s.player_id) AS spell_time
FROM stints s LEFT JOIN played USING (match_id, team_id, player_id)
GROUP BY match_id, team_id, player_id"""

_FORM_METRICS = ("avg_recovery_time", "avg_player_possession", "shots", "expulsions", "passes",
                 "passes_success_rate", "corners", "fouls", "avg_team_possession")
TEAM_FORM_SQL = f"""WITH {LATEST_MATCHES_CTE}, metrics AS ({TEAM_METRICS_SQL}), sides AS (
  SELECT match_id, match_date, 'home' AS side, home_team['home_team_id'] AS team_id, home_team['home_team_name'] AS team_name FROM latest
  UNION ALL
  SELECT match_id, match_date, 'away', away_team['away_team_id'], away_team['away_team_name'] FROM latest
), ranked AS (
  SELECT s.match_id, s.side, m.*, row_number() OVER (PARTITION BY s.match_id, s.side ORDER BY h.match_date DESC, h.match_id DESC) AS place
  FROM sides s JOIN sides h ON h.team_id = s.team_id AND h.match_date < s.match_date
  JOIN metrics m ON m.match_id = h.match_id AND m.team_name = h.team_name
)
SELECT s.match_id, s.side, s.team_id, s.team_name, count(r.place) AS matches, {", ".join(f"avg(r.{m}) AS {m}" for m in _FORM_METRICS)}
FROM sides s LEFT JOIN ranked r ON r.match_id = s.match_id AND r.side = s.side AND r.place <= 5
GROUP BY s.match_id, s.side, s.team_id, s.team_name"""

# Queries keyed by the name of the job they restate.
TABLE_QUERIES_SQL = {
    "compile_events": COMPILE_EVENTS_SQL,
    "compile_matches": COMPILE_MATCHES_SQL,
    "make_features": MAKE_FEATURES_SQL,
    "team_metrics": TEAM_METRICS_SQL,
    "classification_input": CLASSIFICATION_INPUT_SQL,
    "regression_input": REGRESSION_INPUT_SQL,
    "match_input": MATCH_INPUT_SQL,
    "team_only_input": TEAM_ONLY_INPUT_SQL,
    "winners_recover_faster": WINNERS_RECOVER_FASTER_SQL,
    "possession_events": POSSESSION_EVENTS_SQL,
    "shot_events": SHOT_EVENTS_SQL,
    "phase_table": PHASE_TABLE_SQL,
    "player_spells": PLAYER_SPELLS_SQL,
    "first_phase_per_period": FIRST_PHASE_PER_PERIOD_SQL,
    "successful_passes": SUCCESSFUL_PASSES_SQL,
    "match_goals_check": MATCH_GOALS_CHECK_SQL,
    "event_quarantine": EVENT_QUARANTINE_SQL,
    "read_competitions": READ_COMPETITIONS_SQL,
    "events_for_competitions": EVENTS_FOR_COMPETITIONS_SQL,
    "shot_context": SHOT_CONTEXT_SQL,
    "recovery_density": RECOVERY_DENSITY_SQL,
    "shot_end_locations": SHOT_END_LOCATIONS_SQL,
    "compile_lineups": COMPILE_LINEUPS_SQL,
    "player_involvement": PLAYER_INVOLVEMENT_SQL,
    "team_form": TEAM_FORM_SQL,
}
