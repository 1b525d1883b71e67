"""Final states of the streaming jobs restated in plain SQL (DuckDB dialect), for testing.

Once a stream has consumed all input, its tables equal batch computations
over the whole feed; these queries state those over the raw feed tables.
"""

from __future__ import annotations

from ..operators.reference_sql import (
    FEATURED_CTE, FLAT_EVENTS_CTE, LATEST_MATCHES_CTE, TEAM_METRICS_SQL,
)

EVENT_FEED_STREAM_SQL = f"""WITH {FLAT_EVENTS_CTE}
SELECT id, match_id, event_index, period, type_name,
  CAST(elapsed_ms AS DOUBLE) / CAST(1000.0 AS DOUBLE) AS elapsed_time
FROM flat"""

LIVE_MATCH_SCORE_SQL = f"""WITH {FLAT_EVENTS_CTE}
SELECT match_id, team_id,
  count(*) FILTER (WHERE type_name = 'Shot' AND shot_outcome_name = 'Goal') AS goals
FROM flat WHERE team_id IS NOT NULL GROUP BY match_id, team_id"""

INCREMENTAL_FEATURES_SQL = f"""WITH {FEATURED_CTE}
SELECT match_id, count(*) AS events, count(DISTINCT offensive_phase) AS phases
FROM featured GROUP BY match_id"""

LISTING_UPSERT_SQL = f"""WITH {LATEST_MATCHES_CTE}
SELECT match_id, timezone('UTC', last_updated) AS last_updated,
  nullif(match_status, 'NULL') AS match_status, home_score, away_score
FROM latest"""

STREAM_QUERIES_SQL = {
    "event_feed_stream": EVENT_FEED_STREAM_SQL,
    "live_team_metrics": TEAM_METRICS_SQL,
    "live_match_score": LIVE_MATCH_SCORE_SQL,
    "incremental_features": INCREMENTAL_FEATURES_SQL,
    "listing_upsert": LISTING_UPSERT_SQL,
}
