"""Declared schemas of the three feeds.

The feeds are read with these schemas instead of inferring them, so that a
malformed file fails loudly and a projection only reads the columns it needs.
"""

_ID_NAME = "struct<id: bigint, name: string>"
_NAME = "struct<name: string>"
_PLACE = "struct<id: bigint, name: string, country: struct<id: bigint, name: string>>"
_MANAGER = ("struct<id: bigint, name: string, nickname: string, dob: string, "
            "country: struct<id: bigint, name: string>>")


def _team(side: str) -> str:
    return (f"struct<{side}_team_id: bigint, {side}_team_name: string, "
            f"{side}_team_gender: string, {side}_team_group: string, "
            f"country: struct<id: bigint, name: string>, managers: array<{_MANAGER}>>")


COMPETITIONS_DDL = ", ".join([
    "competition_id bigint",
    "season_id bigint",
    "country_name string",
    "competition_name string",
    "competition_gender string",
    "competition_youth boolean",
    "competition_international boolean",
    "season_name string",
    "match_updated timestamp",
    "match_available timestamp",
])

MATCHES_DDL = ", ".join([
    "match_id bigint",
    "match_date string",
    "kick_off string",
    "competition struct<competition_id: bigint, country_name: string, competition_name: string>",
    "season struct<season_id: bigint, season_name: string>",
    f"home_team {_team('home')}",
    f"away_team {_team('away')}",
    "home_score bigint",
    "away_score bigint",
    "match_status string",
    "match_week bigint",
    f"competition_stage {_ID_NAME}",
    f"stadium {_PLACE}",
    f"referee {_PLACE}",
    "last_updated timestamp",
])

_FREEZE_FRAME = (f"array<struct<location: array<double>, teammate: boolean, "
                 f"player: {_ID_NAME}, position: {_ID_NAME}>>")

MATCH_EVENTS_FIELDS = [
    "id string",
    "match_id bigint",
    "index bigint",
    "period bigint",
    "timestamp string",
    "minute bigint",
    "second bigint",
    "possession bigint",
    f"type {_ID_NAME}",
    f"possession_team {_ID_NAME}",
    f"play_pattern {_ID_NAME}",
    f"team {_ID_NAME}",
    f"player {_ID_NAME}",
    f"position {_ID_NAME}",
    "location array<double>",
    "duration double",
    "under_pressure boolean",
    "related_events array<string>",
    (f"tactics struct<formation: bigint, lineup: array<struct<player: {_ID_NAME}, "
     f"position: {_ID_NAME}, jersey_number: bigint>>>"),
    (f"pass struct<type: {_NAME}, end_location: array<double>, outcome: {_NAME}, "
     f"recipient: {_ID_NAME}, length: double, height: {_NAME}>"),
    (f"shot struct<outcome: {_NAME}, end_location: array<double>, expected_goals: double, "
     f"freeze_frame: {_FREEZE_FRAME}>"),
    "carry struct<end_location: array<double>>",
    f"goalkeeper struct<type: {_NAME}, end_location: array<double>>",
    f"foul_committed struct<card: {_NAME}, advantage: boolean>",
    f"bad_behaviour struct<card: {_NAME}>",
    "source_file string",
    "ingested_at timestamp",
]
MATCH_EVENTS_DDL = ", ".join(MATCH_EVENTS_FIELDS)

_STINT = ("struct<position_id: bigint, position: string, `from`: string, `to`: string, from_period: bigint, "
          "to_period: bigint, start_reason: string, end_reason: string>")
LINEUPS_DDL = ", ".join([
    "match_id bigint", "team_id bigint", "team_name string",
    ("lineup array<struct<player_id: bigint, player_name: string, player_nickname: string, "
     f"jersey_number: bigint, positions: array<{_STINT}>>>"),
])

DDL = {
    "lineups": LINEUPS_DDL,
    "competitions": COMPETITIONS_DDL,
    "matches": MATCHES_DDL,
    "match_events": MATCH_EVENTS_DDL,
}

# Flat tables written by the batch jobs.
FLAT_EVENTS_DDL = ", ".join([
    "id string", "match_id bigint", "event_index bigint", "period bigint",
    "possession bigint", "possession_team_id bigint", "possession_team_name string",
    "team_id bigint", "team_name string", "player_id bigint", "type_name string",
    "pass_type_name string", "shot_outcome_name string",
    "foul_committed_card_name string", "bad_behaviour_card_name string",
    "elapsed_time double", "time_in_poss double",
    "location_x double", "location_y double", "pass_end_x double", "pass_end_y double",
    "carry_end_x double", "carry_end_y double",
    "goalkeeper_end_x double", "goalkeeper_end_y double",
])
