"""Declared schemas of the landed tables.

Every reader applies these instead of inferring types, so ids stay text,
points keep their decimals and a file with a wrong type fails loudly.
"""

from __future__ import annotations

# Exact decimal types: points are summed and compared for equality, money is
# summed across seasons.
POINTS = "DECIMAL(10,2)"
TEAM_POINTS = "DECIMAL(12,2)"
TOTAL_POINTS = "DECIMAL(14,2)"
MONEY = "DECIMAL(12,2)"
TOTAL_MONEY = "DECIMAL(14,2)"

# ``payload`` is the whole object as it arrived, undeclared fields included.
LANDED = {
    "leagues": (
        "league_id STRING, previous_league_id STRING, name STRING, season STRING, "
        "status STRING, sport STRING, season_type STRING, total_rosters INT, "
        "settings STRUCT<playoff_week_start: INT, waiver_type: INT, num_teams: INT, "
        "waiver_budget: INT, playoff_teams: INT, trade_deadline: INT>, fetched_at TIMESTAMP"
    ),
    "season_state": (
        "fetched_at TIMESTAMP, season STRING, week INT, season_type STRING, display_week INT"
    ),
    "members": (
        "league_id STRING, user_id STRING, display_name STRING, team_name STRING, "
        "is_owner BOOLEAN, avatar STRING, fetched_at TIMESTAMP"
    ),
    "rosters": (
        "league_id STRING, roster_id INT, owner_id STRING, co_owners ARRAY<STRING>, "
        "players ARRAY<STRING>, fetched_at TIMESTAMP"
    ),
    "lineups": (
        "league_id STRING, week INT, roster_id INT, matchup_id INT, starters ARRAY<STRING>, "
        "players ARRAY<STRING>, "
        "players_points ARRAY<STRUCT<player_id: STRING, points: DOUBLE>>, fetched_at TIMESTAMP"
    ),
    "transactions": (
        "league_id STRING, week INT, transaction_id STRING, type STRING, status STRING, "
        "roster_ids ARRAY<INT>, consenter_ids ARRAY<INT>, creator STRING, "
        "adds ARRAY<STRUCT<player_id: STRING, roster_id: INT>>, "
        "drops ARRAY<STRUCT<player_id: STRING, roster_id: INT>>, "
        "metadata ARRAY<STRUCT<key: STRING, value: STRING>>, "
        "settings STRUCT<waiver_bid: BIGINT, seq: INT, priority: INT>, "
        "waiver_budget ARRAY<STRUCT<sender: INT, receiver: INT, amount: BIGINT>>, "
        "created TIMESTAMP, status_updated TIMESTAMP, fetched_at TIMESTAMP, payload VARIANT"
    ),
    "players": (
        "player_id STRING, full_name STRING, first_name STRING, last_name STRING, "
        "position STRING, team STRING, status STRING, age INT, years_exp INT, "
        "fantasy_positions ARRAY<STRING>, search_rank INT, injury_status STRING, "
        "injury_notes STRING, college STRING, height STRING, weight STRING, "
        "birth_date STRING, updated_at TIMESTAMP, payload VARIANT"
    ),
    "final_placements": (
        "league_id STRING, year INT, placement INT, username STRING, user_id STRING, "
        f"payout {MONEY}, playoff INT"
    ),
    "past_placements": (
        f"season STRING, year INT, placement INT, username STRING, user_id STRING, payout {MONEY}"
    ),
    "prize_rules": (
        f"placement STRING, scenario_1 {MONEY}, scenario_2 {MONEY}, scenario_3 {MONEY}"
    ),
    "schedule_teams": "league_id STRING, team STRING",
    "schedule_rules": "league_id STRING, rule STRING, team_a STRING, team_b STRING, week INT",
}

# Response bodies that could not be read.
QUARANTINE = "payload STRING, league_id STRING, week INT, path STRING, body STRING, fetched_at TIMESTAMP"

# The prize scenarios are the value columns of the prize table.
SCENARIOS = ("scenario_1", "scenario_2", "scenario_3")
