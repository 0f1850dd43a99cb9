"""Normalise landed payloads into one current, typed row per entity.

Payloads land once per fetch and are fetched again: a league refetched later,
a week's lineups refetched after stat corrections, a trade first seen pending.
Each reader keeps the latest fetch with aggregate-then-semi-join plans: the per-group maximum
is pre-aggregated map-side before any shuffle, and whole rows are shuffled
once, by their group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchback.functions.columns import int_text, missing_name
from touchback.schemas import MONEY, POINTS, SCENARIOS

FETCHED = "fetched_at"


def latest_fetch(df: DataFrame, fetch_group: Sequence[str], row_key: Sequence[str]) -> DataFrame:
    """Rows of each ``fetch_group``'s latest fetch, one per ``row_key``.

    A fetch replaces its group's earlier fetches whole: rows present only in an
    older fetch are dropped.  Identical copies of a row collapse.  Columns keep
    their order.
    """
    rows, newest = df.alias("rows"), df.groupBy(*fetch_group).agg(F.max(FETCHED).alias("newest")).alias("last")
    same_group = [F.col(f"rows.{k}") == F.col(f"last.{k}") for k in fetch_group]
    # Not an equality, which would add the fetch time to the keys that rows are shuffled by:
    # by their group alone, they already lie right for removing copies.
    current = rows.join(newest, [*same_group, F.col(f"rows.{FETCHED}") >= F.col("last.newest")], "left_semi")
    return current.dropDuplicates(list(row_key)).select(*df.columns)


def latest_version(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row with the greatest fetch time per ``key``."""
    return latest_version_by(df, key, FETCHED)


def latest_version_by(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` per ``key``.

    For keys with few versions each (a transaction id, a league id) a
    ``row_number`` filter is cheapest: Spark applies a partial group limit
    before the shuffle, so at most one row per key and task moves.
    """
    w = Window.partitionBy(*key).orderBy(F.col(version).desc())
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def read_leagues(leagues: DataFrame) -> DataFrame:
    """One row per league: its latest fetch, with season as an integer."""
    latest = latest_version(leagues, ["league_id"])
    return latest.select(
        "league_id",
        int_text("season").alias("season"),
        "status",
        F.col("settings.playoff_week_start").alias("playoff_week_start"),
        F.col("settings.waiver_type").alias("waiver_type"),
        "total_rosters",
        "previous_league_id",
        "name",
        FETCHED,
    )


def read_season_state(season_state: DataFrame) -> DataFrame:
    """The season clock in force: the single latest snapshot."""
    latest = season_state.agg(
        F.max_by(F.struct("season", "week"), FETCHED).alias("s"), F.max(FETCHED).alias(FETCHED)
    )
    return latest.where(F.col(FETCHED).isNotNull()).select(
        int_text("s.season").alias("season"), F.col("s.week").alias("week"), FETCHED
    )


def read_members(members: DataFrame) -> DataFrame:
    """Each league's latest member list, names exactly as given."""
    latest = latest_fetch(members, ["league_id"], ["league_id", "user_id"])
    return latest.select("league_id", "user_id", "display_name", "team_name", "is_owner")


def read_rosters(rosters: DataFrame) -> DataFrame:
    """Each league's latest roster list with owners (NULL for ownerless rosters)."""
    latest = latest_fetch(rosters, ["league_id"], ["league_id", "roster_id"])
    return latest.select("league_id", "roster_id", "owner_id", "co_owners", "players")


def typed_lineups(lineups: DataFrame) -> DataFrame:
    """Every landed lineup row with its points as exact decimals."""
    points = F.transform(
        "players_points",
        lambda p: F.struct(
            p["player_id"].alias("player_id"), p["points"].cast(POINTS).alias("points")
        ),
    )
    return lineups.select(
        "league_id", "week", "roster_id", "matchup_id", "starters",
        points.alias("players_points"), FETCHED,
    )


def latest_lineups(lineups: DataFrame) -> DataFrame:
    """The latest fetch of each league's week, which replaces earlier ones; columns stay as they are."""
    return latest_fetch(lineups, ["league_id", "week"], ["league_id", "week", "roster_id"])


def read_lineups(lineups: DataFrame) -> DataFrame:
    """Weekly lineups: the latest fetch of each league's week."""
    return latest_lineups(typed_lineups(lineups))


def read_transactions(transactions: DataFrame) -> DataFrame:
    """The latest fetched version of each transaction, every type, status and week."""
    latest = latest_version(transactions, ["transaction_id"])
    return latest.select(
        "league_id", "week", "transaction_id", "type", "status", "roster_ids",
        "adds", "drops", "metadata",
        F.col("settings.waiver_bid").alias("waiver_bid"),
        "waiver_budget", FETCHED,
    )


def read_players(players: DataFrame) -> DataFrame:
    """The player catalog, one row per player, with real NULLs for names that are missing in disguise."""
    return latest_version_by(players, ["player_id"], "updated_at").select(
        "player_id",
        missing_name("full_name").alias("full_name"),
        "position", "team", "status", "search_rank",
    )


def read_final_placements(final_placements: DataFrame) -> DataFrame:
    """The hand-kept final placements, every row, declared types."""
    return final_placements.select(
        "league_id", "year", "placement", "username", "user_id", "payout", "playoff"
    )


def read_past_placements(past_placements: DataFrame) -> DataFrame:
    """The hand-kept paid places and consolation winners, every row, declared types."""
    return past_placements.select("season", "year", "placement", "username", "user_id", "payout")


def read_prize_table(prize_rules: DataFrame) -> DataFrame:
    """One prize per scenario and paid place; the Bonus and Total rows drop out."""
    places = prize_rules.withColumn("place", int_text("placement")).where(F.col("place").isNotNull())
    long = places.unpivot(["place"], list(SCENARIOS), "scenario", "prize")
    return long.select(
        "scenario", F.col("place").alias("placement"), F.col("prize").cast(MONEY).alias("prize")
    )
