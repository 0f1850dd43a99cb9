"""League analytics: outcomes, standings, weekly high scores and trade returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.schemas import TOTAL_POINTS

TIE_RULES = ("loss", "separate")


def game_outcomes(matchup_rows: DataFrame) -> DataFrame:
    """Label each matchup row 'win' or 'loss' for its root team; a tie loses for both."""
    win = F.col("points_root") > F.col("points_challenger")
    return matchup_rows.withColumn("result", F.when(win, "win").otherwise("loss"))


def _standings(rows: DataFrame, extra: dict) -> DataFrame:
    latest = F.struct("season", "week", "league_id")
    agg = rows.groupBy(F.col("user_id_root").alias("user_id")).agg(
        F.max_by("username_root", latest).alias("username"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "loss").alias("losses"),
        F.sum("points_root").cast(TOTAL_POINTS).alias("points"),
        (F.sum("points_root").cast("double") / F.count("points_root")).alias("mean_points"),
        *[expr.alias(name) for name, expr in extra.items()],
    )
    return agg


def standings(outcomes: DataFrame) -> DataFrame:
    """All-time standings per manager id: wins, losses, total and mean points.

    Managers are grouped by user id, never by name; the name shown is the one
    of their latest game.  Ordered by most wins.
    """
    return _standings(outcomes, {}).orderBy(F.col("wins").desc(), "user_id")


def manager_totals(outcomes: DataFrame) -> DataFrame:
    """Each manager's wins, losses and points in one league: all that standings need of its games."""
    latest = F.struct("season", "week", "league_id")
    return outcomes.groupBy("league_id", F.col("user_id_root").alias("user_id")).agg(
        F.max_by("username_root", latest).alias("username"), F.max(latest).alias("latest"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "loss").alias("losses"),
        F.sum("points_root").cast(TOTAL_POINTS).alias("points"), F.count("points_root").alias("scored"),
    )


def standings_from_totals(totals: DataFrame) -> DataFrame:
    """``standings`` put together from the managers' totals of all leagues."""
    points = F.sum("points").cast(TOTAL_POINTS)
    return totals.groupBy("user_id").agg(
        F.max_by("username", "latest").alias("username"), F.sum("wins").alias("wins"), F.sum("losses").alias("losses"),
        points.alias("points"), (points.cast("double") / F.sum("scored")).alias("mean_points"),
    ).orderBy(F.col("wins").desc(), "user_id")


def standings_with_ties(matchup_rows: DataFrame) -> DataFrame:
    """All-time standings with ties (equal or missing scores) reported apart."""
    root, chal = F.col("points_root"), F.col("points_challenger")
    rows = matchup_rows.withColumn(
        "result", F.when(root > chal, "win").when(root < chal, "loss").otherwise("tie")
    )
    return _standings(rows, {"ties": F.count_if(F.col("result") == "tie")}).orderBy(
        F.col("wins").desc(), "user_id"
    )


def weekly_high_scores(matchup_rows: DataFrame) -> DataFrame:
    """Teams whose score equals their league's highest score that week, ties included.

    The weekly maximum is pre-aggregated (map-side partial aggregation), then
    joined back on (league, week, score).  Unlike a ranking window this never
    sends a whole league-week to one task, so a league with thousands of teams
    stays balanced.
    """
    teams = matchup_rows.select(
        "league_id", "season", "week", F.col("user_id_root").alias("user_id"),
        F.col("roster_id_root").alias("roster_id"), F.col("points_root").alias("points"),
    ).dropDuplicates(["league_id", "week", "roster_id"])
    tops = matchup_rows.groupBy("league_id", "week").agg(F.max("points_root").alias("points"))
    return teams.join(tops, on=["league_id", "week", "points"], how="left_semi").select(
        "league_id", "season", "week", "user_id", "roster_id", "points"
    )


def weekly_wins(high_scores: DataFrame) -> DataFrame:
    """Number of distinct (league, week) high scores per user."""
    return (
        high_scores.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("league_id", "week").alias("weekly_wins"))
    )


def weekly_wins_by_league(high_scores: DataFrame) -> DataFrame:
    """Number of weekly high scores per user and league."""
    return (
        high_scores.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "league_id")
        .agg(F.count_distinct("week").alias("weekly_wins"))
    )


def trade_returns(trade_legs: DataFrame, results: DataFrame, players: DataFrame,
                  users_table: DataFrame, receiver_only: bool = False) -> DataFrame:
    """What each traded player scored as a starter from the trade week on.

    Covers every trade at once.  Starts count in the trade's league and season
    from the trade week (inclusive); with ``receiver_only`` only starts for the
    receiving roster count.  The receiver's name comes from the league's users
    table; budget legs and players missing from the catalog give nothing.
    """
    legs = trade_legs.where(F.col("player_id").isNotNull()).select(
        "transaction_id", "league_id", "season", F.col("week").alias("trade_week"),
        "player_id", "roster_id_to",
    )
    starts = results.where("is_starter").select(
        "league_id", "season", "week", "player_id", F.col("roster_id").alias("start_roster"), "points"
    )
    cond = ["league_id", "season", "player_id"]
    joined = legs.join(starts, on=cond, how="inner").where(F.col("week") >= F.col("trade_week"))
    if receiver_only:
        joined = joined.where(F.col("start_roster") == F.col("roster_id_to"))
    receivers = users_table.where(F.col("roster_id").isNotNull()).select(
        "league_id", F.col("roster_id").alias("roster_id_to"), "username"
    )
    named = (
        joined.join(receivers, on=["league_id", "roster_id_to"], how="inner")
        .join(players.select("player_id", "full_name"), on="player_id", how="inner")
    )
    return named.select(
        "transaction_id", "league_id", "username",
        F.coalesce("full_name", "player_id").alias("player_name"),
        "player_id", "week", "points",
    ).distinct()
