"""Forecasts of player scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A player's own weeks outweigh what is usual for the position from so many weeks on.
PRIOR_WEEKS = 2.0


def _expected(results: DataFrame, players: DataFrame, targets: DataFrame) -> DataFrame:
    """Expected scores before each target week: per player, per position (player_id null) and overall (both null)."""
    weekly = results.where("points is not null").groupBy("player_id", "season", "week").agg(F.avg(F.col("points").cast("double")).alias("points"))
    before = (F.col("season") < F.col("target_season")) | ((F.col("season") == F.col("target_season")) & (F.col("week") < F.col("target_week")))
    # There are two target weeks, so this join only doubles the players' weeks.
    known = weekly.join(F.broadcast(targets), before).groupBy("target_week", "player_id").agg(
        F.sum("points").alias("total"), F.count(F.lit(1)).alias("weeks"))
    return known.join(players.select("player_id", "position"), "player_id", "left")


def player_forecast(lineups: DataFrame, leagues: DataFrame, state: DataFrame, results: DataFrame, players: DataFrame) -> DataFrame:
    """What every rostered player is expected to score in the week in progress and, as proof of quality, in the week before.

    The forecast is the player's mean weekly score so far, drawn towards the mean
    of the position while few weeks are known.  A player scores the same in every
    league but for its rules, so leagues are averaged first and weeks, not rows,
    count as evidence.  Only results from before a row's week are used.  Players
    without results get the mean of their position, else that of all players,
    else 0.  The week in progress has no ``points`` yet.
    """
    now = state.select(F.col("season").alias("target_season"), F.col("week").alias("current"))
    targets = now.select("target_season", "current", F.explode(F.array(F.col("current") - 1, F.col("current"))).alias("target_week"))
    known = _expected(results, players, targets)
    places = known.groupBy("target_week", "position").agg(F.sum("total").alias("place_total"), F.sum("weeks").alias("place_weeks"))
    # positions are few, so those of a target week fit in one row
    usual = places.groupBy("target_week").agg(
        (F.sum("place_total") / F.sum("place_weeks")).alias("overall"),
        F.map_from_entries(F.collect_list(F.when(F.col("position").isNotNull(), F.struct(
            "position", F.col("place_total") / F.col("place_weeks"))))).alias("usual"))

    weeks = leagues.select("league_id", F.col("season").alias("target_season")).join(F.broadcast(targets), "target_season")
    entries = lineups.withColumnRenamed("week", "target_week").join(weeks, ["league_id", "target_week"]).select(
        "league_id", "target_week", "current", "roster_id", F.inline("players_points"))
    prior = F.coalesce(F.col("usual")[F.col("position")], "overall", F.lit(0.0))
    own = F.coalesce("total", F.lit(0.0)) + PRIOR_WEEKS * prior
    return entries.join(known.drop("position"), ["target_week", "player_id"], "left").join(
        players.select("player_id", "position"), "player_id", "left").join(
        usual, "target_week", "left").select(
        "league_id", F.col("target_week").alias("week"), "roster_id", "player_id",
        F.when(F.col("target_week") < F.col("current"), F.col("points")).alias("points"),
        (own / (F.coalesce("weeks", F.lit(0)) + PRIOR_WEEKS)).alias("forecast"))
