"""What managers' decisions were worth: lineups, trades and waiver bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchback.schemas import TOTAL_POINTS

_TEAM_WEEK = ("league_id", "week", "roster_id")


def _weekly_best(results: DataFrame, players: DataFrame) -> DataFrame:
    """Each team's points of a week beside the most its players could have scored in the same positions.

    Only players of one position can stand in for each other, so the best lineup
    takes, position by position, the highest scores for as many players as started.
    """
    points = F.coalesce("points", F.lit(0))
    positions = results.join(players.select("player_id", "position"), "player_id", "left").groupBy(*_TEAM_WEEK, "position").agg(
        F.first("season").alias("season"), F.first("user_id").alias("user_id"), F.count_if("is_starter").cast("int").alias("started"),
        F.sum(F.when(F.col("is_starter"), points)).alias("actual"), F.sort_array(F.collect_list(points), asc=False).alias("scores"))
    zero = F.lit(0).cast(TOTAL_POINTS)
    best = F.aggregate(F.slice("scores", 1, F.col("started")), zero, lambda total, p: (total + p).cast(TOTAL_POINTS))
    return positions.groupBy(*_TEAM_WEEK).agg(
        F.first("season").alias("season"), F.first("user_id").alias("user_id"), F.sum("started").alias("started"),
        F.coalesce(F.sum("actual"), zero).cast(TOTAL_POINTS).alias("actual"), F.sum(best).cast(TOTAL_POINTS).alias("best"))


def best_lineups(results: DataFrame, players: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What each team left on its bench over the season, and the losses its best lineups would have turned.

    Missing points count as 0; players without a known position can only replace each other.
    """
    team = ["league_id", "roster_id"]
    # a team's losses of one week are few, so they join its week as one row and the weeks are built only once
    losses = outcomes.where("result = 'loss'").groupBy("league_id", "week", F.col("roster_id_root").alias("roster_id")).agg(
        F.collect_list("points_challenger").alias("lost_to"))
    weeks = _weekly_best(results, players).join(losses, list(_TEAM_WEEK), "left")
    winnable = F.size(F.filter(F.coalesce("lost_to", F.array()), lambda points: points < F.col("best")))
    return weeks.groupBy(*team).agg(
        F.first("season").alias("season"), F.first("user_id").alias("user_id"), F.sum("actual").cast(TOTAL_POINTS).alias("points"),
        F.sum("best").cast(TOTAL_POINTS).alias("best_points"), F.count_if((F.col("started") > 0) & (F.col("actual") == F.col("best"))).alias("perfect_weeks"),
        F.sum(winnable).alias("winnable_losses"))


def trade_balance(legs: DataFrame, results: DataFrame) -> DataFrame:
    """Who won each trade: what each side's new players scored for it as starters, against what the players it gave scored elsewhere.

    ``legs`` are the legs of the trades to judge.  A player's starts count from the
    trade week on and only for the roster that received them.  A season's starts
    of one player for one roster are few, so they travel as one row.
    """
    keys = ["league_id", "player_id", "roster_id_to"]
    starts = results.where("is_starter and points is not null").groupBy("league_id", "player_id", F.col("roster_id").alias("roster_id_to")).agg(
        F.collect_list(F.struct("week", "points")).alias("starts"))
    zero = F.lit(0).cast(TOTAL_POINTS)
    scored = F.aggregate(F.filter("starts", lambda s: s["week"] >= F.col("trade_week")), zero,
                         lambda total, s: (total + s["points"]).cast(TOTAL_POINTS))
    judged = legs.withColumnRenamed("week", "trade_week").join(starts, keys, "left").select(
        "transaction_id", "league_id", "roster_id_to", "roster_id_from", F.coalesce(scored, zero).alias("scored"),
        F.coalesce("waiver_amount", F.lit(0)).alias("budget"))
    sides = F.array(
        F.struct(F.col("roster_id_to").alias("roster_id"), F.col("scored").alias("received"), zero.alias("given"), F.col("budget").alias("budget")),
        F.struct(F.col("roster_id_from").alias("roster_id"), zero.alias("received"), F.col("scored").alias("given"), (-F.col("budget")).alias("budget")))
    received, given = F.sum("side.received"), F.sum("side.given")
    return judged.select("transaction_id", "league_id", F.explode(sides).alias("side")).where("side.roster_id is not null").groupBy(
        "transaction_id", "league_id", F.col("side.roster_id").alias("roster_id")).agg(
        received.cast(TOTAL_POINTS).alias("received_points"), given.cast(TOTAL_POINTS).alias("given_points"),
        (received - given).cast(TOTAL_POINTS).alias("net_points"), F.sum("side.budget").alias("net_budget"))


def waiver_prices(moves: DataFrame) -> DataFrame:
    """What each player cost on waivers in a season, and how much less would have been enough.

    A winning bid is held against the highest losing bid of another roster for
    the same player, league and week that does not exceed it.  All bids of such
    an auction are sorted once; each row carries the last losing bid before it,
    and the last one by a roster other than that bid's.
    """
    won = F.col("status") == "complete"
    claims = moves.where("type = 'waiver' and status in ('complete', 'failed')").select(
        "league_id", "season", "week", F.col("player_add").alias("player_id"), "roster_id", "bid", won.alias("won")).dropna(
        subset=["player_id", "roster_id", "bid"])
    auction = Window.partitionBy("league_id", "week", "player_id").orderBy("bid", "won", "roster_id")
    earlier, so_far = auction.rowsBetween(Window.unboundedPreceding, -1), auction.rowsBetween(Window.unboundedPreceding, 0)
    foreign = F.col("last.roster_id") != F.col("roster_id")
    sorted_bids = claims.withColumn("last", F.last(F.when(~F.col("won"), F.struct("bid", "roster_id")), ignorenulls=True).over(earlier)).withColumn(
        "other", F.last(F.when(~F.col("won") & foreign, F.col("last.bid")), ignorenulls=True).over(so_far))
    rival = F.coalesce(F.when(foreign, F.col("last.bid")).otherwise(F.col("other")), F.lit(0))
    return sorted_bids.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if("won").alias("won"), F.median(F.when(F.col("won"), F.col("bid"))).alias("median_bid"),
        F.coalesce(F.sum(F.when(F.col("won"), F.col("bid") - rival)), F.lit(0)).alias("overpaid"))
