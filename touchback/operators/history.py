"""Questions that span seasons, rosters or managers: lineage, records, luck, pickups and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchback.schemas import TOTAL_MONEY, TOTAL_POINTS
from touchback.session import checkpoint_root

BUY_IN = 35


def league_lineage(leagues: DataFrame) -> DataFrame:
    """The first season of each league and the number of each season.

    Every league points at the season before it.  Each turn replaces the pointer
    by the pointer's own, which doubles its reach, until all point at a first
    season; what is still on its way when nothing changes any more runs in a
    circle and has no first season.
    """
    checkpoint_root(leagues.sparkSession)
    known = leagues.select(F.col("league_id").alias("previous_league_id"), F.lit(True).alias("known"))
    links = leagues.select("league_id", "season", "previous_league_id").join(known, "previous_league_id", "left")
    links = links.select("league_id", "season", F.when(F.col("known"), F.col("previous_league_id")).alias("before"),
                         F.col("league_id").alias("first"), F.lit(1).alias("number"))
    # first and number describe the path walked so far; before is where it goes on, null at its end.
    seen = None
    while True:
        links = links.checkpoint()
        walking = links.where("before is not null").count()
        if walking in (0, seen):
            break
        seen = walking
        ahead = links.select(F.col("league_id").alias("before"), F.col("before").alias("next"), F.col("first").alias("far"), F.col("number").alias("more"))
        links = links.join(ahead, "before", "left").select(
            "league_id", "season", F.col("next").alias("before"), F.coalesce("far", "first").alias("first"),
            (F.col("number") + F.coalesce("more", F.lit(0))).alias("number"))
    ended = F.col("before").isNull()
    return links.select("league_id", "season", F.when(ended, F.col("first")).alias("first_league_id"),
                        F.when(ended, F.col("number")).cast("int").alias("season_number"))


def league_history(lineage: DataFrame, users: DataFrame, outcomes: DataFrame, placements: DataFrame) -> DataFrame:
    """Every manager's seasons, record, points and titles in each league's history."""
    seasons = lineage.where("first_league_id is not null").select("league_id", "first_league_id", "season_number")
    key = ["first_league_id", "user_id"]
    people = users.join(seasons, "league_id").groupBy(*key).agg(
        F.max_by("username", F.struct("season_number", "league_id")).alias("username"), F.count_distinct("league_id").alias("seasons"))
    records = outcomes.withColumn("user_id", F.col("user_id_root")).join(seasons, "league_id").groupBy(*key).agg(
        F.count_if(F.col("result") == "win").alias("wins"), F.count_if(F.col("result") == "loss").alias("losses"), F.sum("points_root").alias("points"))
    titles = placements.where("placement = 1").join(seasons, "league_id").groupBy(*key).agg(F.count_distinct("league_id").alias("titles"))
    joined = people.join(records, key, "left").join(titles, key, "left")
    zero = F.lit(0)
    return joined.select(*key, "username", "seasons", F.coalesce("wins", zero).alias("wins"), F.coalesce("losses", zero).alias("losses"),
                         F.coalesce("points", zero).cast(TOTAL_POINTS).alias("points"), F.coalesce("titles", zero).alias("titles"))


def pickup_returns(moves: DataFrame, results: DataFrame) -> DataFrame:
    """What each completed pickup scored as a starter for its team, until the team picks the player up again.

    Pickups and starts are sorted together once, by player and week, and every start
    takes the last pickup before it; a pickup's own week counts.
    """
    columns = ("transaction_id", "season", "week", "bid")
    keys = ("league_id", "roster_id", "player_id")
    pickups = moves.where("status = 'complete' and player_add is not null").select(
        "league_id", "roster_id", F.col("player_add").alias("player_id"), "week", F.struct(*columns).alias("pickup"))
    starts = results.where("is_starter").select(*keys, "week", "points", F.lit(1).alias("start"))
    before = Window.partitionBy(*keys).orderBy("week", F.col("start").asc_nulls_first(), "pickup.transaction_id")
    owned = pickups.unionByName(starts, allowMissingColumns=True).withColumn("pickup", F.last("pickup", ignorenulls=True).over(before))
    return owned.where("pickup is not null").groupBy(*keys, "pickup").agg(
        F.count("start").alias("starts"), F.coalesce(F.sum("points"), F.lit(0)).cast(TOTAL_POINTS).alias("points")).select(
        "pickup.transaction_id", "league_id", "pickup.season", "pickup.week", "roster_id", "player_id", "pickup.bid", "starts", "points")


def placement_audit(placements: DataFrame, leagues: DataFrame, members: DataFrame, buy_in: int = BUY_IN) -> DataFrame:
    """Missing, surplus and unknown places of each finished or placed league, and payouts against the pot."""
    known = members.select("league_id", "user_id").distinct().withColumn("member", F.lit(True))
    sizes = leagues.select("league_id", "status", F.col("total_rosters").alias("teams"))
    rows = placements.join(known, ["league_id", "user_id"], "left").join(sizes.select("league_id", "teams"), "league_id", "left")
    found = rows.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("placed"), F.count_distinct(F.when(F.col("placement").between(1, F.col("teams")), F.col("placement"))).alias("places"),
        F.count_if(F.col("user_id").isNull()).alias("no_user"), F.count_if(F.col("user_id").isNotNull() & F.col("member").isNull()).alias("non_members"),
        F.sum("payout").alias("paid"))
    joined = sizes.join(found, "league_id", "full").where("placed is not null or status = 'complete'")
    count = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("placed", "places", "no_user", "non_members")}
    return joined.select(
        "league_id", F.col("teams").cast("int").alias("teams"), count["placed"].alias("placed"), (F.col("teams") - count["places"]).alias("missing_places"),
        F.when(F.col("teams").isNotNull(), count["placed"] - count["places"]).alias("surplus_rows"), count["no_user"].alias("no_user"),
        count["non_members"].alias("non_members"), (F.coalesce("paid", F.lit(0)) - F.col("teams") * buy_in).cast(TOTAL_MONEY).alias("payout_gap"))


def schedule_luck(outcomes: DataFrame, scores: DataFrame) -> DataFrame:
    """Each team's wins beside those expected if it had met every other team of its league each week."""
    week = Window.partitionBy("league_id", "week")
    others = F.count(F.lit(1)).over(week) - 1
    below = F.rank().over(week.orderBy(F.col("points").asc_nulls_last())) - 1
    share = F.when(F.col("points").isNotNull() & (others > 0), below / others).otherwise(0.0)
    shares = scores.select("league_id", "week", F.col("roster_id").alias("roster_id_root"), share.alias("share"))
    games = outcomes.join(shares, ["league_id", "week", "roster_id_root"], "left")
    return games.groupBy("league_id", F.col("roster_id_root").alias("roster_id")).agg(
        F.max("season").alias("season"), F.max("user_id_root").alias("user_id"), F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == "win").alias("wins"), F.sum("share").alias("expected_wins"))


def head_to_head(matchup_rows: DataFrame) -> DataFrame:
    """The all-time record between every two managers who have met."""
    games = matchup_rows.where("user_id_root < user_id_challenger")
    a, b = F.col("points_root"), F.col("points_challenger")
    return games.groupBy(F.col("user_id_root").alias("user_a"), F.col("user_id_challenger").alias("user_b")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(a > b).alias("wins_a"), F.count_if(a < b).alias("wins_b"),
        F.count_if(F.coalesce(a == b, F.lit(True))).alias("ties"),
        *(F.coalesce(F.sum(p), F.lit(0)).cast(TOTAL_POINTS).alias(name) for p, name in ((a, "points_a"), (b, "points_b"))))
