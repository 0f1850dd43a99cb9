"""The users, results, team score and matchup tables.

Keys are always league-scoped: a roster id means something only inside its
league, and a matchup id only inside its league and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.schemas import TEAM_POINTS

STARTER_RULES = ("exact", "substring")


def users(members: DataFrame, rosters: DataFrame, leagues: DataFrame) -> DataFrame:
    """Each league member with the league's season, display name and owned roster.

    A member owning no roster keeps one row with a NULL roster id; rosters
    whose owner is not a member do not appear.
    """
    owned = members.join(
        rosters.select("league_id", F.col("owner_id").alias("user_id"), "roster_id"),
        on=["league_id", "user_id"],
        how="left",
    )
    return owned.join(leagues.select("league_id", "season"), on="league_id", how="left").select(
        "league_id", "season", "user_id", F.col("display_name").alias("username"), "roster_id"
    )


def owned_lineups(lineups: DataFrame, users_table: DataFrame, weeks: DataFrame) -> DataFrame:
    """Lineups of completed weeks whose roster has an owning member.

    Filtering to completed weeks and to owned rosters before anything is
    exploded keeps the shuffle at one row per roster and week.
    """
    completed = lineups.join(weeks.select("league_id", "week"), on=["league_id", "week"], how="left_semi")
    owners = users_table.where(F.col("roster_id").isNotNull()).select(
        "league_id", "roster_id", "season", "user_id", "username"
    )
    return completed.join(owners, on=["league_id", "roster_id"], how="inner")


def _is_starter(starters, player_id, rule: str):
    if rule == "exact":
        hit = F.array_contains(starters, player_id)
    elif rule == "substring":
        hit = F.exists(starters, lambda s: F.instr(s, player_id) > 0)
    else:
        raise ValueError(f"starter rule must be one of {STARTER_RULES}, got {rule!r}")
    return F.coalesce(hit, F.lit(False))


def player_results(owned: DataFrame, starter_rule: str = "exact") -> DataFrame:
    """One row per scored player of an owned lineup, with the starter flag.

    ``starter_rule='exact'`` counts a player as starting when its id equals a
    starter id; ``'substring'`` reproduces the legacy rule that matched an id
    anywhere inside a starter id.
    """
    entries = owned.select(
        "league_id", "season", "week", "user_id", "username", "roster_id", "matchup_id", "starters",
        F.explode("players_points").alias("pp"),
    )
    return entries.select(
        "league_id", "season", "week", "user_id", "username", "roster_id", "matchup_id",
        F.col("pp.player_id").alias("player_id"),
        F.col("pp.points").alias("points"),
        _is_starter(F.col("starters"), F.col("pp.player_id"), starter_rule).alias("is_starter"),
    )


def starter_points(lineups: DataFrame, starter_rule: str = "exact") -> DataFrame:
    """Each lineup row with its starters' total in place of its player arrays.

    A lineup row already is one team-week, so the sum runs over its array in
    place, in the stage that scans it: only the total is ever shuffled.  NULL
    points are ignored and an all-NULL team scores NULL.
    """
    zero = F.lit(0).cast(TEAM_POINTS)
    rows = lineups.withColumn(
        "started",
        F.filter("players_points", lambda p: _is_starter(F.col("starters"), p["player_id"], starter_rule)),
    )
    total = F.aggregate(
        "started", zero, lambda acc, p: (acc + F.coalesce(p["points"], zero)).cast(TEAM_POINTS)
    )
    scored = F.exists("started", lambda p: p["points"].isNotNull())
    kept = [c for c in lineups.columns if c not in ("starters", "players_points")]
    return rows.select(
        *kept, (F.size("started") > 0).alias("has_starters"),
        F.when(scored, total).alias("points"),
    )


def team_scores(owned: DataFrame) -> DataFrame:
    """Starters' points per league, week and roster, for rosters in a matchup.

    ``owned`` are owned lineups that went through ``starter_points``.  Teams
    without starters, and byes, have no row.
    """
    return owned.where(F.col("matchup_id").isNotNull() & F.col("has_starters")).select(
        "league_id", "season", "week", "user_id", "username", "roster_id", "matchup_id", "points",
    )


def team_scores_from_results(results: DataFrame) -> DataFrame:
    """The same table computed from the results table by grouping."""
    starts = results.where(F.col("is_starter") & F.col("matchup_id").isNotNull())
    return starts.groupBy("league_id", "week", "roster_id").agg(
        F.first("season").alias("season"),
        F.first("user_id").alias("user_id"),
        F.first("username").alias("username"),
        F.first("matchup_id").alias("matchup_id"),
        F.sum("points").cast(TEAM_POINTS).alias("points"),
    ).select("league_id", "season", "week", "user_id", "username", "roster_id", "matchup_id", "points")


def matchups(scores: DataFrame) -> DataFrame:
    """Each team against each other team of its matchup, in both directions.

    A self-join on (league, week, matchup) with a roster inequality.  Both
    sides read the same columns, so their plans are identical and Spark
    computes and shuffles the team scores once, reusing the exchange.
    """
    keys = ["league_id", "week", "matchup_id"]
    r, c = scores.alias("r"), scores.alias("c")
    cond = [F.col(f"r.{k}") == F.col(f"c.{k}") for k in keys] + [F.col("r.roster_id") != F.col("c.roster_id")]
    return r.join(c, on=cond, how="inner").select(
        F.col("r.league_id").alias("league_id"),
        F.coalesce(F.col("r.season"), F.col("c.season")).alias("season"),
        F.col("r.week").alias("week"),
        F.col("r.matchup_id").alias("matchup_id"),
        F.col("r.roster_id").alias("roster_id_root"),
        F.col("r.user_id").alias("user_id_root"),
        F.col("r.username").alias("username_root"),
        F.col("r.points").alias("points_root"),
        F.col("c.roster_id").alias("roster_id_challenger"),
        F.col("c.user_id").alias("user_id_challenger"),
        F.col("c.username").alias("username_challenger"),
        F.col("c.points").alias("points_challenger"),
    )
