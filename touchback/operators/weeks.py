"""Completed weeks, the payloads a load needs, and which of them are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.schemas import TOTAL_POINTS

LEAGUE_PAYLOADS = ("league", "users", "rosters", "state")
WEEKLY_PAYLOADS = ("matchups", "transactions")


def completed_weeks(leagues: DataFrame, state: DataFrame) -> DataFrame:
    """Completed regular-season weeks of every league.

    The cut-off is the playoff start week for a season before the current one,
    otherwise the current week; weeks 1 to cut-off minus 1 are complete.  The
    current state is a one-row table, read through one scalar subquery, so no
    join (and no cross join) is planned for it.
    """
    clock = state.select(F.struct("season", "week")).scalar()
    cutoff = F.when(F.col("season") < clock.getField("season"), F.col("playoff_week_start")).otherwise(
        clock.getField("week"))
    return (
        leagues.select("league_id", "season", cutoff.alias("cutoff"))
        .where(F.col("season").isNotNull() & (F.col("cutoff") > 1))
        .select("league_id", "season", F.explode(F.sequence(F.lit(1), F.col("cutoff") - 1)).alias("week"))
    )


def payload_manifest(leagues: DataFrame, weeks: DataFrame) -> DataFrame:
    """Every payload a league's load needs: four per league and two per completed week."""
    per_league = leagues.select(
        "league_id",
        F.explode(F.array(*[F.lit(p) for p in LEAGUE_PAYLOADS])).alias("payload"),
        F.lit(None).cast("int").alias("week"),
    )
    per_week = weeks.select(
        "league_id",
        F.explode(F.array(*[F.lit(p) for p in WEEKLY_PAYLOADS])).alias("payload"),
        "week",
    )
    return per_league.unionByName(per_week)


def payload_gaps(manifest: DataFrame, leagues: DataFrame, members: DataFrame, rosters: DataFrame,
                 lineups: DataFrame, season_state: DataFrame) -> DataFrame:
    """Manifest rows whose payload has not landed.

    Transactions are never reported, because a week without transactions
    lands no rows.  The state payload is global: it is missing only when the
    season clock has no snapshot at all.
    """
    no_week = F.lit(-1)
    landed = (
        leagues.select("league_id", F.lit("league").alias("payload"), no_week.alias("wk"))
        .unionByName(members.select("league_id", F.lit("users").alias("payload"), no_week.alias("wk")))
        .unionByName(rosters.select("league_id", F.lit("rosters").alias("payload"), no_week.alias("wk")))
        .unionByName(lineups.select("league_id", F.lit("matchups").alias("payload"), F.col("week").alias("wk")))
        .distinct()
    )
    state_missing = season_state.select((F.count(F.lit(1)) == 0).alias("m")).scalar()
    wanted = manifest.where(
        (F.col("payload") != "transactions") & ((F.col("payload") != "state") | state_missing)
    ).withColumn("wk", F.coalesce(F.col("week"), no_week))
    missing = wanted.join(landed, on=["league_id", "payload", "wk"], how="left_anti")
    # the state payload is never in ``landed``; keep it only when no snapshot exists
    return missing.select("league_id", "payload", "week")


def landing_report(lineups: DataFrame, quarantine: DataFrame) -> DataFrame:
    """What landed of every league's week: whether its latest fetch was ``broken``, its ``teams`` and all their ``points``.

    ``lineups`` are current lineups with exact points, bench included; a week of which
    nothing could be read has 0 teams and 0 points.
    """
    keys = ["league_id", "week"]
    week_points = F.aggregate("players_points", F.lit(0).cast(TOTAL_POINTS), lambda total, p: (
        total + F.coalesce(p["points"], F.lit(0))).cast(TOTAL_POINTS))
    read = lineups.groupBy(*keys).agg(F.count("*").alias("teams"), F.sum(week_points).alias("points"), F.max("fetched_at").alias("read_at"))
    failed = quarantine.where("payload = 'lineups'").groupBy(*keys).agg(F.max("fetched_at").alias("failed_at"))
    return read.join(failed, keys, "full").select(
        *keys, F.coalesce(F.col("failed_at") > F.col("read_at"), F.col("failed_at").isNotNull()).alias("broken"),
        F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"), F.coalesce("points", F.lit(0)).cast(TOTAL_POINTS).alias("points"))
