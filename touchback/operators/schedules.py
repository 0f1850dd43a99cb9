"""Round-robin schedules as tables: generate, label, audit.

A league's teams are seated 0 to n-1 (plus a bye seat when n is odd).  Round
r of a cycle pairs seats with the circle method: the last seat stays, the
others rotate by m/2 each round.  Games come from exploding weeks and slots
per league and joining seat numbers back to team names, so nothing collects
a league's teams into one array.

Random seatings sort the teams by a seeded hash of (seed, league, cycle,
team); the same seed gives the same schedule on any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchback.functions.columns import seeded_hash

SEASON_WEEKS = 14
RAPID_RATE = 3
MAX_SLOTS = 8
DEFAULT_SEED = 2024


def league_teams(schedule_teams: DataFrame) -> DataFrame:
    """Distinct team names per league, compared exactly."""
    return schedule_teams.select("league_id", "team").distinct()


def _seats(teams: DataFrame, weeks: int | None, seed: int | None) -> DataFrame:
    """(league_id, cycle, seat, team, n, m): one seating per cycle that ``weeks`` take, or a single one.

    The seating is canonical when seed is None.
    """
    sized = teams.select("league_id", "team", F.count(F.lit(1)).over(Window.partitionBy("league_id")).alias("n"))
    sized = sized.withColumn("m", F.col("n") + F.col("n") % 2)
    last = F.lit(0) if weeks is None else F.ceil(F.lit(weeks) / (F.col("m") - 1)).cast("int") - 1
    per_cycle = sized.withColumn("cycle", F.explode(F.sequence(F.lit(0), last)))
    order = [F.col("team")] if seed is None else [seeded_hash(F.lit(seed), "league_id", "cycle", "team"), F.col("team")]
    by_cycle = Window.partitionBy("league_id", "cycle").orderBy(*order)
    return per_cycle.select("league_id", "cycle", "team", (F.row_number().over(by_cycle) - 1).alias("seat"), "n", "m")


def _games(seats: DataFrame, weeks: F.Column, repeat: bool = False) -> DataFrame:
    """Games per (league, week, slot) with seats resolved to team names.

    ``weeks`` is a column of the league's (n, m) row; with ``repeat`` every
    week replays the first cycle's seating instead of starting a new one.
    """
    sizes = seats.select("league_id", "n", "m").distinct()
    rounds = F.col("m") - 1
    cycle = F.lit(0) if repeat else F.floor((F.col("week") - 1) / rounds).cast("int")
    grid = sizes.select(
        "league_id", "m", F.explode(F.sequence(F.lit(1), weeks)).alias("week")
    ).select(
        "league_id", "m", "week",
        cycle.alias("cycle"),
        F.pmod(F.col("week") - 1, rounds).alias("round"),
        F.explode(F.sequence(F.lit(0), (F.col("m") / 2).cast("int") - 1)).alias("j"),
    )
    shift = F.col("round") * (F.col("m") / 2).cast("int")
    games = grid.select(
        "league_id", "week", "cycle", "round", (F.col("j") + 1).alias("slot"),
        F.pmod(F.col("j") + shift, rounds).alias("seat_x"),
        F.when(F.col("j") == 0, rounds).otherwise(F.pmod(rounds - F.col("j") + shift, rounds)).alias("seat_y"),
    )
    names = seats.select("league_id", "cycle", "seat", "team")
    x = names.withColumnsRenamed({"seat": "seat_x", "team": "team_x"})
    y = names.withColumnsRenamed({"seat": "seat_y", "team": "team_y"})
    named = (
        games.join(x, on=["league_id", "cycle", "seat_x"], how="left")
        .join(y, on=["league_id", "cycle", "seat_y"], how="left")
    )
    both = F.col("team_x").isNotNull() & F.col("team_y").isNotNull()
    return named.select(
        "league_id", "week", "round", "slot",
        F.when(both, F.least("team_x", "team_y")).otherwise(F.coalesce("team_x", "team_y")).alias("team_a"),
        F.when(both, F.greatest("team_x", "team_y")).alias("team_b"),
    )


def canonical_schedule(schedule_teams: DataFrame, weeks: int = SEASON_WEEKS) -> DataFrame:
    """The unshuffled schedule: teams seated in code-point order, the cycle repeated."""
    seats = _seats(league_teams(schedule_teams), None, None)
    games = _games(seats, F.lit(weeks), repeat=True)
    return games.select("league_id", "week", "slot", "team_a", "team_b")


def round_robin(schedule_teams: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One random round robin per league: rounds 1 to m-1, every pair once."""
    seats = _seats(league_teams(schedule_teams), None, seed)
    games = _games(seats, F.col("m") - 1)
    return games.select("league_id", F.col("week").alias("round"), "team_a", "team_b")


def season_schedule(schedule_teams: DataFrame, seed: int = DEFAULT_SEED, weeks: int = SEASON_WEEKS) -> DataFrame:
    """A random season: cycles of m-1 weeks, each with its own random seating."""
    seats = _seats(league_teams(schedule_teams), weeks, seed)
    return _games(seats, F.lit(weeks)).select("league_id", "week", "team_a", "team_b")


def schedule_long(schedule: DataFrame) -> DataFrame:
    """One labelled game per row: '[A, B]', or '[A]' against the bye."""
    mu = F.when(
        F.col("team_b").isNull(), F.concat(F.lit("["), "team_a", F.lit("]"))
    ).otherwise(F.concat(F.lit("["), "team_a", F.lit(", "), "team_b", F.lit("]")))
    return schedule.select("league_id", "week", "slot", mu.alias("mu"))


def schedule_grid(long: DataFrame, slots: int = MAX_SLOTS) -> DataFrame:
    """One row per league and week, one column per game slot."""
    return long.groupBy("league_id", "week").agg(
        *[F.max(F.when(F.col("slot") == k, F.col("mu"))).alias(f"slot_{k}") for k in range(1, slots + 1)]
    )


def _real_games(matchup_rows: DataFrame) -> DataFrame:
    return matchup_rows.where(F.col("roster_id_root") < F.col("roster_id_challenger")).select(
        "league_id", F.col("roster_id_root").alias("roster_a"),
        F.col("roster_id_challenger").alias("roster_b"), "week",
    ).distinct()


def rematches(matchup_rows: DataFrame) -> DataFrame:
    """Every earlier/later pair of meetings of the same two rosters in a league."""
    games = _real_games(matchup_rows)
    x = games.withColumnRenamed("week", "week_x")
    y = games.withColumnRenamed("week", "week_y")
    return x.join(y, on=["league_id", "roster_a", "roster_b"]).where(F.col("week_x") < F.col("week_y")).select(
        "league_id", "roster_a", "roster_b", "week_x", "week_y",
        (F.col("week_y") - F.col("week_x")).alias("week_diff"),
    )


def check_rematch_gap(matchup_rows: DataFrame, rapid_rate: int = RAPID_RATE) -> DataFrame:
    """Per league: the closest rematch gap, and whether none is within ``rapid_rate`` weeks.

    The closest gap of any two meetings is the closest gap of consecutive
    ones, so a ``lag`` per pair replaces the all-pairs self-join.
    """
    games = _real_games(matchup_rows)
    pair = Window.partitionBy("league_id", "roster_a", "roster_b").orderBy("week")
    gaps = games.withColumn("gap", F.col("week") - F.lag("week").over(pair))
    return gaps.groupBy("league_id").agg(F.min("gap").cast("int").alias("closest_gap")).select(
        "league_id", "closest_gap",
        F.coalesce(F.col("closest_gap") > rapid_rate, F.lit(True)).alias("passes"),
    )


def _ordered_pairs(rules: DataFrame, rule: str, extra: Iterable[str] = ()) -> DataFrame:
    return rules.where(F.col("rule") == rule).select(
        "league_id", F.least("team_a", "team_b").alias("team_a"),
        F.greatest("team_a", "team_b").alias("team_b"), *extra,
    ).distinct()


def first_meetings(schedule_rules: DataFrame, schedule: DataFrame,
                   banned_weeks: Iterable[int] = (1, SEASON_WEEKS)) -> DataFrame:
    """First week each featured pair meets, and whether it falls in a banned week."""
    pairs = _ordered_pairs(schedule_rules, "marquee")
    games = schedule.where(F.col("team_b").isNotNull()).select("league_id", "team_a", "team_b", "week")
    met = pairs.join(games, on=["league_id", "team_a", "team_b"], how="left").groupBy(
        "league_id", "team_a", "team_b"
    ).agg(F.min("week").alias("first_week"))
    return met.withColumn(
        "banned", F.coalesce(F.col("first_week").isin(*banned_weeks), F.lit(False))
    )


def check_marquee(schedule_teams: DataFrame, meetings: DataFrame) -> DataFrame:
    """Per league: featured pairs first meet in distinct, allowed weeks."""
    per_league = meetings.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.bool_and(F.col("first_week").isNotNull() & ~F.col("banned")).alias("ok"),
        F.count_distinct("first_week").alias("weeks"),
    )
    leagues = schedule_teams.select("league_id").distinct()
    joined = leagues.join(per_league, on="league_id", how="left")
    pairs = F.coalesce(F.col("pairs"), F.lit(0))
    passes = (pairs == 0) | (F.col("ok") & (F.col("weeks") == pairs))
    return joined.select("league_id", pairs.cast("bigint").alias("pairs"), passes.alias("passes"))


def check_pinned(schedule_teams: DataFrame, schedule_rules: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per league: every pinned pair plays in its pinned week."""
    pins = _ordered_pairs(schedule_rules, "pin", ["week"])
    games = schedule.where(F.col("team_b").isNotNull()).select("league_id", "team_a", "team_b", "week")
    violated = pins.join(games, on=["league_id", "team_a", "team_b", "week"], how="left_anti")
    counts = pins.groupBy("league_id").agg(F.count(F.lit(1)).alias("pins")).join(
        violated.groupBy("league_id").agg(F.count(F.lit(1)).alias("violations")), on="league_id", how="left"
    )
    leagues = schedule_teams.select("league_id").distinct()
    joined = leagues.join(counts, on="league_id", how="left")
    pins_n = F.coalesce(F.col("pins"), F.lit(0)).cast("bigint")
    viol = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return joined.select("league_id", pins_n.alias("pins"), viol.alias("violations"), (viol == 0).alias("passes"))
