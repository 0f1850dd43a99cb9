"""Reprice past seasons under other prize rules.

Joins and sums over recorded results, with no simulation.  Scenarios are
rows, so one plan prices all of them; the wide comparison is a pivot at the
very end.  Every fee, bonus and share is a parameter with the league's
current rule as its default.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.schemas import MONEY, SCENARIOS, TOTAL_MONEY

# League rules in force when the analysis was written: the current buy-in per
# season, the proposed one, the weekly high-score bonus, the consolation
# refund, the first season of hosted results, the pot reserved per scenario
# (for weekly bonuses and the consolation refund) and the prize shares of
# places 1, 2 and 3.
CURRENT_BUY_IN = 35
PROPOSED_BUY_IN = 50
WEEKLY_BONUS = 10
CONSOLATION_REFUND = 50
FIRST_YEAR = 2019
RESERVES = {"scenario_1": 0, "scenario_2": 140, "scenario_3": 50}
SHARES = (225, 150, 45)
CONSOLATION_PLACE = 4

# Histogram of profits: 23 bins of width 25 from -200 to 375, the last bin
# closed on the right.
HIST_LOW, HIST_HIGH, HIST_BINS = -200, 375, 23

PROFIT_SERIES = ("hist_profit", "scenario_1_profit", "scenario_2_profit", "scenario_3_profit")


def _money(col) -> F.Column:
    return col.cast(TOTAL_MONEY)


def paid_placements(past: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Complete past placement rows from ``first_year`` on with a positive payout."""
    return past.dropna().where((F.col("payout") > 0) & (F.col("year") >= first_year))


def winnings(paid: DataFrame) -> DataFrame:
    """Total past payout per user id."""
    return paid.groupBy("user_id").agg(_money(F.sum("payout")).alias("payout"))


def buy_ins(users_table: DataFrame, fee: int = CURRENT_BUY_IN) -> DataFrame:
    """Seasons played (distinct leagues, members without a roster included) and buy-ins paid."""
    seasons = users_table.groupBy("user_id").agg(F.count_distinct("league_id").alias("seasons"))
    return seasons.withColumn("total_buy_in", _money(F.col("seasons") * F.lit(fee)))


def historical_profit(buy: DataFrame, won: DataFrame) -> DataFrame:
    """Past winnings (0 when none) minus buy-ins per user."""
    joined = buy.join(won, on="user_id", how="left")
    payout = _money(F.coalesce(F.col("payout"), F.lit(0)))
    return joined.select(
        "user_id", "seasons", "total_buy_in", payout.alias("payout"),
        _money(payout - F.col("total_buy_in")).alias("profit"),
    )


def prize_table(final: DataFrame, leagues: DataFrame, fee: int = PROPOSED_BUY_IN,
                reserves: Mapping[str, int] = RESERVES, shares: Sequence[int] = SHARES) -> DataFrame:
    """A prize table per completed league: (pot - reserve) x share, each rounded to cents.

    The pot is the buy-in times the league's roster count.  Scenarios and
    places are exploded from literal arrays, so the table is one narrow pass
    over the completed leagues.
    """
    completed = final.select("league_id").distinct().join(
        leagues.select("league_id", "total_rosters"), on="league_id", how="inner"
    )
    total_share = sum(shares)
    rules = F.array(*[F.struct(F.lit(s).alias("scenario"), F.lit(r).alias("reserve"))
                      for s, r in reserves.items()])
    places = F.array(*[F.struct(F.lit(i + 1).alias("placement"), F.lit(s).alias("share"))
                       for i, s in enumerate(shares)])
    rows = completed.select(
        "league_id", (F.col("total_rosters") * fee).cast("decimal(18,2)").alias("pot"),
        F.explode(rules).alias("rule"),
    ).select("league_id", "pot", "rule", F.explode(places).alias("place"))
    exact = (F.col("pot") - F.col("rule.reserve")) * F.col("place.share") / F.lit(total_share)
    return rows.select(
        "league_id", F.col("rule.scenario").alias("scenario"),
        F.col("place.placement").alias("placement"),
        F.round(exact, 2).cast(MONEY).alias("prize"),
    )


def placement_profit(prizes: DataFrame, paid: DataFrame, buy: DataFrame,
                     fee: int = PROPOSED_BUY_IN, scenarios: Sequence[str] = SCENARIOS) -> DataFrame:
    """Each user's paid places repriced under every scenario, minus the new buy-in.

    Users with no paid place win 0.  A place the prize table does not price
    adds 0.
    """
    repriced = (
        paid.select("user_id", "placement")
        .join(prizes.select("scenario", "placement", "prize"), on="placement", how="inner")
        .groupBy("user_id", "scenario")
        .agg(F.sum("prize").alias("won"))
    )
    per_scenario = buy.select(
        "user_id", "seasons", F.explode(F.array(*[F.lit(s) for s in scenarios])).alias("scenario")
    )
    joined = per_scenario.join(repriced, on=["user_id", "scenario"], how="left")
    won = _money(F.coalesce(F.col("won"), F.lit(0)))
    return joined.select(
        "scenario", "user_id", won.alias("winnings"),
        _money(won - F.col("seasons") * F.lit(fee)).alias("profit"),
    )


def weekly_bonus_profit(profits: DataFrame, wins: DataFrame, bonus: int = WEEKLY_BONUS,
                        scenario: str = "scenario_2") -> DataFrame:
    """A scenario's profit plus the weekly high-score bonuses each user won (0 when none)."""
    base = profits.where(F.col("scenario") == scenario).select("user_id", "profit")
    won = F.coalesce(F.col("weekly_wins"), F.lit(0)).cast("bigint")
    joined = base.join(wins, on="user_id", how="left").select("user_id", "profit", won.alias("weekly_wins"))
    extra = F.col("weekly_wins") * F.lit(bonus)
    return joined.select("user_id", "weekly_wins", _money(extra).alias("weekly_profit"), _money(F.col("profit") + extra).alias("profit"))


def consolation_winnings(past: DataFrame, refund: int = CONSOLATION_REFUND,
                         first_year: int = FIRST_YEAR, place: int = CONSOLATION_PLACE) -> DataFrame:
    """Refunds owed to consolation-bracket winners: ``refund`` per title since ``first_year``."""
    titles = (
        past.dropna()
        .where((F.col("placement") == place) & (F.col("year") >= first_year))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    return titles.withColumn("winning", _money(F.col("titles") * F.lit(refund)))


def consolation_profit(profits: DataFrame, refunds: DataFrame, scenario: str = "scenario_3") -> DataFrame:
    """A scenario's profit plus each user's consolation refunds (0 when none)."""
    base = profits.where(F.col("scenario") == scenario).select("user_id", "profit")
    joined = base.join(refunds.select("user_id", "winning"), on="user_id", how="left")
    winning = _money(F.coalesce(F.col("winning"), F.lit(0)))
    return joined.select("user_id", winning.alias("winning"),
                         _money(F.col("profit") + winning).alias("profit"))


def compare_scenarios(hist: DataFrame, profits: DataFrame, bonus: DataFrame,
                      consolation: DataFrame) -> DataFrame:
    """One row per user: historical profit next to the three scenario profits.

    The inputs are stacked as (user, series, profit) rows and pivoted with
    one grouped aggregation, so the users are shuffled once.
    """
    stacked = (
        hist.select("user_id", F.lit("hist_profit").alias("series"), "profit")
        .unionByName(profits.where(F.col("scenario") == "scenario_1")
                     .select("user_id", F.lit("scenario_1_profit").alias("series"), "profit"))
        .unionByName(bonus.select("user_id", F.lit("scenario_2_profit").alias("series"), "profit"))
        .unionByName(consolation.select("user_id", F.lit("scenario_3_profit").alias("series"), "profit"))
    )
    return stacked.groupBy("user_id").agg(
        *[_money(F.max(F.when(F.col("series") == s, F.col("profit")))).alias(s) for s in PROFIT_SERIES]
    )


def profit_histogram(comparison: DataFrame, low: int = HIST_LOW, high: int = HIST_HIGH,
                     bins: int = HIST_BINS) -> DataFrame:
    """Users per profit series in equal-width bins; the last bin includes its right edge.

    Profits outside [low, high] are ignored; empty bins show 0.
    """
    width = (high - low) / bins
    long = comparison.unpivot(["user_id"], list(PROFIT_SERIES), "series", "profit").where(
        F.col("profit").between(low, high)
    )
    binned = long.select(
        "series", F.least(F.width_bucket(F.col("profit"), F.lit(low), F.lit(high), F.lit(bins)),
                          F.lit(bins)).cast("int").alias("bin")
    ).groupBy("series", "bin").agg(F.count(F.lit(1)).alias("users"))
    grid = comparison.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in PROFIT_SERIES])).alias("series"),
    ).select("series", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(binned, on=["series", "bin"], how="left").select(
        "series", "bin",
        (F.lit(low) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("bin_low"),
        (F.lit(low) + F.col("bin") * F.lit(width)).cast("double").alias("bin_high"),
        F.coalesce(F.col("users"), F.lit(0)).alias("users"),
    )


def bonus_by_placement(final: DataFrame, wins_by_league: DataFrame, bonus: int = WEEKLY_BONUS) -> DataFrame:
    """Per final place: weekly high scores won, their bonus value, and the bonus per season."""
    joined = final.select("league_id", "placement", "user_id").join(
        wins_by_league, on=["user_id", "league_id"], how="left"
    )
    agg = joined.groupBy("placement").agg(
        F.sum(F.coalesce(F.col("weekly_wins"), F.lit(0))).cast("bigint").alias("weekly_wins"),
        F.count_distinct("league_id").alias("seasons"),
    )
    return agg.select(
        "placement", "weekly_wins",
        (F.col("weekly_wins") * F.lit(bonus)).cast("bigint").alias("weekly_payout"),
        "seasons",
        ((F.col("weekly_wins") * F.lit(bonus)).cast("double") / F.col("seasons")).alias("avg_final_payout"),
    )
