"""End-to-end reports: read the landed tables, build, write, return.

Each report writes its tables into a fresh database of the session catalog
and returns what it wrote, read back from the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchback.operators import analytics as an
from touchback.operators import payouts as po
from touchback.operators import schedule_search as ss
from touchback.operators import schedules as sc
from touchback.plans.league import LeagueTables
from touchback.sources import readers as rd
from touchback.sources.landed import Landed
from touchback.sources.warehouse import Warehouse

STANDINGS_COLUMNS = ("user_id", "username", "wins", "losses", "points", "mean_points")


def standings_report(spark: SparkSession, root: str) -> DataFrame:
    """All-time standings straight from the raw lineups, members, rosters, leagues and state."""
    tables = LeagueTables.at(spark, root)
    return an.standings(an.game_outcomes(tables.matchups)).select(*STANDINGS_COLUMNS)


def trade_report(spark: SparkSession, root: str) -> DataFrame:
    """What every traded player scored as a starter afterwards; written as a report table."""
    t = LeagueTables.at(spark, root)
    report = an.trade_returns(t.trades, t.results, t.players, t.users)
    warehouse = Warehouse.fresh(spark)
    warehouse.replace("trade_report", report)
    return warehouse.read("trade_report").orderBy("transaction_id", "week", "player_id", "username")


def scenario_tables(spark: SparkSession, root: str, highs: DataFrame | None = None) -> dict[str, DataFrame]:
    """The comparison of prize rules and the bonus by final place.

    ``highs`` may pass already computed weekly high scores, so a report that
    writes both tables builds the matchups only once.
    """
    t = LeagueTables.at(spark, root)
    land = t.landed
    past = rd.read_past_placements(land.past_placements)
    final = rd.read_final_placements(land.final_placements)
    prizes = rd.read_prize_table(land.prize_rules)
    paid = po.paid_placements(past)
    buy = po.buy_ins(t.users)
    hist = po.historical_profit(buy, po.winnings(paid))
    profits = po.placement_profit(prizes, paid, buy)
    if highs is None:
        highs = an.weekly_high_scores(t.matchups)
    comparison = po.compare_scenarios(
        hist, profits, po.weekly_bonus_profit(profits, an.weekly_wins(highs)),
        po.consolation_profit(profits, po.consolation_winnings(past)),
    )
    return {
        "compare_scenarios": comparison,
        "bonus_by_placement": po.bonus_by_placement(final, an.weekly_wins_by_league(highs)),
    }


def prize_scenario_report(spark: SparkSession, root: str) -> DataFrame:
    """Compare historical profit with three prize rules; write comparison, histogram and bonus tables."""
    warehouse = Warehouse.fresh(spark)
    warehouse.replace("weekly_high_scores", an.weekly_high_scores(LeagueTables.at(spark, root).matchups))
    built = scenario_tables(spark, root, highs=warehouse.read("weekly_high_scores"))
    warehouse.replace("compare_scenarios", built["compare_scenarios"])
    comparison = warehouse.read("compare_scenarios")
    warehouse.replace("profit_histogram", po.profit_histogram(comparison))
    warehouse.replace("bonus_by_placement", built["bonus_by_placement"])
    return comparison


def profit_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Users per profit series and bin, from the comparison of prize rules."""
    return po.profit_histogram(scenario_tables(spark, root)["compare_scenarios"])


#: Rounds of the schedule search; each further one draws four times as many pairings, for unmet leagues only.
SEARCH_ROUNDS = 4


def _search(spark: SparkSession, root: str, warehouse: Warehouse, rounds: int = SEARCH_ROUNDS) -> DataFrame:
    """Search every request, write the summaries and the unmet requests, and return the summaries.

    Each round's summaries are written before the next one asks which leagues are left.
    """
    land = Landed(spark, root)
    warehouse.replace("schedule_search", ss.search_chunks(land.schedule_teams, land.schedule_rules))
    for turn in range(1, rounds):
        left = ss.unmet_requests(warehouse.read("schedule_search")).where("reason = 'budget spent'").select("league_id")
        teams = land.schedule_teams.join(left, "league_id", "left_semi")
        if teams.isEmpty():
            break
        warehouse.append("schedule_search", ss.search_chunks(
            teams, land.schedule_rules, pairings=ss.PAIRINGS_PER_CHUNK * 4 ** turn, first=turn * ss.SEARCH_CHUNKS))
    chunks = warehouse.read("schedule_search")
    warehouse.replace("schedule_requests_unmet", ss.unmet_requests(chunks))
    return chunks


def select_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The kept schedules' games; requests without one go to ``schedule_requests_unmet``."""
    return ss.select_schedule(_search(spark, root, Warehouse.fresh(spark)))


def rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    return ss.rejection_counts(_search(spark, root, Warehouse.fresh(spark)))


def schedule_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    land = Landed(spark, root)
    return ss.schedule_pass_rate(land.schedule_teams, land.schedule_rules)


def schedule_maker(spark: SparkSession, root: str) -> DataFrame:
    """Search a schedule for every request; write games, grids, rejection counts and the unmet requests.

    The grid has eight columns; a league with more games a week has them all in ``schedule_games``.
    """
    warehouse = Warehouse.fresh(spark)
    chunks = _search(spark, root, warehouse)
    slot = F.row_number().over(Window.partitionBy("league_id", "week").orderBy("team_a"))
    warehouse.replace("schedule_games", ss.select_schedule(chunks).withColumn("slot", slot))
    warehouse.replace("schedule_grid", sc.schedule_grid(sc.schedule_long(warehouse.read("schedule_games"))))
    warehouse.replace("rejection_counts", ss.rejection_counts(chunks))
    counts = warehouse.read("rejection_counts")
    return counts.select("league_id", (F.col("passed") > 0).alias("found"), "tried")
