"""Runnable jobs: each reads a folder of landed tables and returns one table.

Every job takes ``(spark, root)`` where ``root`` holds the landed tables as
``<name>.parquet`` datasets, and returns a lazy DataFrame with the table's
declared columns.  Jobs that write take their output location from the
session (``spark.sql.warehouse.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchback.operators import analytics as an
from touchback.operators import decisions as de
from touchback.operators import forecasts as fo
from touchback.operators import history as hi
from touchback.operators import payouts as po
from touchback.operators import ratings as ra
from touchback.operators import schedules as sc
from touchback.operators import transactions as tr
from touchback.operators import weeks as wk
from touchback.plans.league import LeagueTables
from touchback.plans.loads import RESULT_COLUMNS
from touchback.sources import readers as rd
from touchback.sources.landed import Landed

def _tables(spark: SparkSession, root: str, starter_rule: str = "exact") -> LeagueTables:
    return LeagueTables.at(spark, root, starter_rule)


# sources
def read_leagues(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).leagues


def read_season_state(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).state


def read_members(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).members


def read_rosters(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).rosters


def read_lineups(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).lineups


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).raw_transactions


def read_players(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).players


def read_final_placements(spark: SparkSession, root: str) -> DataFrame:
    return rd.read_final_placements(Landed(spark, root).final_placements)


def read_past_placements(spark: SparkSession, root: str) -> DataFrame:
    return rd.read_past_placements(Landed(spark, root).past_placements)


def read_prize_table(spark: SparkSession, root: str) -> DataFrame:
    return rd.read_prize_table(Landed(spark, root).prize_rules)


# weeks and payloads
def completed_weeks(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).weeks


def payload_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return wk.payload_manifest(t.leagues, t.weeks)


def payload_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    land = t.landed
    return wk.payload_gaps(
        wk.payload_manifest(t.leagues, t.weeks), land.leagues, land.members, land.rosters,
        land.lineups, land.season_state,
    )


# league tables
def users(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).users


def player_results(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).results.select(*RESULT_COLUMNS)


def player_results_substring(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root, "substring").results.select(*RESULT_COLUMNS)


def team_scores(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).scores


def matchups(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).matchups


def league_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).transactions


def free_agent_moves(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).free_agents


def trade_player_legs(spark: SparkSession, root: str) -> DataFrame:
    return tr.trade_player_legs(_tables(spark, root).transactions)


def trade_budget_legs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return tr.trade_budget_legs(t.transactions, t.leagues)


def trades(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).trades


# analytics
def game_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return an.game_outcomes(_tables(spark, root).matchups)


def standings(spark: SparkSession, root: str) -> DataFrame:
    return an.standings(an.game_outcomes(_tables(spark, root).matchups))


def standings_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return an.standings_with_ties(_tables(spark, root).matchups)


def weekly_high_scores(spark: SparkSession, root: str) -> DataFrame:
    return an.weekly_high_scores(_tables(spark, root).matchups)


def weekly_wins(spark: SparkSession, root: str) -> DataFrame:
    return an.weekly_wins(an.weekly_high_scores(_tables(spark, root).matchups))


def weekly_wins_by_league(spark: SparkSession, root: str) -> DataFrame:
    return an.weekly_wins_by_league(an.weekly_high_scores(_tables(spark, root).matchups))


def trade_returns(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return an.trade_returns(t.trades, t.results, t.players, t.users)


def trade_returns_receiver_only(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return an.trade_returns(t.trades, t.results, t.players, t.users, receiver_only=True)


# payouts
def _past(spark: SparkSession, root: str) -> DataFrame:
    return rd.read_past_placements(Landed(spark, root).past_placements)


def paid_placements(spark: SparkSession, root: str) -> DataFrame:
    return po.paid_placements(_past(spark, root))


def winnings(spark: SparkSession, root: str) -> DataFrame:
    return po.winnings(po.paid_placements(_past(spark, root)))


def buy_ins(spark: SparkSession, root: str) -> DataFrame:
    return po.buy_ins(_tables(spark, root).users)


def historical_profit(spark: SparkSession, root: str) -> DataFrame:
    buy = po.buy_ins(_tables(spark, root).users)
    return po.historical_profit(buy, po.winnings(po.paid_placements(_past(spark, root)))).orderBy("profit", "user_id")


def prize_table(spark: SparkSession, root: str) -> DataFrame:
    return po.prize_table(read_final_placements(spark, root), _tables(spark, root).leagues)


def _placement_profit(spark: SparkSession, root: str) -> DataFrame:
    return po.placement_profit(
        read_prize_table(spark, root), po.paid_placements(_past(spark, root)),
        po.buy_ins(_tables(spark, root).users),
    )


def placement_profit(spark: SparkSession, root: str) -> DataFrame:
    return _placement_profit(spark, root)


def consolation_winnings(spark: SparkSession, root: str) -> DataFrame:
    return po.consolation_winnings(_past(spark, root))


def consolation_profit(spark: SparkSession, root: str) -> DataFrame:
    return po.consolation_profit(_placement_profit(spark, root), po.consolation_winnings(_past(spark, root)))


def bonus_by_placement(spark: SparkSession, root: str) -> DataFrame:
    wins = an.weekly_wins_by_league(an.weekly_high_scores(_tables(spark, root).matchups))
    return po.bonus_by_placement(read_final_placements(spark, root), wins)


def weekly_bonus_profit(spark: SparkSession, root: str) -> DataFrame:
    wins = an.weekly_wins(an.weekly_high_scores(_tables(spark, root).matchups))
    return po.weekly_bonus_profit(_placement_profit(spark, root), wins).orderBy("profit", "user_id")


def compare_scenarios(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    past = _past(spark, root)
    paid = po.paid_placements(past)
    buy = po.buy_ins(t.users)
    hist = po.historical_profit(buy, po.winnings(paid))
    profits = po.placement_profit(read_prize_table(spark, root), paid, buy)
    wins = an.weekly_wins(an.weekly_high_scores(t.matchups))
    return po.compare_scenarios(
        hist, profits, po.weekly_bonus_profit(profits, wins),
        po.consolation_profit(profits, po.consolation_winnings(past)),
    )


# schedules
def canonical_schedule(spark: SparkSession, root: str) -> DataFrame:
    return sc.canonical_schedule(Landed(spark, root).schedule_teams)


def round_robin(spark: SparkSession, root: str) -> DataFrame:
    return sc.round_robin(Landed(spark, root).schedule_teams)


def season_schedule(spark: SparkSession, root: str) -> DataFrame:
    return sc.season_schedule(Landed(spark, root).schedule_teams)


def schedule_long(spark: SparkSession, root: str) -> DataFrame:
    return sc.schedule_long(canonical_schedule(spark, root))


def schedule_grid(spark: SparkSession, root: str) -> DataFrame:
    return sc.schedule_grid(schedule_long(spark, root))


def rematches(spark: SparkSession, root: str) -> DataFrame:
    return sc.rematches(_tables(spark, root).matchups)


def check_rematch_gap(spark: SparkSession, root: str) -> DataFrame:
    return sc.check_rematch_gap(_tables(spark, root).matchups)


def first_meetings(spark: SparkSession, root: str) -> DataFrame:
    land = Landed(spark, root)
    return sc.first_meetings(land.schedule_rules, canonical_schedule(spark, root))


def check_marquee(spark: SparkSession, root: str) -> DataFrame:
    land = Landed(spark, root)
    return sc.check_marquee(land.schedule_teams, first_meetings(spark, root))


def check_pinned(spark: SparkSession, root: str) -> DataFrame:
    land = Landed(spark, root)
    return sc.check_pinned(land.schedule_teams, land.schedule_rules, canonical_schedule(spark, root))


# across seasons
def league_lineage(spark: SparkSession, root: str) -> DataFrame:
    return hi.league_lineage(_tables(spark, root).leagues)


def league_history(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hi.league_history(hi.league_lineage(t.leagues), t.users, an.game_outcomes(t.matchups), read_final_placements(spark, root))


def pickup_returns(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hi.pickup_returns(t.free_agents, t.results)


def placement_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hi.placement_audit(read_final_placements(spark, root), t.leagues, t.members)


def schedule_luck(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hi.schedule_luck(an.game_outcomes(t.matchups), t.scores)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return hi.head_to_head(_tables(spark, root).matchups)


# managers' decisions and players' prospects
def best_lineups(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return de.best_lineups(t.results, t.players, an.game_outcomes(t.matchups))


def trade_balance(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return de.trade_balance(tr.trades(t.transactions.where("status = 'complete'"), t.leagues), t.results)


def waiver_prices(spark: SparkSession, root: str) -> DataFrame:
    return de.waiver_prices(_tables(spark, root).free_agents)


def manager_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ra.manager_ratings(_tables(spark, root).matchups)


def player_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fo.player_forecast(t.lineups, t.leagues, t.state, t.results, t.players)
