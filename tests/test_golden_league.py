"""A small invented league with outputs worked out by hand.

All names, ids and scores are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchback.operators import analytics as an
from touchback.operators import league_tables as lt
from touchback.operators import payouts as po
from touchback.operators import transactions as tr
from touchback.plans.league import LeagueTables
from touchback.schemas import LANDED

LEAGUE = "900000000000000001"  # more digits than a double holds exactly
T0 = dt.datetime(2021, 10, 1, 12, 0)
NAMES = {"1": "ash", "2": "birch", "3": "cedar", "4": "dune", "5": "elm"}


def _pp(d):
    return [(k, float(v)) for k, v in d.items()]


LINEUPS = {
    1: [(1, 1, ["101", "102"], {"101": 20.5, "102": 10, "10": 7}), (2, 1, ["201"], {"201": 33, "202": 4}),
        (3, 2, ["301"], {"301": 25}), (4, 2, ["401"], {"401": 25}), (5, None, ["501"], {"501": 50})],
    2: [(1, 1, ["101", "201"], {"101": 18, "201": 22}), (3, 1, ["301"], {"301": 12.25}),
        (2, 2, ["102", "202"], {"102": -1.5, "202": 9}), (4, 2, ["401"], {"401": 40})],
    3: [(1, 1, ["101"], {"101": 99})],
}


def _adds(d):
    return None if d is None else [(k, v) for k, v in d.items()]


TRANSACTIONS = [
    (1, "11", "waiver", "complete", [3], {"309": 3, "302": 3}, None, [("notes", "won")], 11, None),
    (1, "12", "waiver", "failed", [4], {"309": 4}, {"402": 4}, [("notes", "outbid")], 5, None),
    (2, "21", "trade", "complete", [1, 2], {"102": 2, "201": 1}, {"102": 1, "201": 2}, None, None, [(1, 2, 15)]),
    (2, "22", "free_agent", "complete", [1], {}, {"10": 1}, None, None, []),
    (2, "23", "other", "complete", [2], {"203": 2}, None, None, None, None),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    tables = {
        "leagues": [(LEAGUE, None, "Golden", "2021", "complete", "nfl", "regular", 5,
                     (3, 2, 5, 100, 2, 10), T0)],
        "season_state": [(T0, "2023", 5, "regular", 5)],
        "members": [(LEAGUE, uid, name, None, uid == "1", None, T0) for uid, name in NAMES.items()],
        "rosters": [(LEAGUE, r, None if r == 5 else str(r), None, None, T0) for r in range(1, 6)],
        "lineups": [(LEAGUE, week, r, m, s, None, _pp(pp), T0)
                    for week, rows in LINEUPS.items() for r, m, s, pp in rows],
        "transactions": [(LEAGUE, week, tid, typ, status, rids, None, None, _adds(adds), _adds(drops), meta,
                          (bid, None, None), budget, T0, T0, T0, None)
                         for week, tid, typ, status, rids, adds, drops, meta, bid, budget in TRANSACTIONS],
        "players": [("102", "Pat Example") + (None,) * 17, ("201", None) + (None,) * 17],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, LANDED[name]).write.parquet(f"{root}/{name}.parquet")
    return LeagueTables.at(spark, str(root))


def _d(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_weeks_and_row_counts(golden):
    assert sorted(r.week for r in golden.weeks.collect()) == [1, 2]
    assert golden.users.count() == 5 and golden.results.count() == 13
    assert golden.matchups.count() == 8 and golden.transactions.count() == 5
    assert golden.free_agents.count() == 3 and golden.trades.count() == 3


def test_starter_rules(golden, spark):
    scores = {(r.week, r.user_id): r.points for r in golden.scores.collect()}
    assert scores[(1, "1")] == _d(30.5)
    legacy = LeagueTables(golden.landed, starter_rule="substring")
    assert {(r.week, r.user_id): r.points for r in legacy.scores.collect()}[(1, "1")] == _d(37.5)
    grouped = lt.team_scores_from_results(golden.results)
    assert sorted(map(tuple, grouped.collect())) == sorted(map(tuple, golden.scores.collect()))


def test_standings_and_ties(golden):
    got = {r.user_id: (r.wins, r.losses, r.points, r.mean_points)
           for r in an.standings(an.game_outcomes(golden.matchups)).collect()}
    assert got == {"1": (1, 1, _d(70.5), 35.25), "2": (1, 1, _d(40.5), 20.25),
                   "3": (0, 2, _d(37.25), 18.625), "4": (1, 1, _d(65), 32.5)}
    ties = {r.user_id: (r.wins, r.losses, r.ties) for r in an.standings_with_ties(golden.matchups).collect()}
    assert ties["3"] == (0, 1, 1) and ties["4"] == (1, 0, 1)


def test_free_agents_and_trades(golden):
    fa = {r.transaction_id: (r.bid, r.roster_id, r.player_add, r.player_drop, r.notes)
          for r in golden.free_agents.collect()}
    assert fa == {"11": (11, 3, "309", None, "won"), "12": (5, 4, "309", "402", "outbid"),
                  "22": (None, 1, None, "10", None)}
    legs = sorted((r.player_id or "", r.roster_id_from, r.roster_id_to, r.waiver_amount)
                  for r in golden.trades.collect())
    assert legs == [("", 1, 2, 15), ("102", 1, 2, None), ("201", 2, 1, None)]


def test_trade_returns_and_high_scores(golden):
    returns = sorted((r.username, r.player_name, r.week, r.points)
                     for r in an.trade_returns(golden.trades, golden.results, golden.players,
                                               golden.users).collect())
    assert returns == [("ash", "201", 2, _d(22)), ("birch", "Pat Example", 2, _d(-1.5))]
    highs = sorted((r.week, r.user_id) for r in an.weekly_high_scores(golden.matchups).collect())
    assert highs == [(1, "2"), (2, "1"), (2, "4")]


def test_prize_scenarios(golden, spark):
    final = spark.createDataFrame([(LEAGUE, 2021, p, NAMES[u], u, None, 1) for p, u in
                                   [(1, "2"), (2, "1"), (3, "4"), (4, "3"), (5, "5")]],
                                  LANDED["final_placements"])
    prizes = po.prize_table(final, golden.leagues, fee=50, reserves={"scenario_1": 0, "scenario_2": 20,
                                                                     "scenario_3": 50}, shares=(100, 50, 25))
    got = {(r.scenario, r.placement): r.prize for r in prizes.collect()}
    assert [got[("scenario_1", p)] for p in (1, 2, 3)] == [_d(142.86), _d(71.43), _d(35.71)]
    assert [got[("scenario_2", p)] for p in (1, 2, 3)] == [_d(131.43), _d(65.71), _d(32.86)]
    assert [got[("scenario_3", p)] for p in (1, 2, 3)] == [_d(114.29), _d(57.14), _d(28.57)]

    past = spark.createDataFrame([("G2021", 2021, p, NAMES[u], u, Decimal(pay)) for p, u, pay in
                                  [(1, "2", 100), (2, "1", 50), (3, "4", 25), (4, "3", 0)]],
                                 LANDED["past_placements"])
    paid = po.paid_placements(past)
    buy = po.buy_ins(golden.users)
    hist = po.historical_profit(buy, po.winnings(paid))
    profits = po.placement_profit(prizes.drop("league_id"), paid, buy)
    highs = an.weekly_high_scores(golden.matchups)
    table = po.compare_scenarios(hist, profits, po.weekly_bonus_profit(profits, an.weekly_wins(highs)),
                                 po.consolation_profit(profits, po.consolation_winnings(past)))
    got = {r.user_id: tuple(r)[1:] for r in table.collect()}
    want = {"1": (15, 21.43, 25.71, 7.14), "2": (65, 92.86, 91.43, 64.29), "3": (-35, -50, -50, 0),
            "4": (-10, -14.29, -7.14, -21.43), "5": (-35, -50, -50, -50)}
    assert got == {u: tuple(_d(v) for v in vals) for u, vals in want.items()}
    assert sum(r.profit for r in hist.collect()) == _d(175 - 5 * 35)
    assert hist.where(F.col("user_id") == "5").first().seasons == 1
