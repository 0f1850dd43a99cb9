"""Hand-worked auctions, ratings against a plain loop, and how good forecasts are."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchback.operators import decisions, forecasts, ratings
from touchback.plans.league import LeagueTables

D = Decimal


def test_a_winning_bid_is_held_against_the_best_bid_of_another_roster(spark):
    claims = [("L", 1, "p", 1, 50, "complete"), ("L", 1, "p", 1, 40, "failed"), ("L", 1, "p", 1, 45, "failed"), ("L", 1, "p", 2, 30, "failed"),
              ("L", 1, "p", 3, 60, "failed"), ("L", 2, "p", 2, 7, "complete"), ("L", 2, "p", 3, 7, "failed"), ("M", 1, "p", 1, 9, "complete"),
              ("M", 1, "q", 1, 9, "failed"), ("M", 1, None, 1, 9, "complete"), ("M", 1, "p", None, 9, "complete"), ("M", 1, "p", 1, None, "complete")]
    moves = spark.createDataFrame([("waiver", 2021, *c) for c in claims] + [("free_agent", 2021, *claims[0])],
                                  "type string, season int, league_id string, week int, player_add string, roster_id int, bid long, status string")
    found = sorted(tuple(r) for r in decisions.waiver_prices(moves).collect())
    assert found == [(2021, "p", 8, 3, 9.0, 20 + 0 + 9), (2021, "q", 1, 0, None, 0)]


def test_best_lineup_keeps_the_number_of_starters_by_position(spark):
    players = spark.createDataFrame([("q1", "QB"), ("q2", "QB"), ("r1", "RB"), ("x", None)], "player_id string, position string")
    rows = [("q1", 10, True), ("q2", 15, False), ("r1", -2, True), ("x", 1, True), ("gone", 4, False), ("late", None, False)]
    results = spark.createDataFrame([("L", 2021, 1, "u", 1, p, None if s is None else D(s), on) for p, s, on in rows] + [("L", 2021, 2, "u", 1, "q1", D(3), False)],
                                    "league_id string, season int, week int, user_id string, roster_id int, player_id string, points decimal(10,2), is_starter boolean")
    games = spark.createDataFrame([("L", 1, 1, "loss", D(16)), ("L", 1, 1, "loss", D(17)), ("L", 1, 1, "loss", None), ("L", 1, 1, "win", D(1))],
                                  "league_id string, week int, roster_id_root int, result string, points_challenger decimal(12,2)")
    assert [tuple(r) for r in decisions.best_lineups(results, players, games).collect()] == [("L", 1, 2021, "u", D("9.00"), D("17.00"), 0, 1)]


def test_ratings_match_a_plain_loop(spark, roots):
    rows = LeagueTables.at(spark, roots["odd"]).matchups.where("season >= 2023 and week <= 6")
    rating, games, weeks = {}, {}, {}
    for r in rows.collect():
        rating[r.user_id_root], games[r.user_id_root] = 1500.0, 0
        weeks.setdefault((r.season, r.week), []).append(r)
    for _, played in sorted(weeks.items()):
        before = dict(rating)
        for r in played:
            me, them, a, b = r.user_id_root, r.user_id_challenger, r.points_root, r.points_challenger
            if me != them and a is not None and b is not None:
                rating[me] += 32 * ((a > b) + 0.5 * (a == b) - 1 / (1 + 10 ** ((before[them] - before[me]) / 400)))
                games[me] += 1
    found = {r.user_id: (r.games, r.rating) for r in ratings.manager_ratings(rows).collect()}
    assert {u: g for u, (g, _) in found.items()} == games
    assert {u: r for u, (_, r) in found.items()} == pytest.approx(rating)


def test_ratings_are_never_broadcast(spark, capsys):
    known = spark.createDataFrame([("a", 0, 1500.0), ("b", 0, 1500.0)], "user_id string, games long, rating double")
    after = ratings._after(known, spark.createDataFrame([("a", "b", 1.0)], "user string, opponent string, share double"))
    assert {r.user_id: (r.games, r.rating) for r in after.collect()} == {"a": (1, 1516.0), "b": (1, 1484.0)}
    after.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_forecasts_beat_the_mean_and_use_no_later_score(spark, roots):
    t = LeagueTables.at(spark, roots["sf0.01"])
    state = t.state.first()
    found = forecasts.player_forecast(t.lineups, t.leagues, t.state, t.results, t.players).cache()
    last = F.col("week") == state.week - 1
    earlier = t.results.where((F.col("season") < state.season) | (F.col("week") < state.week - 1)).agg(F.avg("points")).first()[0]
    errors = found.where(last & F.col("points").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("points") - F.col("forecast")) ** 2).alias("own"), F.avg((F.col("points") - earlier) ** 2).alias("mean")).first()
    assert errors.n >= 1000 and errors.own < 0.85 * float(errors.mean)
    assert found.where(F.col("forecast").isNull() | (~last & F.col("points").isNotNull())).isEmpty()

    late = (F.col("season") == state.season) & (F.col("week") >= state.week - 1)
    changed = t.results.withColumn("points", F.when(late, F.lit(99)).otherwise(F.col("points")).cast("decimal(10,2)"))
    again = forecasts.player_forecast(t.lineups, t.leagues, t.state, changed, t.players).where(last)
    keys = ["league_id", "week", "roster_id", "player_id"]
    pairs = found.where(last).join(again.select(*keys, F.col("forecast").alias("again")), keys)
    assert pairs.where("abs(forecast - again) > 1e-9").isEmpty() and pairs.count() == found.where(last).count()
