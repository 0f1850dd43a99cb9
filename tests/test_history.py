"""Hand-worked cases for the questions that span seasons, rosters and managers."""

from decimal import Decimal

from touchback.operators import history as hi

D = Decimal


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def games(spark, played):
    """Both directions of (league, week, (roster, user, points), (roster, user, points)) with outcomes."""
    out = []
    for league, week, a, b in played:
        a, b = ((*side[:2], None if side[2] is None else D(side[2])) for side in (a, b))
        for x, y in ((a, b), (b, a)):
            win = x[2] is not None and y[2] is not None and x[2] > y[2]
            out.append((league, 2021, week, *x, *y, "win" if win else "loss"))
    return spark.createDataFrame(out, (
        "league_id string, season int, week int, roster_id_root int, user_id_root string, points_root decimal(12,2), "
        "roster_id_challenger int, user_id_challenger string, points_challenger decimal(12,2), result string"))


def test_lineage_follows_chains_branches_and_circles(spark):
    links = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("f", "e"), ("b2", "a"), ("x", "gone"), ("p", "q"), ("q", "p"), ("r", "p"), ("s", "s")]
    leagues = spark.createDataFrame([(i, 2020, p) for i, p in links], "league_id string, season int, previous_league_id string")
    found = {r.league_id: (r.first_league_id, r.season_number) for r in hi.league_lineage(leagues).collect()}
    assert found == {"a": ("a", 1), "b": ("a", 2), "c": ("a", 3), "d": ("a", 4), "e": ("a", 5), "f": ("a", 6), "b2": ("a", 2), "x": ("x", 1),
                     "p": (None, None), "q": (None, None), "r": (None, None), "s": (None, None)}


def test_history_counts_each_league_once(spark):
    lineage = spark.createDataFrame([("a", 2020, "a", 1), ("b", 2021, "a", 2), ("z", 2021, None, None)],
                                    "league_id string, season int, first_league_id string, season_number int")
    users = spark.createDataFrame([("a", "u1", "Old"), ("b", "u1", "New"), ("b", "u1", "New"), ("b", "u2", "Two"), ("z", "u1", "Lost")],
                                  "league_id string, user_id string, username string")
    played = games(spark, [("a", 1, (1, "u1", "10.5"), (2, "u9", "9")), ("b", 1, (1, "u1", None), (2, "u2", "3")), ("z", 1, (1, "u1", "5"), (2, "u2", "1"))])
    titles = spark.createDataFrame([("a", 1, "u1"), ("a", 1, "u1"), ("b", 2, "u1"), ("b", 1, None)], "league_id string, placement int, user_id string")
    assert rows(hi.league_history(lineage, users, played, titles)) == [
        ("a", "u1", "New", 2, 1, 1, D("10.50"), 1), ("a", "u2", "Two", 1, 0, 1, D("3.00"), 0)]


def test_a_start_counts_for_the_last_pickup_before_it(spark):
    moves = spark.createDataFrame([
        ("t1", "L", 2021, 2, 7, "p", 5, "complete"), ("t2", "L", 2021, 4, 7, "p", None, "complete"), ("t3", "L", 2021, 4, 7, "p", 1, "complete"),
        ("t4", "L", 2021, 1, 8, "p", 0, "complete"), ("t5", "L", 2021, 1, 7, "p", 9, "failed"), ("t6", "L", 2021, 1, 7, None, 9, "complete"),
        ("t7", "L", 2021, 1, None, "p", 2, "complete")],
        "transaction_id string, league_id string, season int, week int, roster_id int, player_add string, bid long, status string")
    results = spark.createDataFrame(
        [("L", 7, "p", w, D(w), True) for w in range(1, 7)] + [("L", 7, "p", 9, None, True), ("L", 7, "p", 3, D(50), False), ("M", 7, "p", 3, D(50), True)],
        "league_id string, roster_id int, player_id string, week int, points decimal(10,2), is_starter boolean")
    found = {r.transaction_id: (r.starts, r.points) for r in hi.pickup_returns(moves, results).collect()}
    assert found == {"t1": (2, D("5.00")), "t2": (0, D("0.00")), "t3": (4, D("15.00")), "t4": (0, D("0.00")), "t7": (0, D("0.00"))}


def test_audit_of_places(spark):
    leagues = spark.createDataFrame([("ok", "complete", 2), ("none", "complete", 3), ("live", "in_season", 2), ("bad", "in_season", 3)],
                                    "league_id string, status string, total_rosters int")
    members = spark.createDataFrame([("ok", "u1"), ("ok", "u2"), ("bad", "u1"), ("bad", "u1")], "league_id string, user_id string")
    placements = spark.createDataFrame([
        ("ok", 1, "u1", D(70)), ("ok", 2, "u2", None), ("bad", 1, "u1", D(10)), ("bad", 1, "U1", D(1)), ("bad", 4, None, D(1)), ("gone", 1, "u1", D(5))],
        "league_id string, placement int, user_id string, payout decimal(12,2)")
    assert rows(hi.placement_audit(placements, leagues, members)) == [
        ("bad", 3, 3, 2, 2, 1, 1, D("-93.00")), ("gone", None, 1, None, None, 0, 1, None),
        ("none", 3, 0, 3, 0, 0, 0, D("-105.00")), ("ok", 2, 2, 0, 0, 0, 0, D("0.00"))]


def test_luck_and_head_to_head(spark):
    played = games(spark, [("L", 1, (1, "a", "10"), (2, "b", "9")), ("L", 1, (3, "c", "20"), (4, "b", "30")), ("L", 2, (1, "a", "5"), (2, "b", "5")),
                           ("L", 3, (1, "a", None), (2, "b", "7")), ("L", 3, (3, "c", "1"), (4, "c", "2"))])
    scores = played.selectExpr("league_id", "week", "roster_id_root roster_id", "points_root points")
    luck = {r.roster_id: (r.games, r.wins, round(r.expected_wins, 4)) for r in hi.schedule_luck(played, scores).collect()}
    assert luck == {1: (3, 1, 0.3333), 2: (3, 0, 0.6667), 3: (2, 0, 0.6667), 4: (2, 2, 1.3333)}
    assert rows(hi.head_to_head(played)) == [("a", "b", 3, 1, 0, 2, D("15.00"), D("21.00")), ("b", "c", 1, 1, 0, 0, D("30.00"), D("20.00"))]
