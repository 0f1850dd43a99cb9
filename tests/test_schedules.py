"""Laws of the generated schedules and of the candidate search."""

import time
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchback.operators import schedule_search as ss
from touchback.operators import schedules as sc
from touchback.plans import jobs, reports
from touchback.sources.warehouse import Warehouse


def _teams(spark, sizes):
    rows = [(f"L{n}", f"team {chr(65 + i)}") for n in sizes for i in range(n)]
    rows += rows[:1]  # a repeated row counts once
    return spark.createDataFrame(rows, "league_id string, team string")


def _by_league(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[r.league_id].append(r)
    return out


@pytest.mark.parametrize("sizes", [(2, 3, 4, 5, 8, 9, 12, 15, 16)])
def test_round_robin_meets_every_pair_once(spark, sizes):
    rr = sc.round_robin(_teams(spark, sizes), seed=7).collect()
    for league, rows in _by_league(rr, "league_id").items():
        n = int(league[1:])
        m = n + n % 2
        pairs = Counter((r.team_a, r.team_b) for r in rows if r.team_b is not None)
        assert len(pairs) == n * (n - 1) // 2 and set(pairs.values()) == {1}
        for rnd in range(1, m):
            seen = [t for r in rows if r.round == rnd for t in (r.team_a, r.team_b) if t is not None]
            assert sorted(seen) == sorted(set(seen)) and len(seen) == n
        assert all(r.team_b is None or r.team_a < r.team_b for r in rows)


def test_season_schedule_cycles(spark):
    sizes = (4, 7, 8, 12, 15)
    season = sc.season_schedule(_teams(spark, sizes), seed=11).collect()
    for league, rows in _by_league(season, "league_id").items():
        n = int(league[1:])
        m = n + n % 2
        assert sorted({r.week for r in rows}) == list(range(1, 15))
        for week in range(1, 15):
            games = [r for r in rows if r.week == week]
            assert len(games) == m // 2
        cycle = m - 1
        for start in range(1, 15, cycle):
            pairs = [(r.team_a, r.team_b) for r in rows if start <= r.week < start + cycle and r.team_b]
            assert len(pairs) == len(set(pairs))


def test_same_seed_same_schedule_any_partitioning(spark):
    teams = _teams(spark, (8, 9, 12))
    a = sorted(sc.season_schedule(teams, seed=3).collect())
    b = sorted(sc.season_schedule(teams.repartition(5), seed=3).collect())
    c = sorted(sc.season_schedule(teams, seed=4).collect())
    assert a == b and a != c


def test_golden_canonical_schedule(spark):
    teams = spark.createDataFrame([("G", t) for t in "ABCD"], "league_id string, team string")
    got = sc.canonical_schedule(teams, weeks=5).orderBy("week", "slot").collect()
    want = [(1, "A", "D"), (1, "B", "C"), (2, "C", "D"), (2, "A", "B"), (3, "B", "D"), (3, "A", "C"),
            (4, "A", "D"), (4, "B", "C"), (5, "C", "D"), (5, "A", "B")]
    assert [(r.week, r.team_a, r.team_b) for r in got] == want


def test_one_team_plays_the_bye_every_week(spark):
    teams = spark.createDataFrame([("G", "A")], "league_id string, team string")
    for schedule in (sc.canonical_schedule(teams), sc.season_schedule(teams)):
        assert sorted((r.week, r.team_a, r.team_b) for r in schedule.collect()) == [(w, "A", None) for w in range(1, 15)]
    assert [(r["round"], r.team_a, r.team_b) for r in sc.round_robin(teams).collect()] == [(1, "A", None)]


def test_search_of_one_two_and_seventeen_teams(spark):
    rows = [("one", "A"), ("two", "A"), ("two", "B")] + [("many", f"t{i:02d}") for i in range(17)]
    teams = spark.createDataFrame(rows, "league_id string, team string")
    rules = spark.createDataFrame([], "league_id string, rule string, team_a string, team_b string, week int")
    chunks = ss.search_chunks(teams, rules, chunks=2, pairings=20).cache()
    counts = {r.league_id: (r.tried, r.passed) for r in ss.rejection_counts(chunks).collect()}
    assert counts["one"] == counts["many"] == (1, 1) and counts["two"][1] == 0
    assert [(r.league_id, r.reason) for r in ss.unmet_requests(chunks).collect()] == [("two", "impossible")]
    games = [r for r in ss.select_schedule(chunks).collect() if r.league_id == "many"]
    assert Counter(t for g in games for t in (g.team_a, g.team_b) if t) == {f"t{i:02d}": 14 for i in range(17)}


def test_pass_rate_error_follows_the_spread_between_pairings():
    teams = [f"t{i:02d}" for i in range(15)]
    frame = _league_frame(teams, marquee=[(teams[2 * i], teams[2 * i + 1]) for i in range(4)])
    rates = [ss._rate_chunk(frame, seed, 1, 30, 14, 3, (1, 14), 1000, 3.5).iloc[0] for seed in range(12)]
    shares = np.array([r["passed"] / r["candidates"] for r in rates])
    assert np.abs(shares - shares.mean()).max() <= max(0.05 * shares.mean(), 0.0005)


def test_pinned_orders_give_the_same_rate_from_fewer_candidates():
    teams = [f"t{i:02d}" for i in range(16)]
    # 14 of 15 rounds are played, in any order, so one pinned game is met once in 15 seasons
    one = [ss._rate_chunk(_league_frame(teams, pins=[("t00", "t01", 5)]), seed, 1, 30, 14, 3, (1, 14), 3000, 3.5).iloc[0] for seed in range(25)]
    rates = np.array([r["passed"] / r["candidates"] for r in one])
    assert np.abs(rates - 1 / 15).max() <= 0.05 / 15
    assert max(r["candidates"] for r in one) < 3.5 ** 2 * 14 / 0.05 ** 2  # what plain draws need for this error

    rules = ss.LeagueRules(_league_frame(teams[:12], marquee=[("t02", "t03")], pins=[("t00", "t01", 5), ("t04", "t05", 5), ("t00", "t02", 9)]), 14, 0, (1, 14))
    games, position = rules.draw(np.random.default_rng(1), 4000, 60)
    plain = (rules.evaluate(games, position) == ss.PASS).mean()
    games, position, shares = rules.draw_pinned(np.random.default_rng(2), 4000, 5)
    weighted = ((rules.evaluate(games, position) == ss.PASS).mean(axis=1) * shares).mean()
    assert plain > 0 and abs(weighted - plain) < 0.25 * plain


def test_orders_drawn_by_the_rules_give_the_rate_of_plain_draws_from_far_fewer():
    teams = [f"t{i:02d}" for i in range(14)]
    frame = _league_frame(teams, marquee=[("t00", "t01"), ("t02", "t03"), ("t04", "t05")])
    rules = ss.LeagueRules(frame, 14, 3, (1, 14))
    plain = (rules.evaluate(*rules.draw(np.random.default_rng(1), 8000, 30)) == ss.PASS).mean()
    shares, bound = rules.passing_shares(np.random.default_rng(2), *rules.draw(np.random.default_rng(3), 8000, 30))
    assert plain > 0.01 and abs(shares.mean() - plain) < 0.06 * plain and bound.max() <= 1
    # every tenth of a per cent of plain orders passes here; a few thousand guided ones are enough
    rare = ss._rate_chunk(_league_frame(teams[:12]), 1, 8, 30, 14, 3, (1, 14), 48000, 3.5).iloc[0]
    assert 0 < rare["passed"] / rare["candidates"] < 0.003 and rare["candidates"] < 6000


def test_exact_search_tries_interchangeable_rounds_once():
    # 15 teams have no rematches, so only the featured pairs tell their rounds apart
    teams = [f"t{i:02d}" for i in range(15)]
    rules = ss.LeagueRules(_league_frame(teams, marquee=[(teams[2 * i], teams[2 * i + 1]) for i in range(4)]), 14, 3, (1, 14))
    games, _ = rules.draw(np.random.default_rng(4), 300, 1)
    began = time.process_time()
    found = [rules.order_of(g) is not None for g in games]
    assert any(found) and not all(found) and time.process_time() - began < 20


def test_a_long_exact_search_makes_way_for_those_of_other_pairings(monkeypatch):
    # twelve teams hardly ever pass by chance, so every pairing is searched
    frame = _league_frame([f"t{i:02d}" for i in range(12)], marquee=[("t00", "t01"), ("t02", "t03")])
    search, first, given = ss.LeagueRules.order_of, [], []

    def slow_at_first(rules, games, patience=None):
        first.append(games.tolist())
        if first[-1] != first[0]:
            return search(rules, games, patience)
        given.append(patience)
        if patience is None or patience < 1_000_000:
            raise ss.Unsettled
        return None

    monkeypatch.setattr(ss.LeagueRules, "order_of", slow_at_first)
    out = ss._search_chunk(frame, 1, 5, 2, 14, 3, (1, 14)).iloc[0]
    assert out["passed"] == 1 and max(given) < 1_000_000


@pytest.mark.parametrize("n", [4, 6])
def test_growing_patience_settles_every_search(n):
    rules = ss.LeagueRules(_league_frame([f"t{i}" for i in range(n)], marquee=[("t0", "t1"), ("t2", "t3")]), 7, 2, (1, 7))
    games, _ = rules.draw(np.random.default_rng(n), 25, 1)
    assert [ss._first_order(rules, [g], 1) is not None for g in games] == [rules.order_of(g) is not None for g in games]


def _league_frame(teams, marquee=(), pins=()):
    rows = [{"league_id": "L", "chunk": 0, "kind": "team", "team_a": t, "team_b": None, "week": None} for t in teams]
    rows += [{"league_id": "L", "chunk": 0, "kind": "marquee", "team_a": a, "team_b": b, "week": None}
             for a, b in marquee]
    rows += [{"league_id": "L", "chunk": 0, "kind": "pin", "team_a": a, "team_b": b, "week": w} for a, b, w in pins]
    return pd.DataFrame(rows)


def _slow_outcome(rules, games, position):
    """Straightforward per-candidate check used as the reference for the vectorised evaluation."""
    meetings = defaultdict(list)
    for w in range(rules.weeks):
        for a, b in games[w]:
            x, y = sorted((int(a), int(b)))
            if y != rules.n:
                meetings[(x, y)].append(int(position[w]))
    if not rules.marquee_possible:
        return ss.MARQUEE
    firsts = []
    for pair in rules.marquee:
        if not meetings.get(pair):
            return ss.MARQUEE
        firsts.append(min(meetings[pair]))
    if any(f in rules.banned for f in firsts) or len(set(firsts)) != len(firsts):
        return ss.MARQUEE
    if not rules.pin_possible:
        return ss.PIN
    for pair, week in rules.pins:
        if week not in meetings.get(pair, []):
            return ss.PIN
    for weeks in meetings.values():
        weeks = sorted(weeks)
        if any(b - a <= rules.rapid_rate for a, b in zip(weeks, weeks[1:])):
            return ss.GAP
    return ss.PASS


@pytest.mark.parametrize("n", [7, 8, 12, 15])
def test_vectorised_evaluation_matches_brute_force(n):
    teams = [f"t{i:02d}" for i in range(n)]
    frame = _league_frame(teams, marquee=[("t00", "t01"), ("t03", "t02")], pins=[("t04", "t05", 4)])
    rules = ss.LeagueRules(frame, 14, 3, (1, 14))
    games, position = rules.draw(np.random.default_rng(n), 40, 30)
    outcome = rules.evaluate(games, position)
    for p in range(40):
        for o in range(30):
            assert outcome[p, o] == _slow_outcome(rules, games[p], position[p, o])


@pytest.mark.parametrize("n, weeks, gap", [(4, 6, 1), (5, 7, 2), (6, 7, 2), (7, 7, 3)])
def test_exact_search_finds_an_order_whenever_one_exists(n, weeks, gap):
    frame = _league_frame([f"t{i}" for i in range(n)], marquee=[("t0", "t1"), ("t2", "t3")], pins=[("t0", "t2", 3)])
    rules = ss.LeagueRules(frame, weeks, gap, (1, weeks))
    every = np.array(list(permutations(range(1, weeks + 1))))
    games, _ = rules.draw(np.random.default_rng(n), 25, 1)
    allowed = [(rules.evaluate(g[None], every[None]) == ss.PASS).any() for g in games]
    found = [rules.order_of(g) for g in games]
    assert [f is not None for f in found] == allowed
    assert all(rules.evaluate(g[None], f[None, None])[0, 0] == ss.PASS for g, f in zip(games, found) if f is not None)
    assert any(allowed) or n == 4


def test_missing_team_can_never_pass():
    frame = _league_frame([f"t{i}" for i in range(8)], marquee=[("t0", "nobody")])
    out = ss._search_chunk(frame, 1, 20, 30, 14, 3, (1, 14))
    assert out["passed"].iloc[0] == 0 and out["marquee_fail"].iloc[0] == out["tried"].iloc[0] == 600
    rate = ss._rate_chunk(frame, 1, 1, 30, 14, 3, (1, 14), 1000, 3.5)
    assert rate["passed"].iloc[0] == 0


def test_pass_rate_of_an_unconstrained_large_league_is_one():
    # 16 teams: one 15-round cycle covers 14 weeks, so no rematch and no rule can fail
    frame = _league_frame([f"t{i:02d}" for i in range(16)])
    rate = ss._rate_chunk(frame, 1, 1, 30, 14, 3, (1, 14), 1000, 3.5)
    assert rate["passed"].iloc[0] == rate["candidates"].iloc[0] > 0


def test_search_output_is_valid_and_counts_add_up(spark, roots):
    root = roots["sf0.001"]
    chunks = reports._search(spark, root, Warehouse.fresh(spark))
    counts = ss.rejection_counts(chunks).collect()
    for r in counts:
        assert r.tried == r.marquee_fail + r.pin_fail + r.gap_fail + r.passed
        assert r.passed in (0, 1)
    kept = ss.select_schedule(chunks)
    found = {r.league_id for r in counts if r.passed}
    assert {r.league_id for r in kept.select("league_id").distinct().collect()} == found
    long = kept.select("league_id", "week", "team_a", "team_b")
    rules = spark.read.parquet(f"{root}/schedule_rules.parquet")
    teams = spark.read.parquet(f"{root}/schedule_teams.parquet").where(
        F.col("league_id").isin(list(found) or ["-"]))
    marquee = sc.check_marquee(teams, sc.first_meetings(rules, long)).collect()
    pinned = sc.check_pinned(teams, rules, long).collect()
    assert all(r.passes for r in marquee) and all(r.passes for r in pinned)
    rows = long.collect()
    for league in found:
        meets = defaultdict(list)
        for r in rows:
            if r.league_id == league and r.team_b is not None:
                meets[(r.team_a, r.team_b)].append(r.week)
        for w in meets.values():
            w = sorted(w)
            assert all(b - a > 3 for a, b in zip(w, w[1:]))


def test_schedule_maker_reports_every_request(spark, roots):
    out = reports.schedule_maker(spark, roots["sf0.001"]).collect()
    teams = {r.league_id for r in jobs.canonical_schedule(spark, roots["sf0.001"]).select("league_id").collect()}
    assert {r.league_id for r in out} == teams
    assert all(r.tried > 0 for r in out)


def test_a_search_ends_with_the_chunk_that_passes(spark):
    teams = spark.createDataFrame([("L", f"team {i}") for i in range(10)], "league_id string, team string")
    rules = spark.createDataFrame([], "league_id string, rule string, team_a string, team_b string, week int")
    found = ss.search_chunks(teams, rules, chunks=50, pairings=20).collect()
    assert [r.passed for r in found] == [0] * (len(found) - 1) + [1] and len(found) < 50
