"""Search random schedules for ones that meet marquee, pin and rematch-gap rules.

A candidate is a random season (each cycle of m-1 weeks with its own random
seating) whose weeks are then put in a random order; every set of pairings
is tried under a number of week orders.  Valid candidates are rare (often a
few per hundred thousand), so where no random order passes, an exact search
over the week orders says whether the pairings allow one, and finds it.
The budget is split into independent chunks, each of which evaluates a batch of
candidates at once with array arithmetic.  Spark groups the search by league, whose
chunks run until one passes, and the pass rate by (league, chunk).  Each chunk
draws from its own generator, seeded by (seed, league, chunk), so results do not
depend on how the groups are scheduled or partitioned.

A chunk ends at its first pass.  The chunk summaries are then combined in Spark:
the first chunk holding a pass gives the kept schedule, and candidates before it
are the rejections.  Further rounds of chunks can follow for leagues without one.
"""

from __future__ import annotations

import zlib
from itertools import product
from math import perm

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchback.operators.schedules import DEFAULT_SEED, RAPID_RATE, SEASON_WEEKS, league_teams

ORDERS_PER_PAIRING = 30
SEARCH_CHUNKS = 2
PAIRINGS_PER_CHUNK = 5
RATE_CHUNKS = 8
BATCH_PAIRINGS = 200
RATE_PAIRINGS = 50
SEARCH_TASKS = 400
#: Dead ends after which an exact search first makes way for those of other pairings.
PATIENCE = 250

# first rule failed, in check order
MARQUEE, PIN, GAP, PASS = 0, 1, 2, 3

CHUNK_SCHEMA = (
    "league_id STRING, chunk INT, tried BIGINT, marquee_fail BIGINT, pin_fail BIGINT, gap_fail BIGINT, "
    "passed BIGINT, first_pass BIGINT, "
    "possible BOOLEAN, games ARRAY<STRUCT<week: INT, team_a: STRING, team_b: STRING>>"
)
RATE_SCHEMA = "league_id STRING, chunk INT, candidates BIGINT, passed DOUBLE"


class Unsettled(Exception):
    """An exact search met more dead ends than it was given."""


class LeagueRules:
    """One league's teams and rules, as team indices in name order."""

    def __init__(self, pdf: pd.DataFrame, weeks: int, rapid_rate: int, banned: tuple[int, ...]):
        teams = sorted(set(pdf.loc[pdf["kind"] == "team", "team_a"]))
        self.names = teams
        self.n = len(teams)
        self.m = self.n + self.n % 2
        self.weeks = weeks
        self.rapid_rate = rapid_rate
        self.banned = banned
        index = {t: i for i, t in enumerate(teams)}

        def pair(a, b):
            if a not in index or b not in index or a == b:
                return None
            x, y = sorted((index[a], index[b]))
            return x, y

        marquee = set()
        for a, b in pdf.loc[pdf["kind"] == "marquee", ["team_a", "team_b"]].itertuples(index=False):
            p = pair(a, b)
            marquee.add(p if p is not None else ("missing", min(a, b), max(a, b)))
        self.marquee_possible = not any(len(p) == 3 for p in marquee)
        self.marquee = sorted(p for p in marquee if len(p) == 2)
        pins = set()
        for a, b, w in pdf.loc[pdf["kind"] == "pin", ["team_a", "team_b", "week"]].itertuples(index=False):
            p = pair(a, b)
            week = None if pd.isna(w) else int(w)
            pins.add((p, week) if p is not None and week is not None else ("missing", min(a, b), max(a, b), w))
        self.pin_possible = not any(len(p) == 4 for p in pins)
        self.pins = sorted(p for p in pins if len(p) == 2)

    def possible(self) -> bool:
        """Whether counting leaves room for a schedule that meets all rules."""
        apart = -(-self.weeks // (self.rapid_rate + 1))  # most meetings of one pair
        enough_pairs = self.n * (self.n - 1) // 2 * apart >= self.weeks * (self.n // 2)
        open_weeks = self.weeks - len({w for w in self.banned if 1 <= w <= self.weeks})
        busy = [(team, week) for teams, week in self.pins for team in teams]
        one_game_each = len(busy) == len(set(busy)) and all(1 <= week <= self.weeks for _, week in busy)
        return (self.marquee_possible and self.pin_possible and enough_pairs
                and len(self.marquee) <= open_weeks and one_game_each)

    def seat_rounds(self) -> np.ndarray:
        """(m-1, m/2, 2) seat numbers of each round's games, by the circle method."""
        m = self.m
        r_count, half = m - 1, m // 2
        r = np.arange(r_count)[:, None]
        j = np.arange(half)[None, :]
        sx = (j + r * half) % r_count
        sy = np.where(j == 0, r_count, (r_count - j + r * half) % r_count)
        return np.stack([sx, sy], axis=-1)

    def draw(self, rng: np.random.Generator, pairings: int, orders: int):
        """Games (P, W, m/2, 2) as team indices (n is the bye) and week positions (P, O, W)."""
        n, m, weeks = self.n, self.m, self.weeks
        rounds = m - 1
        cycles = -(-weeks // rounds)
        seat_team = np.argsort(rng.random((pairings, cycles, n)), axis=-1)
        if m > n:
            seat_team = np.concatenate([seat_team, np.full((pairings, cycles, 1), n)], axis=-1)
        week = np.arange(weeks)
        seats = self.seat_rounds()[week % rounds]
        games = seat_team[
            np.arange(pairings)[:, None, None, None], (week // rounds)[None, :, None, None], seats[None]
        ]
        order = np.argsort(rng.random((pairings, orders, weeks)), axis=-1)
        position = np.argsort(order, axis=-1) + 1
        return games, position

    def draw_pinned(self, rng: np.random.Generator, pairings: int, orders: int):
        """Like ``draw``, but only week orders that meet the pins, and per set of pairings their share of all orders (P)."""
        games, position = self.draw(rng, pairings, orders)
        by_week = {week: [pair for pair, pinned in self.pins if pinned == week] for _, week in self.pins}
        shares = np.ones(pairings)
        codes = self.codes(games)
        holds = [np.logical_and.reduce([self.meets(codes, pair) for pair in pairs]) for pairs in by_week.values()]
        for p in range(pairings if by_week else 0):
            fits = [np.flatnonzero(h[p]).tolist() for h in holds]
            ways = np.array([way for way in product(*fits) if len(set(way)) == len(way)]).reshape(-1, len(fits))
            shares[p] = len(ways) / perm(self.weeks, len(fits))
            if not len(ways):
                continue
            chosen, every = ways[rng.integers(len(ways), size=orders)], np.arange(orders)
            for week, own in zip(by_week, chosen.T, strict=True):
                # the chosen round changes places with the one in the pinned week, which keeps the rest uniform
                other = (position[p] == week).argmax(axis=-1)
                position[p, every, other] = position[p, every, own]
                position[p, every, own] = week
        return games, position, shares

    def codes(self, games: np.ndarray) -> np.ndarray:
        """One number per pair of teams for every game (P, W, m/2); -1 marks a bye."""
        low, high = games.min(axis=-1), games.max(axis=-1)
        return np.where(high == self.n, -1, low * (self.n + 1) + high)

    def meets(self, codes: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        """Whether a pair plays in each round (P, W)."""
        return (codes == pair[0] * (self.n + 1) + pair[1]).any(axis=-1)

    def clashes(self, codes: np.ndarray) -> np.ndarray:
        """Whether two different rounds share a game (P, W, W)."""
        found = np.zeros((len(codes), self.weeks, self.weeks), dtype=bool)
        cycle = max(self.m - 1, 1)
        for start in range(cycle, self.weeks, cycle):  # every pair meets once in a cycle
            before, after = codes[:, :start, None, :, None], codes[:, None, start:start + cycle, None, :]
            found[:, :start, start:start + cycle] = ((before == after) & (before >= 0)).any(axis=(-1, -2))
        return found | found.transpose(0, 2, 1)

    def passing_shares(self, rng: np.random.Generator, games: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per set of pairings, an unbiased estimate of the share of week orders that pass, and a bound on it (P).

        ``position`` holds orders that meet the pins.  Their other weeks are drawn anew from
        the first on, each among the rounds that still keep all rules, and an order counts
        by the share of rounds it could choose from.  So no draw is spent on orders that
        break a rule early, however rare valid ones are.  Orders valid up to half-way
        give the bound.
        """
        pairings, orders, weeks = position.shape
        codes, bits = self.codes(games), 1 << np.arange(weeks)
        clash = (self.clashes(codes) * bits).sum(axis=-1)
        featured = [(self.meets(codes, pair) * bits).sum(axis=-1) for pair in self.marquee]
        pinned = {week for _, week in self.pins}
        owner = np.repeat(np.arange(pairings), orders)
        at = np.argsort(position, axis=-1).reshape(-1, weeks)  # the round of each week; those of later, open weeks do not count
        left = np.full(len(owner), (1 << weeks) - 1)
        for week in pinned:
            left &= ~bits[at[:, week - 1]]
        weight, used, open_weeks = np.ones(len(owner)), np.zeros_like(left), weeks - len(pinned)
        bound = np.ones(pairings)

        def mean(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values, pairings) / orders

        for week in range(1, weeks + 1):
            allowed = bits[at[:, week - 1]] if week in pinned else left.copy()
            for near in range(max(1, week - self.rapid_rate), min(weeks, week + self.rapid_rate) + 1):
                if near < week or (near > week and near in pinned):
                    allowed &= ~clash[owner, at[:, near - 1]]
            first, several = np.zeros_like(left), np.zeros_like(left)
            for rounds in featured:
                unmet = np.where(used & rounds[owner], 0, rounds[owner])
                several |= first & unmet
                first |= unmet
            allowed &= ~(first if week in self.banned else several)
            alive = allowed != 0
            owner, at, left, weight, used, allowed = (x[alive] for x in (owner, at, left, weight, used, allowed))
            if week not in pinned:
                ways = ((allowed[:, None] & bits) != 0).cumsum(axis=-1)
                drawn = (ways > (rng.random(len(ways)) * ways[:, -1]).astype(int)[:, None]).argmax(axis=-1)
                at[:, week - 1] = drawn
                left &= ~bits[drawn]
                weight *= ways[:, -1] / open_weeks
                open_weeks -= 1
            used |= bits[at[:, week - 1]]
            if week == weeks // 2:
                bound = mean(weight)
        met = np.logical_and.reduce([rounds != 0 for rounds in featured]) if featured else 1.0
        return mean(weight) * met, bound

    def evaluate(self, games: np.ndarray, position: np.ndarray) -> np.ndarray:
        """First rule failed (or PASS) per candidate, shape (P, O)."""
        weeks = self.weeks
        code = self.codes(games)
        shape = position.shape[:2]
        result = np.full(shape, PASS, dtype=np.int8)

        def meets(x, y):
            return self.meets(code, (x, y))

        # rematch gap: weeks sharing a pairing must be more than rapid_rate apart
        conflict = self.clashes(code)
        dist = np.abs(position[:, :, :, None] - position[:, :, None, :])
        gap_fail = ((dist <= self.rapid_rate) & conflict[:, None]).any(axis=(-1, -2))
        result[gap_fail] = GAP

        # pinned games: the pair plays in the pinned week after reordering
        if not self.pin_possible:
            result[:] = PIN
        else:
            for (x, y), week in self.pins:
                hit = (meets(x, y)[:, None, :] & (position == week)).any(axis=-1)
                result[~hit] = PIN

        # featured pairs: first meetings exist, avoid banned weeks, and are distinct
        if not self.marquee_possible:
            result[:] = MARQUEE
        elif self.marquee:
            firsts = []
            for x, y in self.marquee:
                first = np.where(meets(x, y)[:, None, :], position, weeks + 1000).min(axis=-1)
                firsts.append(first)
            firsts = np.stack(firsts, axis=-1)
            bad = (firsts > weeks).any(axis=-1) | np.isin(firsts, self.banned).any(axis=-1)
            ordered = np.sort(firsts, axis=-1)
            bad |= (np.diff(ordered, axis=-1) == 0).any(axis=-1)
            result[bad] = MARQUEE
        return result

    def order_of(self, games: np.ndarray, patience: int | None = None) -> np.ndarray | None:
        """A position for each round of one set of pairings that meets all rules, or None if no order does.

        Raises ``Unsettled`` after more than ``patience`` dead ends, if that is given.

        Weeks are filled from the first on.  What can still follow depends only on the
        rounds already used and those that the last few of them keep out, so no such state
        is tried twice.  Of rounds that the rules cannot tell apart, the first one goes first.
        """
        rounds, weeks = [{tuple(sorted(map(int, g))) for g in games[w]} for w in range(self.weeks)], self.weeks
        real = [{g for g in r if g[1] < self.n} for r in rounds]
        clash = [sum(1 << v for v in range(weeks) if v != w and real[v] & real[w]) for w in range(weeks)]
        featured = [sum(1 << i for i, pair in enumerate(self.marquee) if pair in r) for r in real]
        fits = [(1 << weeks) - 1] * weeks
        for pair, week in self.pins:
            fits[week - 1] &= sum(1 << w for w in range(weeks) if pair in real[w])
        met_by_all = 0
        for mask in featured:
            met_by_all |= mask
        if not self.possible() or met_by_all != (1 << len(self.marquee)) - 1 or not all(fits):
            return None
        kinds = [(clash[w], featured[w], tuple(f >> w & 1 for f in fits)) for w in range(weeks)]
        alike = [sum(1 << v for v in range(w) if kinds[v] == kinds[w]) for w in range(weeks)]
        dead: set[tuple[int, tuple[int, ...]]] = set()

        def fill(used: int, last: tuple[int, ...], met: int, order: list[int]) -> list[int] | None:
            week = len(order)
            if week == weeks:
                return order
            state = used, tuple(clash[w] & ~used for w in last)
            if state in dead:
                return None
            free = fits[week] & ~used
            for w in last:
                free &= ~clash[w]
            while free:
                w = (free & -free).bit_length() - 1
                free &= free - 1
                if alike[w] & ~used:
                    continue
                new = featured[w] & ~met
                if new & (new - 1) or (new and week + 1 in self.banned):
                    continue  # two featured pairs would first meet in one week, or one in a banned week
                if found := fill(used | 1 << w, (*last, w)[-self.rapid_rate:] if self.rapid_rate else (), met | new, [*order, w]):
                    return found
            dead.add(state)
            if patience is not None and len(dead) > patience:
                raise Unsettled
            return None

        order = fill(0, (), 0, [])
        return None if order is None else np.argsort(order) + 1

    def games_rows(self, games: np.ndarray, position: np.ndarray) -> list[dict]:
        """The kept candidate's games as (week, team_a, team_b) rows."""
        rows = []
        for w in range(self.weeks):
            for a, b in games[w]:
                x, y = sorted((int(a), int(b)))
                rows.append({
                    "week": int(position[w]), "team_a": self.names[x],
                    "team_b": None if y == self.n else self.names[y],
                })
        return sorted(rows, key=lambda r: (r["week"], r["team_a"]))


def _generator(seed: int, league_id: str, chunk: int) -> np.random.Generator:
    return np.random.default_rng([seed, zlib.crc32(league_id.encode("utf-8")), chunk])


def _first_order(rules: LeagueRules, drawn: list[np.ndarray], patience: int) -> tuple[np.ndarray, np.ndarray] | None:
    """One of these sets of pairings with an order that meets all rules, or None if none has one.

    A few searches take thousands of times as long as most.  So all get the same patience,
    which grows until one finds an order or each has come to its end.
    """
    while drawn:
        unsettled = []
        for games in drawn:
            try:
                if (order := rules.order_of(games, patience)) is not None:
                    return games, order
            except Unsettled:
                unsettled.append(games)
        drawn, patience = unsettled, patience * 4
    return None


def _search_chunk(pdf: pd.DataFrame, seed: int, pairings: int, orders: int, weeks: int,
                  rapid_rate: int, banned: tuple[int, ...]) -> pd.DataFrame:
    league_id, chunk = str(pdf["league_id"].iloc[0]), int(pdf["chunk"].iloc[0])
    rules = LeagueRules(pdf, weeks, rapid_rate, banned)
    counts = np.zeros(4, dtype=np.int64)
    first_pass = kept = None
    rng = _generator(seed, league_id, chunk)
    done = 0
    while done < pairings and kept is None:
        batch = min(BATCH_PAIRINGS, pairings - done)
        games, position = rules.draw(rng, batch, orders)
        unsettled = []
        for drawn, orders_of, outcome in zip(games, position, rules.evaluate(games, position), strict=True):
            hits = np.flatnonzero(outcome == PASS)
            try:
                if hits.size:
                    outcome, kept = outcome[:hits[0] + 1], rules.games_rows(drawn, orders_of[hits[0]])
                elif (order := rules.order_of(drawn, PATIENCE)) is not None:
                    outcome, kept = np.append(outcome, PASS), rules.games_rows(drawn, order)
            except Unsettled:
                unsettled.append(drawn)
            counts += np.bincount(outcome, minlength=4)
            if kept:
                break
        if kept is None and (found := _first_order(rules, unsettled, PATIENCE * 4)):
            counts[PASS] += 1
            kept = rules.games_rows(*found)
        if kept:
            first_pass = int(counts.sum()) - 1
        done += batch
    return pd.DataFrame([{
        "league_id": league_id, "chunk": chunk, "tried": int(counts.sum()),
        "marquee_fail": int(counts[MARQUEE]), "pin_fail": int(counts[PIN]), "gap_fail": int(counts[GAP]),
        "passed": int(counts[PASS]), "first_pass": first_pass, "possible": rules.possible(), "games": kept,
    }])


def _accurate(total: float, squares: float, pairings: int, chunks: int, z: float, most: float = 1.0) -> bool:
    """Whether ``chunks`` samples like this one bring the estimate within max(5% of p, 0.0005).

    The week orders of one pairing share its fate, so the error follows the spread
    between pairings.  One more pairing with a fifth of its orders passing, of the
    ``most`` that can, is assumed, so that a sample without passes does not look certain,
    and one more without any, so that neither does a sample of equal shares.
    """
    p = total / pairings
    spread = max((squares + 0.04 * most * most) / pairings - p * p, 0.0) + p * p / pairings
    return z * np.sqrt(spread / (pairings * chunks)) <= max(0.05 * p, 0.0005)


def _rate_chunk(pdf: pd.DataFrame, seed: int, chunks: int, orders: int, weeks: int, rapid_rate: int,
                banned: tuple[int, ...], min_candidates: int, z: float) -> pd.DataFrame:
    league_id, chunk = str(pdf["league_id"].iloc[0]), int(pdf["chunk"].iloc[0])
    rules = LeagueRules(pdf, weeks, rapid_rate, banned)
    drawn = pairings = 0
    passed = squares = most = 0.0
    rng = _generator(seed + 7919, league_id, chunk)
    while rules.possible():
        games, position, pinned = rules.draw_pinned(rng, RATE_PAIRINGS, orders)
        shares, bound = rules.passing_shares(rng, games, position)
        shares, most = shares * pinned, max(most, float((bound * pinned).max()))
        drawn, pairings = drawn + RATE_PAIRINGS * orders, pairings + RATE_PAIRINGS
        passed, squares = passed + float(shares.sum()) * orders, squares + float((shares ** 2).sum())
        if drawn * chunks >= min_candidates * most and _accurate(passed / orders, squares, pairings, chunks, z, most):
            break
    return pd.DataFrame([{"league_id": league_id, "chunk": chunk, "candidates": drawn, "passed": passed}])


def _search_input(schedule_teams: DataFrame, schedule_rules: DataFrame, chunks: int, first: int = 0) -> DataFrame:
    teams = league_teams(schedule_teams)
    items = teams.select(
        "league_id", F.lit("team").alias("kind"), F.col("team").alias("team_a"),
        F.lit(None).cast("string").alias("team_b"), F.lit(None).cast("int").alias("week"),
    ).unionByName(
        schedule_rules.where(F.col("rule").isin("marquee", "pin"))
        .join(teams.select("league_id").distinct(), on="league_id", how="left_semi")
        .select("league_id", F.col("rule").alias("kind"), "team_a", "team_b", "week")
    )
    spread = items.withColumn("chunk", F.explode(F.sequence(F.lit(first), F.lit(first + chunks - 1))))
    # The input is tiny but its groups are CPU-heavy: a fixed number of partitions keeps adaptive
    # execution from coalescing them.  Beyond some hundreds, starting tasks would cost more than the groups.
    groups = teams.select("league_id").distinct().count() * chunks
    keys = ["league_id", "chunk"] if chunks > 1 else ["league_id"]
    return spread.repartition(max(1, min(groups, SEARCH_TASKS)), *keys)


def search_chunks(schedule_teams: DataFrame, schedule_rules: DataFrame, seed: int = DEFAULT_SEED,
                  chunks: int = SEARCH_CHUNKS, pairings: int = PAIRINGS_PER_CHUNK,
                  orders: int = ORDERS_PER_PAIRING, weeks: int = SEASON_WEEKS,
                  rapid_rate: int = RAPID_RATE, banned: tuple[int, ...] | None = None, first: int = 0) -> DataFrame:
    """Per league and chunk, up to its first pass: rejection counts, the pass and its games; chunks are numbered from ``first``."""
    banned = banned or (1, weeks)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        tried = []
        for chunk in range(first, first + chunks):
            tried.append(_search_chunk(pdf.assign(chunk=chunk), seed, pairings, orders, weeks, rapid_rate, banned))
            if tried[-1]["passed"].any():
                break  # later chunks would count for nothing
        return pd.concat(tried)

    return _search_input(schedule_teams, schedule_rules, 1, first).groupBy("league_id").applyInPandas(run, CHUNK_SCHEMA)


def rejection_counts(chunks: DataFrame) -> DataFrame:
    """Candidates tried per league, by the first rule each failed, up to the first pass."""
    winner = F.min(F.when(F.col("first_pass").isNotNull(), F.col("chunk"))).over(Window.partitionBy("league_id"))
    counts = ("tried", "marquee_fail", "pin_fail", "gap_fail", "passed")
    return (chunks.select("league_id", "chunk", *counts, winner.alias("winner"))
            .where(F.col("winner").isNull() | (F.col("chunk") <= F.col("winner")))
            .groupBy("league_id").agg(*(F.sum(c).alias(c) for c in counts)))


def unmet_requests(chunks: DataFrame) -> DataFrame:
    """Leagues without a valid schedule: why, and how many candidates were tried."""
    leagues = chunks.groupBy("league_id").agg(F.sum("tried").alias("tried"), F.sum("passed").alias("passed"), F.bool_and("possible").alias("possible"))
    reason = F.when(F.col("possible"), "budget spent").otherwise("impossible")
    return leagues.where("passed = 0").select("league_id", reason.alias("reason"), "tried")


def select_schedule(chunks: DataFrame) -> DataFrame:
    """The kept schedule's games for every league where a valid candidate was found."""
    first = Window.partitionBy("league_id").orderBy("chunk")
    winners = chunks.where(F.col("first_pass").isNotNull()).withColumn("rank", F.row_number().over(first))
    return winners.where("rank = 1").select("league_id", F.explode("games").alias("g")).select(
        "league_id", F.col("g.week").alias("week"), F.col("g.team_a").alias("team_a"),
        F.col("g.team_b").alias("team_b"),
    )


def schedule_pass_rate(schedule_teams: DataFrame, schedule_rules: DataFrame, seed: int = DEFAULT_SEED,
                       chunks: int = RATE_CHUNKS, orders: int = ORDERS_PER_PAIRING,
                       weeks: int = SEASON_WEEKS, rapid_rate: int = RAPID_RATE,
                       banned: tuple[int, ...] | None = None, min_candidates: int = 48000, z: float = 3.5) -> DataFrame:
    """Monte Carlo estimate of each league's probability that one candidate passes.

    Week orders are drawn among those that keep the rules, and each counts by the
    share of all orders that it stands for (see ``LeagueRules.passing_shares``).  Each chunk keeps drawing until the league's
    combined sample is large enough for the estimate to be within max(5% of p, 0.0005)
    at ``z`` standard errors, based on its own running estimate.  Leagues whose rules
    can never hold report 0 without a draw.
    """
    banned = banned or (1, weeks)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _rate_chunk(pdf, seed, chunks, orders, weeks, rapid_rate, banned,
                           min_candidates, z)

    parts = _search_input(schedule_teams, schedule_rules, chunks).groupBy("league_id", "chunk").applyInPandas(
        run, RATE_SCHEMA
    )
    agg = parts.groupBy("league_id").agg(F.sum("candidates").alias("candidates"), F.sum("passed").alias("passed"))
    return agg.select(
        "league_id",
        F.when(F.col("candidates") > 0, F.col("passed") / F.col("candidates")).otherwise(F.lit(0.0))
        .cast("double").alias("pass_rate"),
        F.col("candidates").cast("bigint").alias("candidates"),
    )
