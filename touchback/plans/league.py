"""All league tables of a landed folder, composed lazily in dependency order.

Nothing runs until an action: each property is a lazy DataFrame, so one
Catalyst plan covers the path from the Parquet scans to the asked table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from touchback.operators import league_tables as lt
from touchback.operators import transactions as tr
from touchback.operators.payload_fields import payload_fields
from touchback.operators.weeks import completed_weeks
from touchback.sources import readers as rd
from touchback.sources.landed import Landed


class LeagueTables:
    """Current payloads and the tables built from them, for every league at once."""

    def __init__(self, landed: Landed, starter_rule: str = "exact", lineups: DataFrame | None = None,
                 weeks: DataFrame | None = None):
        """``lineups`` replaces the landed lineups payload (for instance arrivals of a stream), ``weeks`` the completed weeks."""
        self.landed = landed
        self.starter_rule = starter_rule
        self._lineups = lineups
        self._weeks = weeks

    @classmethod
    def at(cls, spark, root: str, starter_rule: str = "exact") -> "LeagueTables":
        return cls(Landed(spark, root), starter_rule)

    # current payloads
    @cached_property
    def leagues(self) -> DataFrame:
        return rd.read_leagues(self.landed.leagues)

    @cached_property
    def state(self) -> DataFrame:
        return rd.read_season_state(self.landed.season_state)

    @cached_property
    def members(self) -> DataFrame:
        return rd.read_members(self.landed.members)

    @cached_property
    def rosters(self) -> DataFrame:
        return rd.read_rosters(self.landed.rosters)

    @cached_property
    def lineups(self) -> DataFrame:
        return rd.read_lineups(self._raw_lineups)

    @property
    def _raw_lineups(self) -> DataFrame:
        return self._lineups if self._lineups is not None else self.landed.lineups

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return rd.read_transactions(self.landed.transactions)

    @cached_property
    def players(self) -> DataFrame:
        return rd.read_players(self.landed.players)

    @cached_property
    def payload_fields(self) -> DataFrame:
        """Every field of the current players and transactions, declared or not."""
        players = rd.latest_version_by(self.landed.players, ["player_id"], "updated_at")
        transactions = rd.latest_version(self.landed.transactions, ["transaction_id"])
        return payload_fields(players, "players", "player_id").unionByName(
            payload_fields(transactions, "transactions", "transaction_id"))

    # built tables
    @cached_property
    def weeks(self) -> DataFrame:
        return self._weeks if self._weeks is not None else completed_weeks(self.leagues, self.state)

    @cached_property
    def users(self) -> DataFrame:
        return lt.users(self.members, self.rosters, self.leagues)

    @cached_property
    def owned_lineups(self) -> DataFrame:
        return lt.owned_lineups(self.lineups, self.users, self.weeks)

    @cached_property
    def results(self) -> DataFrame:
        return lt.player_results(self.owned_lineups, self.starter_rule)

    @cached_property
    def scores(self) -> DataFrame:
        if self.owned_lineups.is_cached:  # no second scan of all lineups, then
            return lt.team_scores(lt.starter_points(self.owned_lineups, self.starter_rule))
        totals = rd.latest_lineups(lt.starter_points(rd.typed_lineups(self._raw_lineups), self.starter_rule))
        return lt.team_scores(lt.owned_lineups(totals, self.users, self.weeks))

    @cached_property
    def matchups(self) -> DataFrame:
        return lt.matchups(self.scores)

    @cached_property
    def transactions(self) -> DataFrame:
        return tr.league_transactions(self.raw_transactions, self.weeks)

    @cached_property
    def free_agents(self) -> DataFrame:
        return tr.free_agent_moves(self.transactions, self.leagues)

    @cached_property
    def trades(self) -> DataFrame:
        return tr.trades(self.transactions, self.leagues)
