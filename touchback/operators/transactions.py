"""The transactions, free-agent and trade tables.

Everything here is a narrow transformation of one transaction row (array
lookups and explodes), except the joins to the league-level tables for the
season and the waiver type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.functions.columns import first_field

TRANSACTION_COLUMNS = (
    "league_id", "season", "week", "transaction_id", "type", "status", "roster_ids",
    "adds", "drops", "metadata", "waiver_bid", "waiver_budget",
)
LEG_COLUMNS = (
    "league_id", "season", "transaction_id", "week", "player_id", "roster_id_to",
    "waiver_amount", "roster_id_from",
)
FREE_AGENT_TYPES = ("free_agent", "waiver")


def league_transactions(transactions: DataFrame, weeks: DataFrame) -> DataFrame:
    """Current transactions filed in a completed week, with the league's season."""
    return transactions.join(weeks, on=["league_id", "week"], how="inner").select(*TRANSACTION_COLUMNS)


def _waiver_types(leagues: DataFrame) -> DataFrame:
    return leagues.select("league_id", "waiver_type")


def free_agent_moves(tx: DataFrame, leagues: DataFrame) -> DataFrame:
    """One row per waiver claim or free-agent move, any status.

    The first add, first drop and first note are taken in document order; the
    bid is shown only in leagues that bid for waivers (waiver type above 0).
    """
    moves = tx.where(F.col("type").isin(*FREE_AGENT_TYPES)).join(
        _waiver_types(leagues), on="league_id", how="left"
    )
    return moves.select(
        "league_id", "season", "type", "week", "transaction_id", "status",
        F.when(F.col("waiver_type") > 0, F.col("waiver_bid")).alias("bid"),
        F.get("roster_ids", 0).alias("roster_id"),
        first_field("adds", "player_id").alias("player_add"),
        first_field("drops", "player_id").alias("player_drop"),
        first_field("metadata", "value").alias("notes"),
    )


def trade_player_legs(tx: DataFrame) -> DataFrame:
    """One row per traded player: from the giving roster to the receiving roster.

    An added player is matched with the drop entry of the same player in the
    same transaction; players added but never dropped give no row.
    """
    added = tx.where(F.col("type") == "trade").select(
        "league_id", "season", "transaction_id", "week", "drops", F.explode("adds").alias("a")
    )
    given = F.filter("drops", lambda d: d["player_id"] == F.col("a.player_id"))
    return added.withColumn("given", given).where(F.size("given") > 0).select(
        "league_id", "season", "transaction_id", "week",
        F.col("a.player_id").alias("player_id"),
        F.col("a.roster_id").alias("roster_id_to"),
        F.lit(None).cast("bigint").alias("waiver_amount"),
        first_field("given", "roster_id").alias("roster_id_from"),
    )


def trade_budget_legs(tx: DataFrame, leagues: DataFrame) -> DataFrame:
    """One row per waiver-budget transfer inside a trade, in leagues that bid for waivers."""
    trades = tx.where(F.col("type") == "trade").join(
        _waiver_types(leagues).where(F.col("waiver_type") > 0), on="league_id", how="left_semi"
    )
    moved = trades.select(
        "league_id", "season", "transaction_id", "week", F.explode("waiver_budget").alias("b")
    )
    return moved.select(
        "league_id", "season", "transaction_id", "week",
        F.lit(None).cast("string").alias("player_id"),
        F.col("b.receiver").alias("roster_id_to"),
        F.col("b.amount").alias("waiver_amount"),
        F.col("b.sender").alias("roster_id_from"),
    )


def trades(tx: DataFrame, leagues: DataFrame) -> DataFrame:
    """Player legs and budget legs of every trade, with no status filter.

    Both kinds of leg are built as one array per trade, so transactions are read once.
    """
    def leg(player, to, amount, giver):
        return F.struct(player.alias("player_id"), to.cast("int").alias("roster_id_to"),
                        amount.cast("bigint").alias("waiver_amount"), giver.cast("int").alias("roster_id_from"))

    def drops_of(add):
        return F.filter("drops", lambda d: d["player_id"] == add["player_id"])

    none = F.lit(None)
    players = F.transform(F.filter("adds", lambda a: F.size(drops_of(a)) > 0),
                          lambda a: leg(a["player_id"], a["roster_id"], none, F.get(drops_of(a), F.lit(0))["roster_id"]))
    budget = F.transform("waiver_budget", lambda b: leg(none.cast("string"), b["receiver"], b["amount"], b["sender"]))
    rows = tx.where(F.col("type") == "trade").join(_waiver_types(leagues), on="league_id", how="left")
    empty = F.array().cast("array<struct<player_id:string,roster_id_to:int,waiver_amount:bigint,roster_id_from:int>>")
    legs = F.concat(F.coalesce(players, empty), F.when(F.col("waiver_type") > 0, F.coalesce(budget, empty)).otherwise(empty))
    return rows.select("league_id", "season", "transaction_id", "week", F.explode(legs).alias("leg")).select(
        "league_id", "season", "transaction_id", "week", "leg.*").select(*LEG_COLUMNS)
