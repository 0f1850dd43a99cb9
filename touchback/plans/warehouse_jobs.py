"""Warehouse jobs over a landed folder: query, append, replace, drop, player refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.plans.league import LeagueTables
from touchback.plans.loads import refresh_players
from touchback.sources.landed import Landed
from touchback.sources.warehouse import Warehouse

# An example of a caller's question with bound parameters: scored lineup rows
# and distinct rosters per league from a given week on, for one status.
EXAMPLE_QUERY = """
SELECT l.league_id, g.season, count(*) AS lineup_rows, count(DISTINCT l.roster_id) AS rosters
FROM lineups l JOIN leagues g ON g.league_id = l.league_id
WHERE l.week >= :first_week AND g.status = :status
GROUP BY l.league_id, g.season
"""


def warehouse_query(spark: SparkSession, root: str, sql: str = EXAMPLE_QUERY,
                    args: dict | None = None) -> DataFrame:
    """Run caller SQL with bound parameters over the current version of each payload table.

    The tables are views for as long as the SQL is resolved: nothing is copied,
    and only the columns and tables that the question names are read.
    """
    tables = LeagueTables.at(spark, root)
    views = {"leagues": tables.leagues, "members": tables.members, "rosters": tables.rosters,
             "lineups": tables.lineups, "transactions": tables.raw_transactions, "players": tables.players}
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    try:
        return spark.sql(sql, args=args if args is not None else {"first_week": 1, "status": "complete"})
    finally:
        for name in views:
            spark.catalog.dropTempView(name)


def append_table(spark: SparkSession, root: str) -> DataFrame:
    """Append the members table twice to a missing table and read it back."""
    warehouse = Warehouse.fresh(spark)
    members = Landed(spark, root).members
    warehouse.append("members_log", members)
    warehouse.append("members_log", members)
    return warehouse.read("members_log")


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the rosters table, replace it with the members table and read it back."""
    warehouse = Warehouse.fresh(spark)
    land = Landed(spark, root)
    warehouse.replace("snapshot", land.rosters)
    warehouse.replace("snapshot", land.members)
    return warehouse.read("snapshot")


def drop_table(spark: SparkSession, root: str) -> DataFrame:
    """Create two tables from members and rosters, drop one, and list what remains."""
    warehouse = Warehouse.fresh(spark)
    land = Landed(spark, root)
    warehouse.replace("members_copy", land.members)
    warehouse.replace("rosters_copy", land.rosters)
    warehouse.drop("members_copy")
    warehouse.drop("never_created")
    names = [t.name for t in spark.catalog.listTables(warehouse.database)]
    rows = warehouse.read("rosters_copy").select(F.count(F.lit(1)).alias("rows")).select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("table_name"),
                                     F.lit(warehouse.exists(n)).alias("exists")) for n in
                            ["members_copy", "rosters_copy", *[n for n in names if n != "rosters_copy"]]]
                          )).alias("t"), "rows")
    return rows.select("t.table_name", "t.exists", F.when(F.col("t.table_name") == "rosters_copy",
                                                          F.col("rows")).alias("rows"))


def players_refresh(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the player catalog of ``warehouse`` (a new one if not given) from the players payload."""
    return refresh_players(Landed(spark, root).players, warehouse or Warehouse.fresh(spark))
