"""Round trips through the warehouse: loads, reloads, merges, appends, drops."""

from tests.compare import spark_rows
from touchback.plans import jobs, warehouse_jobs
from touchback.sources import readers
from touchback.sources.landed import Landed
from touchback.sources.warehouse import Warehouse


def _contents(warehouse, names):
    return {n: spark_rows(warehouse.read(n)) for n in names}


def test_append_replace_drop(spark, roots):
    root = roots["sf0.001"]
    warehouse = Warehouse.fresh(spark)
    members = Landed(spark, root).members
    warehouse.append("log", members)
    warehouse.append("log", members)
    assert spark_rows(warehouse.read("log")) == spark_rows(members.unionAll(members))
    warehouse.replace("log", Landed(spark, root).rosters)
    assert warehouse.read("log").columns == Landed(spark, root).rosters.columns
    warehouse.drop("log")
    warehouse.drop("log")
    assert not warehouse.exists("log")


def test_query_binds_parameters(spark, roots):
    warehouse = Warehouse.fresh(spark)
    warehouse.replace("members", Landed(spark, roots["sf0.001"]).members)
    one = warehouse.query("SELECT count(*) AS n FROM members WHERE league_id = :lid",
                          {"lid": "300027182818284590"}).first().n
    none = warehouse.query("SELECT count(*) AS n FROM members WHERE league_id = :lid", {"lid": "x' OR 1=1 --"}).first().n
    assert one > 0 and none == 0


def test_query_over_current_tables(spark, roots):
    got = warehouse_jobs.warehouse_query(
        spark, roots["sf0.001"], "SELECT count(*) AS n, count(DISTINCT league_id) AS leagues FROM leagues WHERE status = :status", {"status": "complete"}).first()
    assert got.n == got.leagues > 0
    assert not spark.catalog.tableExists("leagues")


def test_refresh_replaces_the_stored_catalog(spark, roots):
    warehouse, root = Warehouse.fresh(spark), roots["sf0.001"]
    warehouse.replace("players", spark.createDataFrame([("old", 1)], "player_id string, stale int"))
    got = warehouse_jobs.players_refresh(spark, root, warehouse)
    assert spark_rows(got) == spark_rows(jobs.read_players(spark, root)) and "stale" not in got.columns


def test_a_catalog_landed_twice_keeps_one_row_per_player(spark, roots):
    players = Landed(spark, roots["sf0.001"]).players
    twice = players.unionByName(players)
    assert spark_rows(readers.read_players(twice)) == spark_rows(readers.read_players(players))


def test_a_dominant_league_is_written_in_several_files(spark):
    rows = spark.range(400_000).selectExpr("if(id % 10 = 0, 'small', 'large') AS league_id", "uuid() AS value")
    warehouse = Warehouse.fresh(spark)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        warehouse.replace_partitions("rows", rows, rows.select("league_id").distinct())
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [f for f in warehouse.read("rows").inputFiles() if "league_id=large" in f]
    assert len(files) > 1 and warehouse.read("rows").count() == 400_000


def test_a_small_table_with_many_leagues_is_written_by_several_tasks(spark):
    rows = spark.range(300).selectExpr("cast(id AS STRING) AS league_id", "id AS value")
    warehouse = Warehouse.fresh(spark)
    warehouse.replace_partitions("rows", rows, rows.select("league_id"))
    writers = {f.rsplit("/part-", 1)[1][:5] for f in warehouse.read("rows").inputFiles()}
    assert len(writers) > 1 and warehouse.read("rows").count() == 300
    counts = warehouse.count_partitions(["rows"])
    assert counts.where("table_name = 'rows' and rows = 1").count() == counts.count() == 300
