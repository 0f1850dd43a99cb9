"""Physical-plan properties that matter at scale."""

from pyspark.sql import functions as F

from touchback.operators import decisions
from touchback.plans import jobs, reports
from touchback.plans.league import LeagueTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_league_pipelines_stay_in_the_jvm(spark, roots):
    root = roots["sf0.001"]
    for job in (jobs.player_results, jobs.matchups, jobs.trade_returns, jobs.free_agent_moves,
                reports.standings_report, jobs.bonus_by_placement, jobs.canonical_schedule):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns_and_push_filters(spark, roots):
    plan = _plan(jobs.free_agent_moves(spark, roots["sf0.001"]))
    # the transactions scan reads only the columns the table needs
    assert "creator" not in plan and "status_updated" not in plan and "consenter_ids" not in plan
    standings = _plan(reports.standings_report(spark, roots["sf0.001"]))
    assert "players:array" not in standings  # the unused players list is never read


def test_player_arrays_are_summed_before_any_shuffle(spark, roots):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    for job in (jobs.matchups, reports.standings_report):
        nodes = job(spark, roots["sf0.001"])._jdf.queryExecution().explainString(mode).split("\n\n")
        exchanges = [n for n in nodes if ") Exchange" in n.split("\n")[0] or ") Exchange" in n[:40]]
        assert exchanges and not any("players_points" in n or "starters#" in n for n in exchanges)


def test_whole_lineups_are_shuffled_once(spark, roots):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.read_lineups(spark, roots["sf0.001"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # the lineups, and the last fetch of every week


def test_weekly_bests_are_built_once(spark, roots):
    t = LeagueTables.at(spark, roots["sf0.001"])
    results = t.results.withColumn("points", F.col("points") + F.lit(12345).cast("decimal(10,2)"))  # a number to find in the plan
    outcomes = spark.createDataFrame([], "league_id string, week int, roster_id_root int, result string, points_challenger decimal(12,2)")
    assert _plan(decisions.best_lineups(results, t.players, outcomes)).count("12345") == 1


def test_team_scores_come_from_persisted_lineups_without_another_scan(spark, roots):
    plain, loaded = (LeagueTables.at(spark, roots["sf0.001"]) for _ in range(2))
    owned = loaded.owned_lineups.persist()
    try:
        plan = _plan(loaded.scores)  # the persisted table's own plan stands below its scan
        assert plan.lstrip().split("InMemoryTableScan")[0].count("FileScan") == 0 and plan.count("InMemoryRelation") == 1
        assert sorted(map(str, loaded.scores.collect())) == sorted(map(str, plain.scores.collect()))
    finally:
        owned.unpersist()
