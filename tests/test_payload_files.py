"""Landed JSON response bodies and CSV files read into the landed tables.

The league, names, ids and scores are made up for the test.
"""

import json
from decimal import Decimal

from touchback.operators import analytics as an
from touchback.operators import weeks as wk
from touchback.plans.league import LeagueTables
from touchback.sources import payload_files as pf
from touchback.sources import readers as rd

LEAGUE = "900000000000000001"


def _write(path, body):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(body))


def _land_json(root):
    _write(root / "state" / "s.json", {"season": "2023", "week": 5})
    _write(root / "league" / f"league_id={LEAGUE}" / "l.json",
           {"season": "2021", "status": "complete", "total_rosters": 5,
            "settings": {"playoff_week_start": 3, "waiver_type": 2}})
    _write(root / "users" / f"league_id={LEAGUE}" / "u.json",
           [{"user_id": str(i), "display_name": n} for i, n in enumerate(["ash", "birch", "cedar", "dune"], 1)])
    _write(root / "rosters" / f"league_id={LEAGUE}" / "r.json",
           [{"roster_id": i, "owner_id": str(i)} for i in range(1, 5)])
    weeks = {
        1: [{"roster_id": 1, "matchup_id": 1, "starters": ["101", "102"],
             "players_points": {"101": 20.5, "102": 10, "10": 7}},
            {"roster_id": 2, "matchup_id": 1, "starters": ["201"], "players_points": {"201": 33, "202": 4}}],
        2: [{"roster_id": 1, "matchup_id": 1, "starters": ["101", "201"], "players_points": {"101": 18, "201": 22}},
            {"roster_id": 2, "matchup_id": 1, "starters": ["102"], "players_points": {"102": -1.5}}],
    }
    for week, body in weeks.items():
        _write(root / "matchups" / f"league_id={LEAGUE}" / f"week={week}" / "m.json", body)
    _write(root / "transactions" / f"league_id={LEAGUE}" / "week=2" / "t.json", [
        {"transaction_id": "21", "type": "trade", "status": "complete", "roster_ids": [1, 2],
         "adds": {"102": 2, "201": 1}, "drops": {"102": 1, "201": 2},
         "waiver_budget": [{"from": 1, "to": 2, "amount": 15}]},
        {"transaction_id": "22", "type": "waiver", "status": "complete", "roster_ids": [1],
         "adds": {"309": 1, "302": 1}, "metadata": {"notes": "won"}, "settings": {"waiver_bid": 11}},
    ])
    _write(root / "transactions" / f"league_id={LEAGUE}" / "week=1" / "t.json", [])
    _write(root / "players" / "p.json", {"102": {"player_id": "102", "full_name": "Pat Example"},
                                         "201": {"player_id": "201", "full_name": "nan"}})


def test_json_landing_round_trip(spark, tmp_path):
    _land_json(tmp_path / "json")
    landed = tmp_path / "landed"
    pf.land_payloads(spark, str(tmp_path / "json"), str(landed))
    tables = LeagueTables.at(spark, str(landed))
    lineup = {r.roster_id: [(p.player_id, p.points) for p in r.players_points]
              for r in tables.lineups.where("week = 1").collect()}
    assert lineup[1] == [("101", Decimal("20.50")), ("102", Decimal("10.00")), ("10", Decimal("7.00"))]
    standings = {r.user_id: (r.wins, r.losses, r.points) for r in an.standings(an.game_outcomes(tables.matchups)).collect()}
    assert standings == {"1": (1, 1, Decimal("70.50")), "2": (1, 1, Decimal("31.50"))}
    legs = sorted((r.player_id or "", r.roster_id_from, r.roster_id_to, r.waiver_amount)
                  for r in tables.trades.collect())
    assert legs == [("", 1, 2, 15), ("102", 1, 2, None), ("201", 2, 1, None)]
    fa = tables.free_agents.collect()
    assert [(r.player_add, r.notes, r.bid) for r in fa] == [("309", "won", 11)]
    names = {r.player_id: r.full_name for r in tables.players.collect()}
    assert names == {"102": "Pat Example", "201": None}


def _weekly(root, week, name, body):
    path = root / "matchups" / f"league_id={LEAGUE}" / f"week={week}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)


def test_broken_bodies_are_set_aside_and_only_new_files_land(spark, tmp_path):
    source, landed = tmp_path / "json", str(tmp_path / "landed")
    _land_json(source)
    # deliberately damaged for the test: cut off, text where a number belongs, no list at all
    damaged = {3: '[{"roster_id": 1, "players_points": {"101": 4', 4: '[{"roster_id": "first"}]', 5: '{"error": "try again"}'}
    for week, body in damaged.items():
        _weekly(source, week, "m.json", body)
    first = pf.land_payloads(spark, str(source), landed).collect()
    assert {r.week: r.body for r in first} == damaged
    assert {(r.payload, r.league_id) for r in first} == {("lineups", LEAGUE)} and all(r.path.endswith("m.json") for r in first)
    lineups = spark.read.parquet(f"{landed}/lineups.parquet")
    assert {(r.week, r.roster_id) for r in lineups.collect()} == {(1, 1), (1, 2), (2, 1), (2, 2)}

    _weekly(source, 3, "again.json", '[{"roster_id": 1, "players_points": {"101": 4.25, "102": null}}, {"roster_id": 2}]')
    assert len(pf.land_payloads(spark, str(source), landed).collect()) == len(damaged)
    assert spark.read.parquet(f"{landed}/lineups.parquet").count() == 6  # the first four were not read again
    current = rd.read_lineups(spark.read.parquet(f"{landed}/lineups.parquet"))
    report = {r.week: (r.broken, r.teams, r.points) for r in wk.landing_report(current, pf.quarantined(spark, landed)).collect()}
    assert report == {1: (False, 2, Decimal("74.50")), 2: (False, 2, Decimal("38.50")), 3: (False, 2, Decimal("4.25")),
                      4: (True, 0, Decimal(0)), 5: (True, 0, Decimal(0))}


def test_fields_that_nobody_declared_can_be_queried(spark, tmp_path):
    source, landed = tmp_path / "json", str(tmp_path / "landed")
    _land_json(source)
    _write(source / "players" / "later.json", {"102": {
        "player_id": "102", "full_name": "Pat Example", "shoe.size": 46.5, "nick names": ["P", None, {"since": 2020}], "rookie": False, "coach": None, "motto": ""}})
    pf.land_payloads(spark, str(source), landed)
    tables = LeagueTables.at(spark, landed)
    found = {(r.payload, r.id, r.field): (r.value, r.nested and json.loads(r.nested)) for r in tables.payload_fields.collect()}
    player = {field: value for (payload, key, field), value in found.items() if (payload, key) == ("players", "102")}
    assert player == {"full_name": ("Pat Example", None), "shoe.size": ("46.5", None), "rookie": ("false", None), "motto": ("", None),
                      "nick names": (None, ["P", None, {"since": 2020}])}
    assert found["players", "201", "full_name"] == ("nan", None)
    assert found["transactions", "22", "settings"] == (None, {"waiver_bid": 11})
    size = tables.landed.players.selectExpr("try_variant_get(payload, '$[\"shoe.size\"]', 'double') AS size").where("size is not null")
    assert [r["size"] for r in size.collect()] == [46.5]


def test_csv_files(spark, tmp_path):
    # made-up placements; 'NA' marks a missing id and payout
    (tmp_path / "past.csv").write_text(
        "season,year,placement,username,user_id,payout\n"
        "S1,2021,1,birch,500000000000000002,100\nS1,2021,4,cedar,NA,NA\n")
    (tmp_path / "prizes.csv").write_text(
        "Placement,scenario_1,scenario_2,scenario_3\n1,90.50,80,70\n2,30,20.25,10\n3,5,4,3\nBonus,0,20,40\nTotal,125.50,124.25,123\n")
    past = pf.read_placements_csv(spark, str(tmp_path / "past.csv"), "past_placements").collect()
    assert past[0].user_id == "500000000000000002" and past[1].user_id is None and past[1].payout is None
    prizes = rd.read_prize_table(pf.read_prize_table_csv(spark, str(tmp_path / "prizes.csv")))
    assert prizes.count() == 9
    assert {(r.scenario, r.placement): r.prize for r in prizes.collect()}[("scenario_2", 1)] == Decimal("80.00")
