"""Land API response bodies (JSON), broken ones apart, and read hand-kept CSV files.

A download job stores each response body as one JSON file:

    <root>/league/league_id=<id>/*.json              object
    <root>/state/*.json                              object
    <root>/users/league_id=<id>/*.json               array of members
    <root>/rosters/league_id=<id>/*.json             array of rosters
    <root>/matchups/league_id=<id>/week=<w>/*.json   array of lineups
    <root>/transactions/league_id=<id>/week=<w>/*.json  array of transactions
    <root>/players/*.json                            one object keyed by player id

Landing turns them into the tables the rest of the library reads (one row per object
per fetch, ``fetched_at`` being the file's time).  A body that is no valid JSON, or whose
declared fields hold something else, goes to the quarantine table as it came and leaves
no rows.  Players and transactions also keep their whole object in a VARIANT column, so
fields that nobody declared can be queried (see ``touchback.operators.payload_fields``).

JSON objects that act as ordered lists (points per player, adds, drops, notes, budget
transfers) become arrays of structs in document order: their keys come from
``json_object_keys``, which keeps document order, instead of a parsed map.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchback.schemas import LANDED, MONEY, QUARANTINE

def _ordered_entries(text: Column, value_type: str, key_name: str, value_name: str) -> Column:
    """A JSON object (given as text) as an array of (key, value) structs in document order."""
    keys = F.json_object_keys(text)
    values = F.from_json(text, f"MAP<STRING, {value_type}>")
    entries = F.transform(keys, lambda k: F.struct(k.alias(key_name), values[k].alias(value_name)))
    return F.when(text.isNotNull(), entries)


def _budget(entries: Column) -> Column:
    """Budget transfers bound by position: the first value is the sender, then receiver, then amount."""
    def one(e):
        keys = F.json_object_keys(e)
        values = F.from_json(e, "MAP<STRING, BIGINT>")
        return F.struct(
            values[F.get(keys, 0)].cast("int").alias("sender"),
            values[F.get(keys, 1)].cast("int").alias("receiver"),
            values[F.get(keys, 2)].alias("amount"),
        )
    return F.transform(entries, one)


class Payload(NamedTuple):
    """A payload's folder, the declared fields of its objects, and columns that need more than their field."""

    folder: str
    fields: str
    derived: dict[str, Callable[[], Column]] = {}
    shape: str = "array"
    parts: str = ", league_id STRING"


def _field(name: str) -> Column:
    return F.col(f"object.{name}")


WEEKLY = ", league_id STRING, week INT"

PAYLOADS = {
    "leagues": Payload(
        "league", "name STRING, previous_league_id STRING, season STRING, status STRING, sport STRING, season_type STRING, "
        "total_rosters INT, settings STRUCT<playoff_week_start: INT, waiver_type: INT, num_teams: INT, "
        "waiver_budget: INT, playoff_teams: INT, trade_deadline: INT>", shape="object"),
    "season_state": Payload("state", "season STRING, week INT, season_type STRING, display_week INT",
                            {"week": lambda: _field("week")}, shape="object", parts=""),
    "members": Payload("users", "user_id STRING, display_name STRING, metadata STRUCT<team_name: STRING>, is_owner BOOLEAN, avatar STRING",
                       {"team_name": lambda: _field("metadata.team_name")}),
    "rosters": Payload("rosters", "roster_id INT, owner_id STRING, co_owners ARRAY<STRING>, players ARRAY<STRING>"),
    "lineups": Payload(
        "matchups", "roster_id INT, matchup_id INT, starters ARRAY<STRING>, players ARRAY<STRING>, players_points STRING",
        {"players_points": lambda: _ordered_entries(_field("players_points"), "DOUBLE", "player_id", "points")}, parts=WEEKLY),
    "transactions": Payload(
        "transactions", "transaction_id STRING, type STRING, status STRING, roster_ids ARRAY<INT>, consenter_ids ARRAY<INT>, "
        "creator STRING, adds STRING, drops STRING, metadata STRING, settings STRUCT<waiver_bid: BIGINT, seq: INT, priority: INT>, "
        "waiver_budget ARRAY<STRING>, created BIGINT, status_updated BIGINT",
        {"adds": lambda: _ordered_entries(_field("adds"), "INT", "player_id", "roster_id"),
         "drops": lambda: _ordered_entries(_field("drops"), "INT", "player_id", "roster_id"),
         "metadata": lambda: _ordered_entries(_field("metadata"), "STRING", "key", "value"),
         "waiver_budget": lambda: _budget(_field("waiver_budget")),
         "created": lambda: F.timestamp_millis(_field("created")),
         "status_updated": lambda: F.timestamp_millis(_field("status_updated"))}, parts=WEEKLY),
    "players": Payload(
        "players", "player_id STRING, full_name STRING, first_name STRING, last_name STRING, position STRING, "
        "team STRING, status STRING, age INT, years_exp INT, fantasy_positions ARRAY<STRING>, "
        "search_rank INT, injury_status STRING, injury_notes STRING, college STRING, height STRING, "
        "weight STRING, birth_date STRING",
        {"player_id": lambda: F.coalesce(_field("player_id"), F.col("key")), "updated_at": lambda: F.col("fetched_at")}, shape="keyed", parts=""),
}


def _parsed(bodies: DataFrame, name: str) -> DataFrame:
    """``bodies`` with their ``objects`` (structs of ``key``, ``object`` and ``payload``), null where the body is broken."""
    payload = PAYLOADS[name]
    body = F.concat(F.lit("["), "body", F.lit("]")) if payload.shape == "object" else F.col("body")
    # one more object around the body makes Spark report what does not parse, instead of reading as far as it gets
    whole = F.concat(F.lit('{"rows":'), body, F.lit("}"))

    def read(kind: str) -> Column:
        return F.from_json(whole, f"rows {kind}, broken STRING", {"columnNameOfCorruptRecord": "broken"})

    keyed = payload.shape == "keyed"
    keeps_all = "payload" in T.StructType.fromDDL(LANDED[name]).fieldNames()
    found = bodies.withColumn("typed", read(f"{'MAP<STRING, ' if keyed else 'ARRAY<'}STRUCT<{payload.fields}>>"))
    found = found.withColumn("raw", read("MAP<STRING, VARIANT>" if keyed else "ARRAY<VARIANT>") if keeps_all else F.lit(None))
    if keyed:
        entries = F.transform(F.map_entries("typed.rows"), lambda e: F.struct(
            e["key"].alias("key"), e["value"].alias("object"), F.col("raw.rows")[e["key"]].alias("payload")))
    else:
        entries = F.transform("typed.rows", lambda o, i: F.struct(
            F.lit(None).alias("key"), o.alias("object"), (F.get("raw.rows", i) if keeps_all else F.lit(None)).alias("payload")))
    sound = F.col("typed.broken").isNull() & F.col("typed.rows").isNotNull()
    if keeps_all:
        sound &= F.col("raw.broken").isNull()
    return found.withColumn("objects", F.when(sound, entries)).drop("typed", "raw")


def payload_rows(bodies: DataFrame, name: str) -> DataFrame:
    """Rows of the landed table ``name`` from all sound bodies; ``bodies`` has ``body``, ``league_id``, ``week``, ``path`` and ``fetched_at``."""
    payload = PAYLOADS[name]
    rows = _parsed(bodies, name).select("league_id", "week", "fetched_at", F.explode("objects").alias("o"))
    rows = rows.select("league_id", "week", "fetched_at", "o.*")
    own = T.StructType.fromDDL(payload.fields).fieldNames()

    def column(field: str) -> Column:
        if field in payload.derived:
            return payload.derived[field]()
        return _field(field) if field in own else F.col(field)

    return rows.select(*[column(c).alias(c) for c in T.StructType.fromDDL(LANDED[name]).fieldNames()])


def broken_bodies(bodies: DataFrame, name: str) -> DataFrame:
    """The bodies that do not parse, unchanged, as rows of the quarantine table."""
    broken = _parsed(bodies, name).where("objects is null")
    return broken.select(F.lit(name).alias("payload"), "league_id", "week", "path", "body", "fetched_at")


def land_bodies(bodies: DataFrame, name: str, append: Callable[[str, DataFrame], None]) -> None:
    """Land bodies of one payload: broken ones in ``quarantine``, the rows of all others in the table ``name``.

    ``append`` writes a frame to a table of that name.  Broken bodies are written first,
    so none is lost if landing stops in between; landing again repeats rows, which
    readers take once.  Both writes use the same persisted bodies, which are read once.
    """
    bodies = bodies.persist()
    try:
        append("quarantine", broken_bodies(bodies, name))
        append(name, payload_rows(bodies, name))
    finally:
        bodies.unpersist()


def land_payloads(spark: SparkSession, json_root: str, landed_root: str) -> DataFrame:
    """Land every JSON file that is new since the last call under ``landed_root``; return all quarantined bodies.

    Which files are done is kept by one file stream per payload, under
    ``<landed_root>/_landing``.  A file that changes later counts as new only under a
    new name, as download jobs write each fetch to its own file.
    """
    def append(table: str, frame: DataFrame) -> None:
        frame.write.mode("append").parquet(f"{landed_root}/{table}.parquet")

    for name, payload in PAYLOADS.items():
        files = spark.readStream.schema(f"body STRING{payload.parts}").option("wholetext", True).text(f"{json_root}/{payload.folder}")
        bodies = files.select(
            "*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("fetched_at"),
            *[F.lit(None).cast(kind).alias(c) for c, kind in (("league_id", "string"), ("week", "int")) if c not in files.columns])
        landing = bodies.writeStream.foreachBatch(lambda batch, _, name=name: land_bodies(batch, name, append))
        landing.option("checkpointLocation", f"{landed_root}/_landing/{name}").trigger(availableNow=True).start().awaitTermination()
    return quarantined(spark, landed_root)


def quarantined(spark: SparkSession, landed_root: str) -> DataFrame:
    """Bodies that could not be read, each once, with the path of their file."""
    return spark.read.schema(QUARANTINE).parquet(f"{landed_root}/quarantine.parquet").dropDuplicates(["payload", "path"])


def read_placements_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A hand-kept placements file (``final_placements`` or ``past_placements``); ``NA`` is missing."""
    if kind not in ("final_placements", "past_placements"):
        raise ValueError("kind must be final_placements or past_placements")
    return spark.read.schema(LANDED[kind]).csv(path, header=True, nullValue="NA", mode="FAILFAST")


def read_prize_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept prize table: a place (1, 2, 3, Bonus, Total) and one column per scenario."""
    schema = f"placement STRING, scenario_1 {MONEY}, scenario_2 {MONEY}, scenario_3 {MONEY}"
    return spark.read.schema(schema).csv(path, header=True, mode="FAILFAST")
