"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

LANDED_TABLES = (
    "leagues", "season_state", "members", "rosters", "lineups", "transactions", "players",
    "final_placements", "past_placements", "prize_rules", "schedule_teams", "schedule_rules",
)


def normalise(value):
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df):
    return Counter(normalise(tuple(r)) for r in df.collect())


def duck_connection(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def duck_rows(con, sql: str):
    return Counter(normalise(tuple(r)) for r in con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in reference: {only_right}"
