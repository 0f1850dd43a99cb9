"""Scans of the landed tables with their declared schemas.

Each landed table is one Parquet dataset (a file or a folder of files) named
after the table under a root folder.  Column pruning and filters reach the
Parquet scan because nothing here materialises rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchback.schemas import LANDED


def scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landed:
    """Lazy handle on a folder of landed tables; with ``leagues_only``, on what they hold of these leagues."""

    spark: SparkSession
    root: str
    leagues_only: DataFrame | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        rows = scan(self.spark, self.root, name)
        if self.leagues_only is None or "league_id" not in rows.columns:
            return rows
        return rows.join(self.leagues_only, "league_id", "left_semi").select(*rows.columns)
