"""Warehouse tables in the session catalog: query, append, replace, drop.

Tables are managed catalog tables (Parquet under the catalog's location), so
appends, overwrites and drops are Spark's own table operations.  League
tables are partitioned by ``league_id`` and reloaded by dynamic partition
overwrite: a load replaces exactly the partitions of the leagues it carries.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

#: Session settings for tables with thousands of partitions, each of them small.
_MANY_PARTITIONS = {
    # making a partition's folder takes longer than writing its rows, so all cores share even a small table
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    # starting a task takes longer than listing a folder, so each task lists many
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold within the block only."""
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


class Warehouse:
    """A database of the session catalog holding the warehouse tables."""

    def __init__(self, spark: SparkSession, database: str = "league_warehouse", location: str | None = None):
        self.spark = spark
        self.database = _check(database)
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "league_warehouse") -> "Warehouse":
        """A new, empty database for one run."""
        return cls(spark, f"{_check(prefix)}_{uuid.uuid4().hex[:10]}")

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{_check(table)}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_check(table)}")

    def read(self, table: str) -> DataFrame:
        """The table as it stands now, even if another session (a stream's) wrote it."""
        name = self.qualified(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def query(self, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run SQL text with named parameters (``:name``); tables resolve in this database."""
        current = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(sql, args=dict(args or {}))
        finally:
            self.spark.catalog.setCurrentDatabase(current)

    def append(self, table: str, batch: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Append a batch, creating the table on first use; earlier rows stay."""
        writer = batch.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(table))

    def replace(self, table: str, batch: DataFrame) -> None:
        """Replace the table's contents (and schema) with the batch, which may read the table.

        The batch is written under another name first, so a failed write leaves the
        old table in place.
        """
        new, old = (f"{table}__{word}_{uuid.uuid4().hex[:12]}" for word in ("new", "old"))
        batch.write.saveAsTable(self.qualified(new))
        replaces = self.exists(table)
        if replaces:
            self._rename(table, old)
        self._rename(new, table)
        if replaces:
            self.drop(old)

    def _rename(self, table: str, name: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(name)}")

    def drop(self, table: str) -> None:
        """Drop a table by name; dropping a missing table is a no-op."""
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": f"{self.database}.{_check(table)}"})

    def replace_partitions(self, table: str, batch: DataFrame, scope: DataFrame,
                           keys: str | tuple[str, ...] = "league_id") -> None:
        """Replace the partitions of every ``keys`` value in ``scope`` with the batch's rows.

        Values of the scope with no rows in the batch lose their old rows too,
        so a reload never leaves stale data behind.  Other partitions are
        untouched.  The batch must not read the table it replaces.
        """
        keys = (keys,) if isinstance(keys, str) else tuple(keys)
        name = self.qualified(table)
        # few tasks write each partition, so it gets few files; large ones are split by size
        batch = batch.hint("rebalance", *keys)
        with _settings(self.spark, _MANY_PARTITIONS):
            if not self.exists(table):
                batch.write.partitionBy(*keys).saveAsTable(name)
                return
            batch = batch.persist()
            try:
                self._overwrite_partitions(name, table, batch, scope, keys)
            finally:
                batch.unpersist()

    def count_partitions(self, tables: Iterable[str], key: str = "league_id") -> DataFrame:
        """Rows of every partition of some tables: ``key``, ``table_name`` and ``rows``, kept in ``partition_rows``."""
        counts = [self.read(name).groupBy(key).agg(F.count("*").alias("rows")).withColumn("table_name", F.lit(name)) for name in tables]
        with _settings(self.spark, _MANY_PARTITIONS):
            self.replace("partition_rows", reduce(DataFrame.unionByName, counts))
        return self.read("partition_rows")

    def _overwrite_partitions(self, name: str, table: str, batch: DataFrame, scope: DataFrame,
                              keys: tuple[str, ...]) -> None:
        columns = self.read(table).columns
        with _settings(self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            batch.select(*columns).write.insertInto(name, overwrite=True)
        # partition specs read like "league_id=a/week=3", with path escaping
        stored = self.spark.sql(f"SHOW PARTITIONS {name}").select(*[
            F.coalesce(F.try_url_decode(F.regexp_extract("partition", rf"(^|/){k}=([^/]*)", 2)),
                       F.regexp_extract("partition", rf"(^|/){k}=([^/]*)", 2)).alias(k)
            for k in keys
        ])
        as_text = [F.col(k).cast("string").alias(k) for k in keys]
        emptied = (
            scope.select(*as_text).distinct()
            .join(batch.select(*as_text).distinct(), on=list(keys), how="left_anti")
            .join(stored, on=list(keys), how="left_semi")
        )
        self._drop_partitions(name, keys, [tuple(r) for r in emptied.collect()])

    def _drop_partitions(self, name: str, keys: tuple[str, ...], values: Iterable[tuple]) -> None:
        values = list(values)

        def spec(row):
            parts = ", ".join(f"{k} = '{str(v).replace(chr(39), chr(39) * 2)}'" for k, v in zip(keys, row))
            return f"PARTITION ({parts})"

        for start in range(0, len(values), 500):
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(spec(r) for r in values[start:start + 500])}")
