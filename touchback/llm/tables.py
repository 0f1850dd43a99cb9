"""Intermediate tables that cut lineage and survive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.session import checkpoint_root


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the session's shared checkpoint folder and read it back.

    Unlike ``checkpoint()`` this computes the plan once, and later steps read
    only the columns they use.
    """
    folder = f"{checkpoint_root(frame.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def with_row_ids(documents: DataFrame) -> DataFrame:
    """``documents`` with ``row_id``: the doc_id, or an unused number where that is null or not the row's own alone.

    Only rows without an id of their own are copied, so that their numbers stay the same.
    """
    ids = documents.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    shared = stored(ids.select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id")), "shared-ids")
    keys = (F.coalesce(F.col("doc_id"), F.lit(0)) == F.col("id")) & (F.col("doc_id").isNull() == F.col("no_id"))
    least = documents.select(F.least(F.min("doc_id"), F.lit(0)).cast("long")).first()[0] or 0
    others = stored(documents.join(shared, keys, "left_semi").withColumn("row_id", F.lit(least - 1) - F.monotonically_increasing_id()), "rows")
    return documents.join(shared, keys, "left_anti").withColumn("row_id", F.col("doc_id").cast("long")).unionByName(others)
