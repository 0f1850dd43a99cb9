"""Every field that payload objects arrive with, declared or not, as rows.

Landed players and transactions keep their whole object in a VARIANT column.  A field
that a platform adds today is in these rows with today's landing; to use it as a column,
``try_variant_get(payload, '$.<field>', '<type>')`` reads it from the landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payload_fields(objects: DataFrame, payload: str, key: str) -> DataFrame:
    """One row per object and field: ``payload``, ``id``, ``field``, ``value``, ``nested``.

    ``objects`` has a VARIANT column ``payload`` and the id column ``key``, which is no
    field itself.  Text, numbers and flags are in ``value`` as they read; lists and
    objects are in ``nested`` as JSON.  Fields that are null give no row.
    """
    rows = objects.select(F.col(key).alias("id"), "payload")
    found = rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("payload").outer()))
    json = F.to_json("value")
    is_nested = F.left(json, F.lit(1)).isin("[", "{")
    return found.where(~F.is_variant_null("value") & (F.col("key") != key)).select(
        F.lit(payload).alias("payload"), "id", F.col("key").alias("field"),
        F.when(~is_nested, F.col("value").cast("string")).alias("value"), F.when(is_nested, json).alias("nested"))
