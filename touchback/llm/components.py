"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.llm.tables import stored


def _large_stars(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("root").alias("low")).where("high > low").distinct())


def _small_stars(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(least.withColumnRenamed("root", "low")).where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """Per linked node the smallest node it can reach: ``node``, ``component``.

    ``links`` holds pairs ``high``, ``low`` with high > low.  Each turn points
    every node at the smallest neighbour, first from the larger side, then
    from the smaller; the turns grow with the logarithm of the longest chain.
    Links stay distributed; only a single row of sums per turn reaches the driver.
    """
    links, seen = stored(links.select("high", "low").distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.col("low").cast("decimal(38,0)")), F.sum(F.xxhash64("high", "low") % 2**40)).first()
        if now == seen or not now[0]:
            roots = links.select(F.col("low").alias("high"), "low").distinct()
            return links.unionByName(roots).toDF("node", "component")
        links, seen = stored(_small_stars(_large_stars(links)), "links"), now
