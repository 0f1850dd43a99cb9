"""Prepare a corpus for training: five stages from raw documents to mixed blocks.

Every stage takes ``(spark, docs, root)``, where ``root`` is the folder that also
holds the ``labels`` and ``benchmark`` tables, and returns the documents it keeps in
the columns it got; the last one returns training blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from touchback.llm.tables import stored, with_row_ids

#: Documents that go to a Python worker at once; whole texts are long, and workers live through all stages.
BATCH_DOCUMENTS = 1000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic by their nearest labelled examples."""
    _small_batches(spark)
    return toxicity.without_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with 80 % of their five-word shingles in common.

    Rows count by themselves, also where they share a doc_id or have none.  Texts
    without words are in no group and stay.
    """
    _small_batches(spark)
    rows = with_row_ids(docs)
    others = near_duplicates.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).where("not kept")
    return rows.join(others.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(*docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that consist mostly of them."""
    _small_batches(spark)
    return decontamination.decontaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources by weight into blocks of equal length."""
    _small_batches(spark)
    return mixing.mixed_blocks(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("secret scan", redact_secrets),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it wrote."""
    root = root.rstrip("/")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
