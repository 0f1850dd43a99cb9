"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.llm import clustering, decontamination, language, mixing, repeats, secrets, toxicity, url_filter, vector_search, whitening
from touchback.llm import near_duplicates as near
from touchback.llm.tables import stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other at three words and 85 %."""
    return near.near_duplicates(_table(spark, root, "documents"), words=3, percent=85)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, judged by labelled ones; a third of the ids is held out of the fit."""
    documents = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(documents, _table(spark, root, "labels").where(~held_out))
    return toxicity.toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mixture of the sources takes."""
    return mixing.words_taken(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out of the dictionaries."""
    documents = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identified(documents, language.dictionaries(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and all positions."""
    found = secrets.secrets(_table(spark, root, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    kinds = F.col("spans.kind")
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS)
    return found.select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when strings of 200 bytes that repeat anywhere are removed."""
    found = repeats.repeated_spans(_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id by integer inner product."""
    weights = vector_search.integer_weights(_table(spark, root, "embeddings"))
    return vector_search.nearest(weights.where("vec_id % 20 = 0"), weights)


#: Rules for known hosts; the longest that fits decides.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to allow or block by their URLs."""
    return url_filter.judged(_table(spark, root, "pages"), URL_RULES, url_filter.train(url_filter.labelled_urls()))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components, and how far their members lie from the centroids."""
    weights = vector_search.integer_weights(_table(spark, root, "embeddings"), 1024).where(F.size("weights") == 64)
    found, centroids = clustering.clustered(weights, clusters=8, rounds=10)
    found = stored(found, "clusters")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    digest = F.get(F.lit(digests), F.col("cluster")) if digests else F.lit("")
    return found.join(spread, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", spread.select(
        F.sum("cluster_inertia")).scalar().alias("inertia"), digest.alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The vectors' 32 strongest components, each with variance 1: one row per vector and component."""
    weights = vector_search.integer_weights(_table(spark, root, "embeddings"), 64)
    rows, fit = whitening.whitened(weights.withColumn("weights", F.transform("weights", lambda x: x + 1_000_000)), components=32)
    explained = F.get(F.lit(fit.explained), F.col("place")) if fit.explained else F.lit(0.0)
    return rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
