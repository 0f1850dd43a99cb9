"""Language identification by compression.

Each language gets a Zstandard dictionary of raw text.  A text belongs to the
language whose dictionary encodes it in the fewest bytes; it is compressed in
short blocks, so that it has to lean on the dictionary throughout and not on
itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 2048
#: Lower levels overlook too many short matches in the dictionary.
LEVEL = 9
LEAST_MARGIN = 0.01
UNKNOWN = "und"


def dictionaries(documents: DataFrame, most_texts: int = 96, chars: int = 1000) -> dict[str, bytes]:
    """Raw dictionary content by language, from rows with ``text`` and a non-null ``lang``.

    A dictionary holds passages of at most ``most_texts`` texts of the language,
    ``chars`` characters of each.  A hash chooses the texts and where in a text its
    passage begins, so that common openings don't pass for the language.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    start = (F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1).cast("int")
    sample = documents.where("lang is not null").select("lang", F.lower(F.substring("text", start, F.lit(chars))).alias("text"))
    chosen = sample.where("text rlike '\\\\p{L}'").withColumn("place", F.row_number().over(first)).where(F.col("place") <= most_texts)
    joined = chosen.groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    return {r.lang: r.text.encode() for r in joined.orderBy("lang").collect()}


def _identified(held: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = {}
        for lang, content in held.value.items():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            coders[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False)
        for batch in batches:
            found = []
            for value in batch.column(1):
                text = value.as_py()
                if not coders or not text or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                raw = text.lower().encode()
                blocks = [raw[k:k + BLOCK_BYTES] for k in range(0, len(raw), BLOCK_BYTES)]
                sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders.items())
                found.append((sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array([margin for _, margin in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])
    return run


def identified(documents: DataFrame, content: dict[str, bytes]) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    The score is the share of bytes that the best dictionary saves against the
    second best; below ``LEAST_MARGIN`` the answer is marked as rejected.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if no
    language was learned.  Equal sizes go to the first language by name.
    """
    held = documents.sparkSession.sparkContext.broadcast(content)
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text").mapInArrow(_identified(held), f"doc_id {kind}, lang_pred string, score double")
    return found.withColumn("rejected", F.col("score") < LEAST_MARGIN)
