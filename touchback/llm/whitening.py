"""Whiten vectors with distributed block matrices.

Centred vectors are the rows of a block matrix.  Its transpose times itself gives their
scatter, whose eigenvectors are found on the driver (it has as many rows and columns as
a vector has components).  The block matrix times the whitening matrix projects all rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchback.llm.tables import stored

BLOCK_ROWS = 8192
#: Row blocks that one task of a product holds at once.
BLOCKS_PER_TASK = 8
#: Components with less than this share of the variance are rounding noise and left out.
LEAST_SHARE = 1e-10


class Fit(NamedTuple):
    """What the whitening was fitted on, and how well it whitens."""

    n: int
    explained: list[float]
    identity_error: float


def _numbered(vectors: DataFrame) -> DataFrame:
    """The vectors with an ``index`` from 0 without gaps, kept in a table so that it stays the same."""
    placed = stored(vectors.select("vec_id", "weights", F.monotonically_increasing_id().alias("place")), "vectors")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    firsts = placed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.col("place") - F.shiftleft(part, 33)
    return placed.withColumn("part", part).join(firsts, "part").select("vec_id", "weights", (F.col("first") + within).alias("index"))


def _multiply(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """The product, with the dimension that both share cut into ``parts`` units of work.

    Python's own ``multiply`` lacks the number, and without it one task gets all blocks of one result block.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _scatter(rows: BlockMatrix) -> np.ndarray:
    parts = math.ceil(rows.numRowBlocks / BLOCKS_PER_TASK)
    return _multiply(rows.transpose(), rows, parts).toLocalMatrix().toArray()


def whitened(vectors: DataFrame, components: int = 32) -> tuple[DataFrame, Fit]:
    """Project integer ``weights`` of equal length on their strongest ``components``, each with variance 1.

    Returns ``vec_id``, ``deviation`` (sum over all dimensions of (n * x - S)^2 with
    the number of rows n and a dimension's sum S, exact) and ``whitened``, an array
    from the strongest component down; and the fit.  Repeated rows count each.
    Directions in which the vectors do not differ give no component, so there may be
    fewer than asked; an empty table gives no rows.
    """
    rows = _numbered(vectors)
    width = vectors.select(F.max(F.size("weights"))).first()[0] or 0
    sums = rows.agg(F.count("*"), *(F.sum(F.col("weights")[i]) for i in range(width))).first()
    n, sums = sums[0], list(sums[1:])
    off = F.zip_with("weights", F.lit(sums) if sums else F.array().cast("array<long>"), lambda x, s: x * n - s)
    rows = rows.select("index", "vec_id", off.alias("off"))
    square = F.aggregate("off", F.lit(0).cast("decimal(38,0)"), lambda total, x: (
        total + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)"))
    ids = rows.select("index", "vec_id", square.alias("deviation"))
    values, found = np.zeros(0), np.zeros((width, 0))
    if n:
        centred = rows.select("index", array_to_vector(F.transform("off", lambda x: x / F.lit(float(n)))).alias("vector"))
        matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width).toBlockMatrix(BLOCK_ROWS, width)
        scatter = _scatter(matrix) / n
        values, found = np.linalg.eigh((scatter + scatter.T) / 2)
        total = values.sum()
        strong = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * total]
        values, found = values[strong], found[:, strong]
    if not len(values):
        return ids.select("vec_id", "deviation", F.array().cast("array<double>").alias("whitened")), Fit(n, [], 0.0)
    block = Matrices.dense(width, len(values), (found / np.sqrt(values)).ravel(order="F"))
    sc = vectors.sparkSession.sparkContext
    projected = _multiply(matrix, BlockMatrix(sc.parallelize([((0, 0), block)], 1), width, len(values)), 1)
    error = np.abs(_scatter(projected) / n - np.eye(len(values))).max()
    table = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    table = table.select("index", vector_to_array("vector").alias("whitened"))
    return ids.join(table, "index").select("vec_id", "deviation", "whitened"), Fit(n, (values / total).tolist(), float(error))
