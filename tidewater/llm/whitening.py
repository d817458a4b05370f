"""Whitening of embeddings: decorrelated components of unit variance, by distributed block matrices."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

#: Rows of a matrix block, unless that makes more than MOST_BLOCKS of them: Spark's driver plans products block by block.
BLOCK_ROWS, MOST_BLOCKS = 1024, 100_000
#: Blocks whose products one task adds up.
BLOCKS_PER_TASK = 16
#: A component with less than this share of the largest variance has none: the rest is rounding.
LEAST_VARIANCE = 1e-10

RESULT = ("id {id}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")


def steps(vector: Column, per_unit: int = 64, offset: int = 1_000_000) -> Column:
    """A vector in whole steps, so that sums over it are exact in any order; null unless all entries are finite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < math.inf, F.lit(False)))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * per_unit).cast("long") + offset))


def whiten(rows: DataFrame, vector: str = "vector", id: str = "id", components: int = 32) -> DataFrame:
    """Project vectors of longs on their principal components, scaled to unit variance.

    Returns for every row its id, ``n`` (the number of vectors), ``deviation`` (the
    exact squared distance of ``n`` times the vector from the sum of all),
    ``whitened`` (a value per component, by falling variance), ``explained`` (each
    component's share of the variance) and ``identity_error`` (how far the
    covariance of all whitened vectors is from the identity, at most).

    Rows without a vector, with an empty one, or with another number of entries than
    most rows have are left out. Repeated rows and ids stay apart. Components without
    variance can't be scaled and are left out too, so equal vectors get empty lists.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.select(F.col(id).alias("id"), F.col(vector).alias("x")).filter(F.size("x") > 0)
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], RESULT.format(id=rows.schema["id"].dataType.simpleString()))
    width, n = sizes
    sums = [r[0] for r in rows.filter(F.size("x") == width).select(F.posexplode("x").alias("at", "x"))
            .groupBy("at").agg(F.sum("x")).orderBy("at").select("sum(x)").collect()]
    numbered = _numbered(rows.filter(F.size("x") == width).withColumn(
        "off", F.zip_with("x", F.lit(sums), lambda x, total: x * n - total)))

    centred = numbered.select("row", array_to_vector(F.transform("off", lambda d: d / n)).alias("vector"))
    height = max(BLOCK_ROWS, -(-n // MOST_BLOCKS))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector")).toBlockMatrix(height, width).cache()
    covariance = _scatter(blocks, n) / n
    variances, axes = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_VARIANCE * variances.max()]
    if not kept:
        return numbered.select("id", F.lit(n).cast("long").alias("n"), _squares("off").alias("deviation"),
                               F.array().cast("array<double>").alias("whitened"),
                               F.array().cast("array<double>").alias("explained"), F.lit(0.0).alias("identity_error"))
    scaled = axes[:, kept] / np.sqrt(variances[kept])
    turn = Matrices.dense(width, len(kept), scaled.ravel(order="F").tolist())
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), turn)], 1), width, len(kept)))
    error = float(np.abs(_scatter(projected, n) / n - np.eye(len(kept))).max())
    whitened = spark.createDataFrame(projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())),
                                     "row long, whitened array<double>")
    explained = (variances[kept] / np.trace(covariance)).tolist()
    return numbered.join(whitened, "row").select(
        "id", F.lit(n).cast("long").alias("n"), _squares("off").alias("deviation"), "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def _squares(column: str) -> Column:
    return F.aggregate(column, F.lit(0).cast("long"), lambda total, d: total + d * d)


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``row``: 0, 1, 2 and so on, without moving the rows. They are kept in the shared checkpoint folder."""
    place = F.monotonically_increasing_id()
    kept = rows.select("*", F.shiftright(place, 33).alias("part"), (place % (1 << 33)).alias("place")).checkpoint()
    sizes = sorted(kept.groupBy("part").count().collect())
    before = np.cumsum([0, *(size for _, size in sizes)])
    starts = kept.sparkSession.createDataFrame([(part, int(b)) for (part, _), b in zip(sizes, before)], "part long, before long")
    return kept.join(F.broadcast(starts), "part").withColumn("row", F.col("before") + F.col("place")).drop("part", "place", "before")


def _scatter(blocks: BlockMatrix, rows: int) -> np.ndarray:
    """The transposed matrix times itself.

    The product is a single block. So that not all blocks meet in one task, they are
    multiplied and added in groups, which only the JVM's ``multiply`` can be told to do.
    """
    groups = max(1, rows // (blocks.rowsPerBlock * BLOCKS_PER_TASK))
    left, right = (m._java_matrix_wrapper._java_model for m in (blocks.transpose(), blocks))
    return BlockMatrix(left.multiply(right, groups), blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()
