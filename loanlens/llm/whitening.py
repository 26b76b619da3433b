"""Whitening of embeddings by principal components, with MLlib's distributed block matrices.

The fit rows are centred, indexed and laid out as a :class:`BlockMatrix`. Its
transpose times itself is the scatter matrix, whose eigenvectors one small local
``eigh`` finds. Multiplying all rows, laid out the same way, by the whitening
matrix gives each row uncorrelated components of variance one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loanlens.llm.text import read_documents
from loanlens.session import cut_lineage

COMPONENTS = 16
#: Rows and columns of one block.
BLOCK = 1024
#: Embeddings are compared and whitened in steps of 1/64, moved above zero.
STEPS, SHIFT = 64, 1_000_000


@dataclass(frozen=True)
class Whitening:
    """What a fit learns: centred vectors times ``matrix`` are white.

    ``n`` rows have the sums ``sums`` by dimension, exact for whole numbers;
    ``explained`` is the share of the total variance that each component has.
    ``error`` is how far the covariance of the whitened fit rows is from the
    identity at most.
    """

    n: int
    sums: tuple
    matrix: np.ndarray
    explained: tuple[float, ...]
    error: float


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with a vector of finite numbers and of the usual length.

    The usual length is the one that most such vectors have, the greater of
    several. Null vectors and those with a null, NaN or infinite entry go.
    """
    value = F.col(f"`{vector}`")
    finite = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
    whole = rows.where(value.isNotNull() & F.coalesce(F.forall(value, finite), F.lit(False)))
    usual = whole.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(value) == (usual["size"] if usual else 0))


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once and add their positions from 0 on, without a sort."""
    placed = cut_lineage(rows).withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("__part").count()
    offsets = counts.select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    return placed.join(F.broadcast(offsets), "__part").withColumn(name, F.col("__before") + F.col("__at")).drop("__part", "__at", "__before")


def widened(rows: DataFrame, vector: str) -> Column:
    """Vectors of whole numbers as longs, all others as doubles."""
    whole = isinstance(rows.schema[vector].dataType.elementType, IntegralType)
    return F.col(f"`{vector}`").cast("array<bigint>" if whole else "array<double>")


def centred(vector: Column, n: int, sums: tuple) -> Column:
    """The distance of each entry from its mean; for whole numbers exact up to the division."""
    return F.zip_with(vector, F.lit(list(sums)), lambda x, s: (x * F.lit(n).cast("bigint") - s).cast("double") / n)


def to_blocks(numbered: DataFrame, index: str, values: Column, n_rows: int, n_columns: int) -> BlockMatrix:
    """Indexed rows as a distributed matrix of blocks, kept while it is in use since each product reads it several times."""
    indexed = numbered.select(F.col(index).cast("long").alias("index"), array_to_vector(values).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n_rows, n_columns).toBlockMatrix(BLOCK, BLOCK).persist(StorageLevel.MEMORY_AND_DISK)


def scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose of a tall matrix times itself, summed over ``splits`` groups of its blocks.

    Without the groups, which only the JVM method takes, all blocks would meet in one task.
    """
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of up to ``components`` principal components.

    Equal vectors count once. All vectors must be finite and of one length.
    Directions in which the vectors don't vary can't be whitened and are left
    out, so fewer distinct vectors than dimensions give fewer components, and
    one vector or none gives no component. The driver holds one matrix with a
    row and a column for each dimension.
    """
    spark = rows.sparkSession
    fit = number_rows(rows.select(widened(rows, vector).alias("vector")).distinct(), "index")
    size = fit.select(F.size("vector").alias("size")).first()
    dims = size["size"] if size else 0
    n, *sums = fit.agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(dims)]).first()
    if n < 2 or not dims:
        return Whitening(n, tuple(sums), np.zeros((dims, 0)), (), 0.0)
    splits = min(-(-n // BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = to_blocks(fit, "index", centred(F.col("vector"), n, tuple(sums)), n, dims)
    variance, axes = np.linalg.eigh(scatter(blocks, splits) / n)
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > dims * np.finfo(float).eps * variance.max()]
    matrix = axes[:, order] / np.sqrt(variance[order])
    white = scatter(project(spark, blocks, matrix), splits) / n if len(order) else np.zeros((0, 0))
    return Whitening(n, tuple(sums), matrix, tuple((variance[order] / variance.sum()).tolist()), float(np.abs(white - np.eye(len(order))).max(initial=0)))


def project(spark: SparkSession, blocks: BlockMatrix, matrix: np.ndarray) -> BlockMatrix:
    """A distributed matrix times a small local one."""
    small = spark.createDataFrame([(i, row) for i, row in enumerate(matrix.tolist())], "index long, row array<double>")
    return blocks.multiply(to_blocks(small, "index", F.col("row"), *matrix.shape))


def apply_whitening(rows: DataFrame, whitening: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened`` (array of double, one entry for each component) to every row.

    All vectors must be finite and of the fitted length. An input column of
    that name is replaced; repeated rows stay.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() != "whitened"]
    if not whitening.explained:
        return rows.select(*kept, F.array().cast("array<double>").alias("whitened"))
    numbered = number_rows(rows, "__index")
    n = numbered.count()
    if not n:
        return rows.select(*kept, F.array().cast("array<double>").alias("whitened"))
    blocks = to_blocks(numbered, "__index", centred(widened(rows, vector), whitening.n, whitening.sums), n, len(whitening.sums))
    projected = project(rows.sparkSession, blocks, whitening.matrix).toIndexedRowMatrix()
    values = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("__index", "__white")
    return numbered.join(values, "__index").select(*kept, vector_to_array("__white").alias("whitened"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The principal components of every usable embedding, in steps of 1/64, with the quality of the fit."""
    step = lambda c: F.floor(c.cast("double") * STEPS) + SHIFT
    usable = usable_vectors(read_documents(spark, folder, "embeddings"), "embedding")
    rows = usable.select("vec_id", F.transform("embedding", step).alias("x"))
    fit = fit_whitening(rows, "x")
    apart = F.zip_with("x", F.lit(list(fit.sums)).cast("array<bigint>"), lambda x, s: (x * fit.n - s).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    white = apply_whitening(rows.withColumn("deviation", squares.cast("long")), fit, "x")
    explained = F.lit(list(fit.explained)).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fit.error).alias("identity_error"),
    )
