"""Whitening of embeddings: uncorrelated components of variance one, from an exact covariance.

Vectors are taken as whole numbers. A dimension's values, shifted to start at 0, are split into bits,
and each bit is packed over all rows of a batch into 64-bit words, a bit plane. The sum of products of
two dimensions is then a sum over pairs of their planes: the number of ones that the planes have in
common, times the bits' worth. Sums and products are added up and centred as whole numbers, so nothing
is lost before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.llm.tables import releasing
from solvelog.llm.vectors import matrix, of_one_width, whole_vectors
from solvelog.sources.tables import read_table

SCALE, ORIGIN = 64, 1_000_000
COMPONENTS = 32
#: Rows whose bit planes are compared together.
ROWS = 8192
#: Components with less than this share of the largest variance are rounding noise and left out.
LEAST_SHARE = 1e-12
WIDE = pa.decimal128(38, 0)
OUTPUT = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


def cross_products(x: np.ndarray) -> np.ndarray:
    """The sums of products of every two columns of x (whole numbers), exactly, as Python integers."""
    low = x.min(0)
    shifted = (x - low).astype(np.uint64)
    depth = max(1, int(shifted.max()).bit_length())
    bits = shifted.T[:, None, :] >> np.arange(depth, dtype=np.uint64)[:, None] & np.uint64(1)
    planes = np.packbits(bits.astype(bool).reshape(-1, len(x)), axis=1)
    planes = np.ascontiguousarray(np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8)))).view(np.uint64)
    dims = x.shape[1]
    worth = [1 << b for b in range(depth)]
    kind = np.int64 if 2 * depth + len(x).bit_length() < 62 else object
    total = np.zeros((dims, dims), kind)
    for i in range(dims):
        for b in range(depth):
            common = np.bitwise_count(planes[i * depth + b] & planes[i * depth :]).sum(1, dtype=np.int64)
            total[i, i:] += common.reshape(-1, depth).astype(kind) @ np.array(worth, kind) * worth[b]
    total = np.triu(total) + np.triu(total, 1).T
    low, sums = low.astype(object), shifted.sum(0).astype(object)
    return total.astype(object) + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors(id, x) there are, their sums per dimension, and their sums of products. A task gives
    one value for every two dimensions, and Spark adds these up."""

    @releasing
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in batches:
            x = matrix(batch.column(0))
            for k in range(0, len(x), ROWS):
                # A column of ones beside the others gives the sums and the number of rows.
                part = cross_products(np.column_stack([np.ones(len(x[k : k + ROWS]), np.int64), x[k : k + ROWS]]))
                whole = part if whole is None else whole + part
        if whole is not None:
            i, j = np.triu_indices(len(whole))
            values = pa.array([Decimal(value) for value in whole[i, j]], WIDE)
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), values], ["i", "j", "value"])

    parts = vectors.select("x").mapInArrow(add, "i int, j int, value decimal(38,0)")
    rows = parts.groupBy("i", "j").agg(F.sum("value").cast("decimal(38,0)").alias("value")).collect()
    dims = max(row.j for row in rows) + 1
    whole = np.zeros((dims, dims), object)
    for i, j, value in rows:
        whole[i, j] = whole[j, i] = int(value)
    return whole[0, 0], whole[0, 1:], whole[1:, 1:]


def principal(n: int, sums: np.ndarray, products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Variances and unit directions of the components, largest first, and the variance of all."""
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:most]
    order = order[variances[order] > LEAST_SHARE * max(variances.max(), 0)]
    return variances[order], directions[:, order], float(np.trace(covariance))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vectors(id, x), x being whole numbers -> a row per vector and component: (id, component, n, deviation,
    whitened, explained, identity_error).

    deviation is the exact squared distance from the mean, times n squared; identity_error tells how far the
    whitened values' covariance is from the identity. Components without variance are left out, so there may
    be fewer than asked for, and none if all vectors are the same or there are none. Repeated rows and ids count
    like any other.
    """
    spark = vectors.sparkSession
    vectors, width = of_one_width(vectors)
    if not width:
        return spark.createDataFrame([], OUTPUT).withColumn("identity_error", F.lit(0.0))
    n, sums, products = scatter(vectors)
    variances, directions, total = principal(n, sums, products, components)
    scaled = directions / np.sqrt(variances)
    mean = np.array([total_of / n for total_of in sums], float)
    kept = len(variances)

    def projected(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ scaled

    @releasing
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.zeros((kept + 1, kept + 1))
        for batch in batches:
            values = projected(matrix(batch.column(0)))
            values = np.column_stack([np.ones(len(values)), values])
            whole += values.T @ values
        i, j = (k.ravel() for k in np.indices(whole.shape, np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(whole.ravel())], ["i", "j", "value"])

    found = np.zeros((kept + 1, kept + 1))
    for i, j, value in vectors.select("x").mapInArrow(moments, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        found[i, j] = value / n
    error = float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(kept)).max(initial=0))

    @releasing
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            reach = int(max(abs(x.max(initial=0)), abs(x.min(initial=0)))) * n + max(map(abs, sums))
            kind = np.int64 if reach * reach * len(sums) < 1 << 63 else object
            deviation = ((x.astype(kind) * n - sums.astype(kind)) ** 2).sum(1)
            exact = pa.array(deviation).cast(WIDE) if kind is np.int64 else pa.array([Decimal(d) for d in deviation], WIDE)
            row = np.repeat(np.arange(len(x)), kept)
            columns = [
                batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)), exact.take(pa.array(row)), pa.array(projected(x).ravel()),
                pa.array(np.tile(variances / total, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in OUTPUT.split(", ")])

    return vectors.select("id", "x").mapInArrow(project, OUTPUT).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), SCALE)
    vectors = vectors.withColumn("x", F.transform("x", lambda c: c + ORIGIN))
    whitened = whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))
    return whitened.withColumnRenamed("id", "vec_id")
