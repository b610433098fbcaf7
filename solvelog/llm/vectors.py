"""Vectors as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, scale: int, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(id, x): each component c becomes floor(scale * c), as double. Vectors that are null, empty or hold null,
    infinite or not-a-number components are left out."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN is above infinity
    good = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    return good.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda c: F.floor(scale * c.cast("double"))).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def of_one_width(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors(id, x) of the greatest length, and that length (0 if there are none). Shorter ones lack
    components, so they are left out."""
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    return vectors.where(F.size("x") == width), width
