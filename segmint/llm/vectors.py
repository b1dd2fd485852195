"""Embedding rows whose vectors can be computed with, and their components as numpy blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, *keep: str) -> DataFrame:
    """``embedding`` (doubles) and the columns ``keep`` of rows whose vector holds finite numbers only.

    Null and empty vectors are left out. All others need one common length; a row of a different length
    than most stops the job that reads it (see :func:`components`).
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & (F.size(vector) > 0)).select(*keep, "embedding")


def vector_length(vectors: DataFrame) -> int:
    """The length of all vectors, 0 without rows."""
    low, high = vectors.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if low != high:
        raise ValueError(f"vectors have between {low} and {high} components")
    return low or 0


def scaled_floors(column: pa.Array, length: int, scale: int, most: int) -> np.ndarray:
    """``floor(scale * x)`` of every component as a matrix of 64-bit integers; beyond ``most`` in size it fails."""
    values = np.floor(np.asarray(column.flatten()).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > most:
        raise ValueError(f"a component times {scale} is larger than {most}")
    return values.astype(np.int64).reshape(-1, length)
