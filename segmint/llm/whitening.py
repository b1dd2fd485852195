"""Whitening of embeddings with an exact covariance from bit planes.

Components become whole numbers. For each dimension of a block of rows the numbers, less the
smallest, are cut into bit planes, and each plane is packed across the rows into 64-bit words.
The scatter of two dimensions is then a sum over pairs of planes: the bits set in both, counted
by AND and popcount, times the planes' weights. Sums stay whole numbers over all blocks and are
centred as such, so the covariance is exact before the eigenvectors are taken: large offsets and
any order of the rows change nothing.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import table
from segmint.llm.vectors import finite_vectors, scaled_floors, vector_length

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Rows whose planes are packed at once, and the largest scaled component.
BLOCK_ROWS = 1 << 15
MOST = 1 << 46
#: Directions whose variance is below this share of the largest are rounding, not data.
LEAST_SHARE = 1e-12
EXACT = pa.decimal128(38, 0)


def scatter_of(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and cross-products (Python integers) of the columns of a matrix of integers."""
    rows, width = numbers.shape
    low = numbers.min(axis=0)
    shifted = (numbers - low).astype(np.uint64)
    depth = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((width, -(-rows // 64) * 64), np.uint64)
    padded[:, :rows] = shifted.T
    planes = np.stack([np.packbits((padded >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64)
                       for bit in range(depth)])
    by_weight = np.zeros((2 * depth - 1, width, width), np.int64)
    for a in range(depth):
        for i in range(width):
            for b in range(depth):
                by_weight[a + b, i, i:] += np.bitwise_count(planes[a, i] & planes[b, i:]).sum(axis=1, dtype=np.int64)
    products = sum(counts.astype(object) << weight for weight, counts in enumerate(by_weight))
    products = np.triu(products) + np.triu(products, 1).T
    sums, low = shifted.astype(object).sum(axis=0), low.astype(object)
    return sums + rows * low, products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def exact_scatter(vectors: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, and exact sums and cross-products of the whole-number components."""
    def run(batches):
        total, sums, products = 0, 0, 0
        for batch in batches:
            for k in range(0, len(batch), BLOCK_ROWS):
                numbers = scaled_floors(batch.column("embedding").slice(k, BLOCK_ROWS), length, SCALE, MOST) + OFFSET
                block_sums, block_products = scatter_of(numbers)
                total, sums, products = total + len(numbers), sums + block_sums, products + block_products
        if total:
            i, j = np.triu_indices(length)
            values = [total, *sums, *products[i, j]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[-1, np.full(length, -1), i], pa.int32()), pa.array(np.r_[-1, np.arange(length), j], pa.int32()),
                 pa.array([Decimal(int(v)) for v in values], EXACT)], ["i", "j", "value"])

    parts = vectors.select("embedding").mapInArrow(run, "i int, j int, value decimal(38,0)")
    found = {(r.i, r.j): int(r.value) for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    sums = np.array([found.get((-1, j), 0) for j in range(length)], object)
    products = np.array([[found.get((min(i, j), max(i, j)), 0) for j in range(length)] for i in range(length)], object)
    return found.get((-1, -1), 0), sums, products


class Whitening:
    """Directions, variances and their total, from exact sums: ``(x - mean) @ directions`` has variance 1 in each."""

    def __init__(self, rows: int, sums: np.ndarray, products: np.ndarray, most: int = COMPONENTS):
        self.rows, self.sums = rows, sums
        centred = rows * products - np.outer(sums, sums)
        covariance = (centred / (rows * rows)).astype(np.float64)
        values, vectors = np.linalg.eigh(covariance)
        falling = np.argsort(-values, kind="stable")[:most]
        falling = falling[values[falling] > LEAST_SHARE * max(values.max(), 0)]
        self.explained = values[falling] / np.trace(covariance)
        self.directions = vectors[:, falling] / np.sqrt(values[falling])

    def apply(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whitened rows, and the exact sums of squares (Python integers) of ``rows * x - sums``."""
        near, rest = (part.astype(np.int64) for part in (self.sums // self.rows, self.sums % self.rows))
        if self.rows * (int(np.abs(numbers - near).max(initial=0)) + 1) >= 1 << 62:
            raise ValueError("components are too large for so many rows")
        distance = (numbers - near) * self.rows - rest
        size = np.abs(distance)
        high, low = size >> 31, size & (1 << 31) - 1
        squares = (_wide_sum(high * high) << 62) + (_wide_sum(high * low) << 32) + _wide_sum(low * low)
        return (distance / self.rows) @ self.directions, squares


def _wide_sum(values: np.ndarray) -> np.ndarray:
    """Row sums of 64-bit numbers that may exceed 64 bits."""
    high, low = values >> 32, values & (1 << 32) - 1
    return (high.sum(axis=1).astype(object) << 32) + low.sum(axis=1).astype(object)


def _whitened(vectors: DataFrame, length: int, whitening: Whitening) -> DataFrame:
    def run(batches):
        for batch in batches:
            numbers = scaled_floors(batch.column("embedding"), length, SCALE, MOST) + OFFSET
            rows, squares = whitening.apply(numbers)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([Decimal(int(s)) for s in squares], EXACT),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))], ["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def _identity_error(whitened: DataFrame, rows: int, width: int) -> float:
    """Largest entry of the whitened rows' covariance less the identity."""
    def run(batches):
        sums, products = np.zeros(width), np.zeros((width, width))
        for batch in batches:
            block = np.asarray(batch.column("whitened").flatten()).reshape(-1, width)
            sums, products = sums + block.sum(axis=0), products + block.T @ block
        i, j = np.indices((width, width)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[np.full(width, -1), i], pa.int32()), pa.array(np.r_[np.arange(width), j], pa.int32()),
             pa.array(np.r_[sums, products.ravel()])], ["i", "j", "value"])

    parts = whitened.select("whitened").mapInArrow(run, "i int, j int, value double")
    found = {(r.i, r.j): r.value / rows for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    # The rows were centred before; what is left of their mean is rounding.
    mean = np.array([found[-1, j] for j in range(width)])
    covariance = np.array([[found[i, j] for j in range(width)] for i in range(width)]) - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(width)).max())


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: each row by its main directions.

    ``rows`` has ``vec_id`` and ``embedding``. Null vectors and those with null or non-finite entries take no part;
    repeated rows each count. Directions without variance are left out, so constant or few rows give fewer
    components, and equal rows none. Vectors of different lengths are refused.
    """
    vectors = finite_vectors(rows, F.col("vec_id").cast("long").alias("vec_id"))
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    length = vector_length(vectors)
    if not length:
        return rows.sparkSession.createDataFrame([], schema)
    n, sums, products = exact_scatter(vectors, length)
    whitening = Whitening(n, sums, products, components)
    width = len(whitening.explained)
    if not width:
        return rows.sparkSession.createDataFrame([], schema)
    whitened = _whitened(vectors, length, whitening)
    error = _identity_error(whitened, n, width)
    explained = F.array(*[F.lit(float(share)) for share in whitening.explained])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings whitened, with the deviation as a 64-bit number."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
