"""Approximate nearest neighbours by inner product: a forest of sorted hash strings.

Each tree hashes vectors to strings of bits, one for the side of a random plane each,
and keeps them sorted. A query starts at the longest prefix it shares with any string
and climbs in all trees at once, one bit a step, so that more vectors share the rest. It
stops when a vector as near as the worst of its best is unlikely to have been missed.

Vectors are dealt into blocks, each with a forest of its own; every block of queries
meets every block of vectors, and the best of all blocks are merged. Equal vectors are
searched for once, and stand for as many of their ids as a result can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint.llm.common import stored, table

TREES = 24
BITS = 24
#: Vectors and queries of one block.
BLOCK_VECTORS = 16_000
BLOCK_QUERIES = 2_000
#: Largest chance, under the hash's law, of missing a vector as near as the worst one kept.
MISS = 0.02


class HashForest:
    """Sorted hash strings of a block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        norms = np.linalg.norm(vectors, axis=1)
        self.vectors, self.longest = vectors, norms.max()
        # One more component gives all vectors the same length, so that angles rank inner products.
        filled = np.c_[vectors, np.sqrt(np.maximum(0, self.longest ** 2 - norms ** 2))]
        self.planes = np.random.default_rng(seed).standard_normal((TREES, filled.shape[1], BITS))
        keys = [self._strings(filled, t) for t in range(TREES)]
        self.order = [np.argsort(k, kind="stable") for k in keys]
        self.sorted = [k[o] for k, o in zip(keys, self.order)]

    def _strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        return (vectors @ self.planes[tree] > 0) @ (1 << np.arange(BITS - 1, -1, -1))

    def search(self, queries: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(places, inner products) of each query's nearest vectors found, nearest first."""
        flat = np.c_[queries, np.zeros(len(queries))]
        low, high = (np.empty((BITS + 1, TREES, len(queries)), np.int64) for _ in range(2))
        for t in range(TREES):
            keys = self._strings(flat, t)
            for depth in range(BITS + 1):
                prefix = keys >> (BITS - depth) << (BITS - depth)
                low[depth, t] = np.searchsorted(self.sorted[t], prefix)
                high[depth, t] = np.searchsorted(self.sorted[t], prefix + (1 << (BITS - depth)))
        sizes = (high - low).sum(axis=1)
        lengths = np.linalg.norm(queries, axis=1) * self.longest
        return [self._climb(q, low[:, :, k], high[:, :, k], sizes[:, k], lengths[k], count) for k, q in enumerate(queries)]

    def _climb(self, query, low, high, sizes, length, count):
        seen = np.zeros(len(self.vectors), bool)
        places, products = np.zeros(0, np.int64), np.zeros(0)
        for depth in range(BITS, -1, -1):
            if depth and sizes[depth] < count or depth < BITS and sizes[depth] == sizes[depth + 1]:
                continue
            now = np.zeros(len(seen), bool)
            for t in range(TREES if depth else 1):
                now[self.order[t][low[depth, t]:high[depth, t]]] = True
            new = np.flatnonzero(now & ~seen)
            seen |= now
            places, products = np.r_[places, new], np.r_[products, self.vectors[new] @ query]
            if len(places) > count:
                best = np.argpartition(-products, count - 1)[:count]
                nearest = products[best].min()
                # Ties with the worst one kept stay, for their ids decide.
                best = np.flatnonzero(products >= nearest)
                places, products = places[best], products[best]
            if len(places) >= count:
                same_side = 1 - np.arccos(np.clip(products.min() / length, -1, 1)) / np.pi
                if (1 - same_side ** depth) ** TREES <= MISS:
                    break
        order = np.lexsort((places, -products))
        return places[order], products[order]


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, vector``: rows with an id whose vector is not null or zero and has only finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), vector.alias("vector"))


def _searched(count: int):
    """Search one block of vectors for one block of queries."""
    def run(key, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return pa.table({"query": pa.array([], pa.int64()), "found": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        rows = [vectors.column("vector").to_pylist(), queries.column("asked").to_pylist()]
        width = max(map(len, rows[0] + rows[1]))
        x, q = (np.array([v + [0.0] * (width - len(v)) for v in part]) for part in rows)
        found = HashForest(x).search(q, count)
        numbers = vectors.column("no").to_numpy()
        return pa.table({"query": np.repeat(queries.column("query").to_numpy(), [len(p) for p, _ in found]),
                         "found": np.concatenate([numbers[p] for p, _ in found]), "score": np.concatenate([s for _, s in found])})
    return run


def nearest_neighbours(rows: DataFrame, is_query, count: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other vectors found for each query row.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    Nearness is the inner product in double precision; equal scores rank by ``vec_id``.
    Unusable vectors take no part; shorter ones count as followed by zeros. Repeated
    ids are rows of their own, and no row is a neighbour of its own id.
    """
    vectors = stored(usable_vectors(rows).withColumn("no", F.xxhash64("vector")), "vectors")
    ranked = vectors.select("no", "vec_id").withColumn(
        "place", F.row_number().over(Window.partitionBy("no").orderBy("vec_id"))).where(F.col("place") <= count + 1)
    members = stored(ranked.select("no", "vec_id"), "members")
    distinct = stored(vectors.groupBy("no").agg(F.any_value("vector").alias("vector")), "distinct")
    asked = vectors.where(is_query).select("vec_id", "no")
    queries = distinct.join(asked.select("no").distinct(), "no", "left_semi")
    cells = [-(-part.count() // size) or 1 for part, size in ((distinct, BLOCK_VECTORS), (queries, BLOCK_QUERIES))]
    deal = lambda n: F.pmod(F.xxhash64(F.lit(1), "no"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = distinct.select("no", "vector", deal(cells[0]).alias("block"), every(cells[1]).alias("part"))
    search = queries.select(F.col("no").alias("query"), F.col("vector").alias("asked"), every(cells[0]).alias("block"), deal(cells[1]).alias("part"))
    found = index.groupBy("block", "part").cogroup(search.groupBy("block", "part")).applyInArrow(
        _searched(count + 1), "query long, found long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    merged = found.join(members, F.col("found") == F.col("no")).withColumn("place", F.row_number().over(best)).where(
        F.col("place") <= count + 1).select("query", "vec_id", "score")
    own = asked.select(F.col("vec_id").alias("query_id"), F.col("no").alias("query"))
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return own.distinct().join(merged, "query").where("query_id != vec_id").withColumn(
        "rank", F.row_number().over(last)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
