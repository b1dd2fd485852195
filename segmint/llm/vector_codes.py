"""Short codes for vectors: equal parts, each replaced by the nearest entry of its own codebook.

Codebooks are refined round by round. Each part keeps its entry and the exact distance to it. Where
that entry has not moved since the last round, only the entries that have moved can be nearer, so
the part is compared with those alone; all other parts are compared with every entry. Distances are
whole numbers, and equal ones go to the lower entry, so the result is that of comparing everything.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import table
from segmint.llm.vectors import finite_vectors, scaled_floors, vector_length

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Largest scaled component: squared distances stay within 64 bits.
MOST = 1 << 26
STATE_SCHEMA = "vec_id long, label int, numbers binary, entries binary, distances binary, error long"
STATE = ["vec_id", "label", "numbers", "entries", "distances", "error"]


def assign(part: np.ndarray, entries: np.ndarray, distances: np.ndarray, codebook: np.ndarray, moved: np.ndarray) -> None:
    """Bring each row's nearest entry and squared distance up to date, in place, after the entries ``moved`` did."""
    def nearer(rows, candidates, best, best_distance):
        for entry in candidates:
            distance = ((part[rows] - codebook[entry]) ** 2).sum(axis=1)
            wins = (distance < best_distance) | (distance == best_distance) & (entry < best)
            best[wins], best_distance[wins] = entry, distance[wins]
        entries[rows], distances[rows] = best, best_distance

    lost = moved[entries]
    kept, rescanned = np.flatnonzero(~lost), np.flatnonzero(lost)
    nearer(kept, np.flatnonzero(moved), entries[kept], distances[kept])
    nearer(rescanned, range(len(codebook)), np.full(len(rescanned), len(codebook)),
           np.full(len(rescanned), np.iinfo(np.int64).max))


def _blocks(batch: pa.RecordBatch, length: int):
    """Numbers, entries and distances of a batch of the kept state; the last two can be written to."""
    joined = [b"".join(batch.column(c).to_pylist()) for c in ("numbers", "entries", "distances")]
    return (np.frombuffer(joined[0], np.int32).reshape(-1, length).astype(np.int64),
            np.frombuffer(joined[1], np.uint8).reshape(-1, PARTS).astype(np.int64),
            np.frombuffer(joined[2], np.int64).reshape(-1, PARTS).copy())


def _packed(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as the bytes of its numbers."""
    width = values.shape[1] * values.itemsize
    offsets = pa.py_buffer(np.arange(len(values) + 1, dtype=np.int64) * width)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(values), [None, offsets, pa.py_buffer(
        np.ascontiguousarray(values))]).cast(pa.binary())


def _first_state(vectors: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            numbers = scaled_floors(batch.column("embedding"), length, SCALE, MOST)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), _packed(numbers.astype(np.int32)),
                 _packed(np.zeros((len(numbers), PARTS), np.uint8)), _packed(np.zeros((len(numbers), PARTS), np.int64)),
                 pa.array(np.zeros(len(numbers), np.int64))], STATE)

    return vectors.mapInArrow(run, STATE_SCHEMA)


def _assigned(state: DataFrame, length: int, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The state after ``codebooks`` (part, entry, component) took the place of those before; ``moved`` says which entries did."""
    def run(batches):
        for batch in batches:
            numbers, entries, distances = _blocks(batch, length)
            for p, part in enumerate(np.split(numbers, PARTS, axis=1)):
                new, distance = entries[:, p].copy(), distances[:, p].copy()
                assign(part, new, distance, codebooks[p], moved[p])
                entries[:, p], distances[:, p] = new, distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("numbers"),
                 _packed(entries.astype(np.uint8)), _packed(distances), pa.array(distances.sum(axis=1))], STATE)

    return state.mapInArrow(run, STATE_SCHEMA)


def _entry_means(state: DataFrame, length: int, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the rounded-down mean of its parts; unused entries stay."""
    size = len(codebooks[0])

    def run(batches):
        sums = np.zeros((PARTS, size, length // PARTS + 1), np.int64)
        for batch in batches:
            numbers, entries, _ = _blocks(batch, length)
            for p, part in enumerate(np.split(numbers, PARTS, axis=1)):
                order = np.argsort(entries[:, p], kind="stable")
                used, first = np.unique(entries[order, p], return_index=True)
                sums[p, used, :-1] += np.add.reduceat(part[order], first)
                sums[p, used, -1] += np.diff(np.r_[first, len(order)])
        part, entry, place = np.indices(sums.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (part, entry, place, sums.ravel())], ["part", "entry", "place", "value"])

    parts = state.select("numbers", "entries", "distances").mapInArrow(run, "part long, entry long, place long, value long")
    sums = np.zeros((PARTS, size, length // PARTS + 1), object)
    total = F.sum(F.col("value").cast("decimal(28,0)")).alias("value")
    for r in parts.groupBy("part", "entry", "place").agg(total).collect():
        sums[r.part, r.entry, r.place] = int(r.value)
    counts = sums[:, :, -1:]
    means = sums[:, :, :-1] // np.where(counts == 0, 1, counts)
    return np.where(counts == 0, codebooks, means).astype(np.int64)


def encode_vectors(rows: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, entries, error`` for each vector, and the codebooks (part, entry, component).

    ``rows`` has ``vec_id``, ``embedding`` and ``label``. ``entries`` are one byte for each of the eight parts;
    ``error`` is the squared distance to them. The codebooks start as the vectors of the smallest ids (equal ids
    by vector, null ids last); with fewer vectors they have fewer entries. Null vectors and those with null or
    non-finite components take no part; repeated rows each count. Lengths that differ or do not divide by
    eight are refused.
    """
    vectors = finite_vectors(rows, F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"))
    length = vector_length(vectors)
    if length % PARTS:
        raise ValueError(f"{length} components can't be cut into {PARTS} equal parts")
    if not length:
        return rows.sparkSession.createDataFrame([], "vec_id long, label int, entries binary, error long"), np.zeros((PARTS, 0, 0), int)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    start = scaled_floors(first.column("embedding").combine_chunks(), length, SCALE, MOST)
    codebooks = np.stack(np.split(start, PARTS, axis=1))
    moved = np.ones(codebooks.shape[:2], bool)
    # Each round's state is made from the one before: a lost executor's share is computed again from the table.
    state = _first_state(vectors, length)
    for _ in range(rounds):
        after = _assigned(state, length, codebooks, moved).persist(StorageLevel.MEMORY_AND_DISK)
        means = _entry_means(after, length, codebooks)
        state.unpersist()
        state, moved, codebooks = after, (means != codebooks).any(axis=2), means
    return _assigned(state, length, codebooks, moved).select("vec_id", "label", "entries", "error"), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, the error of its label and a digest of the codebooks."""
    coded, codebooks = encode_vectors(table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("entries")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
