"""N-gram Jaccard join: all near-duplicate documents, as connected components.

Documents are the rows and word n-grams the columns of a sparse incidence
matrix; overlaps are entries of its product with its transpose. The product is
never formed whole. Its columns are cut into blocks, as many as the size bounds
allow two linked rows to differ in, and a few more. So linked rows agree on whole
blocks, and only rows that share one are multiplied. As they agree on several, each
row may leave out its most common blocks, one fewer than it must share: what is left
still holds the rarest block of every link. A parity sketch gives a lower bound for
the difference of two rows and discards most others. For the pairs left, overlap
counts are accumulated block by block and held against the exact bound.

Many rows can share a block, as copies of one text do. They are first joined
to the row among them that agrees with most others; after that, only rows of
different components are paired.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint.llm.common import (mix, planes, slices_for, stored, table, text_chunks, unplaned,
                                window_fingerprints, word_fingerprints)
from segmint.llm.components import connected_components

#: Blocks beyond the largest number of differing n-grams: so many, and one for every SPARE_SHARE
#: differing n-grams. Linked rows agree on at least as many.
SPARE_BLOCKS, SPARE_SHARE = 3, 2
#: Column blocks over which overlap counts are accumulated.
COUNT_BLOCKS = 4
#: Blocks before the present one that two rows compare, so as not to be paired in each block they share.
EARLIER_BLOCKS = 8
#: Block fingerprints gathered before a batch is packed.
BATCH_KEYS = 500_000
#: Bytes of text whose block fingerprints one task holds at once.
SLICE_BYTES = 8 << 20
_SKETCH = [f"p{k}" for k in range(4)]
_ROWS = "slice int, kind int, sets binary, counts binary, keys binary, docs binary, sizes binary, sketch binary"
_FOUND = "doc_id long, set_id long, n_shingles long, need_0 long, need_1 long, wide array<long>, " + ", ".join(f"{p} long" for p in _SKETCH) + ", key long, held long"


def ngram_sets(column: pa.Array, n: int):
    """(row, sorted distinct fingerprints) of each text's lower-cased word n-grams; fewer words form one n-gram."""
    for row, data, offsets in text_chunks(column):
        words, first = word_fingerprints(data, offsets, lower=True)
        grams = window_fingerprints(words, n)
        for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
            if b - a >= n:
                yield row + k, np.unique(grams[a:b - n + 1])
            else:
                yield row + k, window_fingerprints(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def set_fingerprint(grams: np.ndarray) -> int:
    """One 64-bit id for equal sets; 0 for the empty set."""
    return int(mix(np.add.reduce(mix(grams ^ np.uint64(len(grams))), keepdims=True)).view(np.int64)[0]) if len(grams) else 0


def size_classes(percent: int) -> np.ndarray:
    """The largest size of each class; sizes of linked rows lie in one class or in neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        low = tops[-1] + 1
        tops.append(max(low, low * 100 // percent))
    return np.array(tops)


def _block_keys(grams: np.ndarray, tops: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Fingerprints of the row's column blocks, for each size class in which it may be linked.

    The last bit of a fingerprint tells even classes from odd ones; a row is in one of each
    at most. The second result has, for each, how many blocks any linked row shares with this one.
    """
    n, sums = len(grams), np.r_[np.uint64(0), np.cumsum(mix(grams))]
    low, high = np.searchsorted(tops, [n, n * 100 // percent])
    keys, need = [], [0, 0]
    for k in range(low, high + 1):
        differ = 2 * int(tops[k]) * (100 - percent) // (100 + percent)
        if not differ:  # only equal sets are linked
            continue
        count = differ + SPARE_BLOCKS + differ // SPARE_SHARE
        block = ((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(block, np.arange(count + 1))
        filled = np.diff(cuts) > 0
        need[k % 2] = max(1, int(filled.sum()) - differ)
        # Rows whose n-grams fill few blocks may agree on empty ones alone.
        used = np.flatnonzero(filled if filled.sum() > differ else np.ones(count, bool))
        label = mix(used.astype(np.uint64) + np.uint64(k * 0x100000001))
        keys.append(mix(sums[cuts[used + 1]] - sums[cuts[used]] + label) & ~np.uint64(1) | np.uint64(k % 2))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64), need


def _sketch_words(size: int) -> int:
    """64-bit words of a row's sketch: a power of two, with two bits or more for each n-gram, 16 at least."""
    return max(16, 1 << (max(1, size) - 1 >> 5).bit_length())


def _parity(grams: np.ndarray) -> np.ndarray:
    """Bits of which each n-gram turns one over, so two rows differ in at least as many n-grams as bits."""
    bits = 64 * _sketch_words(len(grams))
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _record(**values) -> pa.RecordBatch:
    row = dict(slice=0, kind=0, sets=b"", counts=b"", keys=b"", docs=b"", sizes=b"", sketch=b"") | values
    return pa.RecordBatch.from_arrays(
        [pa.array([v], pa.int32() if isinstance(v, int) else pa.binary()) for v in row.values()], list(row))


def _incidence(n: int, percent: int, slices: int):
    """Rows' set ids, sizes, needed blocks (as counts) and sketches, and the keys of their blocks packed by slice."""
    tops = size_classes(percent)

    def pack(docs, sets, sizes, sketches, needs, key_sets, keys):
        docs, sets = np.array(docs, np.int64), np.array(sets, np.int64)
        yield _record(slice=int(docs[0] % slices), kind=0, docs=docs.tobytes(), sets=sets.tobytes(),
                      sizes=np.array(sizes, np.int64).tobytes(), counts=np.array(needs, np.int64).tobytes(),
                      sketch=np.concatenate(sketches).tobytes())
        if not keys:
            return
        owner = np.repeat(np.array(key_sets, np.int64), [len(k) for k in keys])
        keys = np.concatenate(keys)
        to = ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        owner, keys, cuts = owner[order], keys[order], np.searchsorted(to[order], np.arange(slices + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            own = owner[cuts[k]:cuts[k + 1]]
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            yield _record(slice=int(k), kind=1, sets=own[first].tobytes(), counts=planes(np.diff(np.r_[first, len(own)])),
                          keys=keys[cuts[k]:cuts[k + 1]].tobytes())

    def run(batches):
        held, seen, size = tuple([] for _ in range(7)), set(), 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, grams in ngram_sets(batch.column("text"), n):
                set_id = set_fingerprint(grams)
                for x, v in zip(held, (ids[row], set_id, len(grams), _parity(grams))):
                    x.append(v)
                need = [0, 0]  # a repeated set leaves it to the first one
                if len(grams) and set_id not in seen:
                    seen.add(set_id)
                    keys, need = _block_keys(grams, tops, percent)
                    if len(keys):
                        held[5].append(set_id)
                        held[6].append(keys)
                        size += len(keys)
                held[4].append(need)
                if size >= BATCH_KEYS:
                    yield from pack(*held)
                    held, seen, size = tuple([] for _ in range(7)), set(), 0
        if held[0]:
            yield from pack(*held)

    return run


def _shared_blocks(batches):
    """Pass rows on; of the block keys keep those that different sets hold, with the number of holders."""
    def out(**columns):
        n = len(next(iter(columns.values())))
        kinds = {c.split()[0]: pa.list_(pa.int64()) if "array" in c else pa.int64() for c in _FOUND.split(", ")}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], kind) if c in columns else pa.nulls(n, kind) for c, kind in kinds.items()], list(kinds))

    sets, keys = [], []
    for batch in batches:
        for row in batch.to_pylist():
            own = np.frombuffer(row["sets"], np.int64)
            if row["kind"]:
                sets.append(np.repeat(own, unplaned(row["counts"], len(own))))
                keys.append(np.frombuffer(row["keys"], np.int64))
            else:
                words, sizes = np.frombuffer(row["sketch"], np.int64), np.frombuffer(row["sizes"], np.int64)
                ends = np.cumsum([0, *map(_sketch_words, sizes.tolist())])
                sketch = np.bitwise_xor.reduceat(words.reshape(-1, 4), ends[:-1] // 4, axis=0)
                need = np.frombuffer(row["counts"], np.int64).reshape(-1, 2)
                yield out(doc_id=np.frombuffer(row["docs"], np.int64), set_id=own,
                          n_shingles=sizes, need_0=need[:, 0].copy(), need_1=need[:, 1].copy(), wide=[words[a:b] for a, b in zip(ends, ends[1:])],
                          **{p: np.ascontiguousarray(sketch[:, k]) for k, p in enumerate(_SKETCH)})
    if not keys:
        return
    sets, keys = np.concatenate(sets), np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    repeated = keys[order][1:] == keys[order][:-1]
    order = order[np.r_[False, repeated] | np.r_[repeated, False]]
    order = order[np.lexsort((sets[order], keys[order]))]
    sets, keys = sets[order], keys[order]
    fresh = np.r_[True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])][:len(keys)]
    sets, keys = sets[fresh], keys[fresh]
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    held = counts[at] if len(keys) else counts
    for k in range(0, len(keys), 100_000):
        many = held[k:k + 100_000] > 1
        yield out(set_id=sets[k:k + 100_000][many], key=keys[k:k + 100_000][many], held=held[k:k + 100_000][many])


def _like_sizes(percent: int) -> Column:
    """The sizes of rows ``x`` and ``y`` leave room for a link."""
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    return 100 * F.least(x, y) >= percent * F.greatest(x, y)


def _like_sketches(percent: int) -> Column:
    """The sketches of rows ``x`` and ``y`` leave room for a link."""
    differ = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in _SKETCH), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))


def _pairs(joined: DataFrame) -> DataFrame:
    x, y = F.col("x.node"), F.col("y.node")
    return joined.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def _across(placed: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """Rows ``x`` and ``y`` of different components that share a block and leave room for a link.

    ``placed`` has the key, node and component of each row in a block. Rows with long passages in
    common share many blocks. Each row knows its last few blocks before this one, in order of keys;
    two rows that share one of those have met there. Their first common block always pairs them.
    """
    before = Window.partitionBy("node").orderBy("key").rowsBetween(-EARLIER_BLOCKS, -1)
    rows = placed.withColumn("earlier", F.collect_list("key").over(before)).join(ranked, "node")
    return rows.alias("x").join(rows.alias("y"), "key").where(
        (F.col("x.component") < F.col("y.component")) & _like_sizes(percent) & _like_sketches(percent)
        & ~F.arrays_overlap("x.earlier", "y.earlier"))


def _column_blocks(n: int):
    """Incidence rows cut into column blocks: (node, block, columns)."""
    step = (1 << 32) // COUNT_BLOCKS

    def run(batches):
        for batch in batches:
            nodes, sets = batch.column("node").to_pylist(), batch.column("set_id").to_pylist()
            rows = []
            for row, grams in ngram_sets(batch.column("text"), n):
                if set_fingerprint(grams) == sets[row]:
                    cuts = np.searchsorted(grams >> np.uint64(32), np.arange(COUNT_BLOCKS + 1) * step)
                    rows += [(nodes[row], k, grams[cuts[k]:cuts[k + 1]].view(np.int64)) for k in range(COUNT_BLOCKS)]
            if rows:
                node, block, columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node, pa.int64()), pa.array(block, pa.int32()), pa.array(columns, pa.list_(pa.int64()))],
                    ["node", "block", "columns"])

    return run


def _folded(own: str, other: str) -> Column:
    """A sketch made as short as the other one, by joining words that stand a shorter sketch's length apart."""
    step, fold = F.size(other), lambda k: F.aggregate(
        F.sequence(k, F.size(own) - 1, F.size(other)), F.lit(0).cast("long"), lambda bits, j: bits.bitwiseXOR(F.get(own, j)))
    return F.when(F.size(own) <= step, F.col(own)).otherwise(F.transform(F.sequence(F.lit(0), step - 1), fold))


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Of the pairs (a, b) of nodes, those whose accumulated overlap reaches the bound."""
    row = lambda end: sets.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("wide").alias(f"wide_{end}"))
    differ = F.aggregate(F.zip_with(_folded("wide_a", "wide_b"), _folded("wide_b", "wide_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, n: total + n)
    pairs = stored(pairs.join(row("a"), "a").join(row("b"), "b").where(
        (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b"), "pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(
        sets.select("node", "set_id", "n_shingles"), "node")
    wanted = stored(wanted, "wanted")
    texts = docs.join(wanted, docs["doc_id"] == wanted["node"]).select("node", "set_id", "text")
    matrix = stored(texts.mapInArrow(_column_blocks(n), "node long, block int, columns array<long>"), "incidence")
    left = matrix.select(F.col("node").alias("a"), "block", F.col("columns").alias("left"))
    right = matrix.select(F.col("node").alias("b"), "block", F.col("columns").alias("right"))
    common = (pairs.join(left, "a").join(right, ["b", "block"])
              .select("a", "b", "block", F.size(F.array_intersect("left", "right")).alias("common"))
              .groupBy("a", "b", "block").agg(F.max("common").alias("common"))  # a repeated input row counts once
              .groupBy("a", "b").agg(F.sum("common").alias("common")))
    size = lambda end: wanted.select(F.col("node").alias(end), F.col("n_shingles").alias(f"size_{end}"))
    both = F.col("size_a") + F.col("size_b")
    return stored(common.join(size("a"), "a").join(size("b"), "b")
                  .where(100 * F.col("common") >= percent * (both - F.col("common"))).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` that has a doc_id.

    Two documents are linked when their sets of lower-cased word n-grams have a
    Jaccard similarity of at least ``percent`` hundredths; a component is named by
    its smallest doc_id. A text of fewer than ``n`` words is one n-gram; a null,
    empty or blank text has none and is linked with nothing. Repeated rows give
    repeated results. Sets are compared by 64-bit fingerprints.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    slices = slices_for(docs, "text", SLICE_BYTES)
    rows = stored(docs.mapInArrow(_incidence(n, percent, slices), _ROWS).repartitionById(slices, "slice")
                  .mapInArrow(_shared_blocks, _FOUND), "blocks")
    documents = rows.where("key is null")
    sets = stored(documents.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.any_value("wide").alias("wide"), *[F.max(c).alias(c) for c in ("n_shingles", "need_0", "need_1", *_SKETCH)]), "sets")
    shared = rows.where("key is not null").select("key", "set_id", "held")
    agreed = shared.groupBy("set_id").agg(F.sum("held").alias("agreed"))
    # Sketches stay in this table, one row a set, as sets share many blocks.
    ranked = stored(agreed.join(sets.drop("wide"), "set_id"), "ranked")
    odd = F.pmod("key", F.lit(2))
    common_first = Window.partitionBy("set_id", odd).orderBy(F.desc("held"), "key")
    members = stored(shared.withColumn("place", F.row_number().over(common_first)).join(ranked, "set_id")
                     .where(F.col("place") >= F.when(odd == 1, F.col("need_1")).otherwise(F.col("need_0")))
                     .select("key", "held", "node", "agreed", "n_shingles"), "members")

    whole = F.struct("agreed", (-F.col("node")).alias("least"), "node", "n_shingles")
    hubs = members.groupBy("key").agg(F.max(whole).alias("hub")).select("key", "hub.*")
    spokes = members.alias("x").join(hubs.alias("y"), "key").where((F.col("x.node") != F.col("y.node")) & _like_sizes(percent))
    tried = (_pairs(spokes).join(ranked.alias("x"), F.col("a") == F.col("x.node")).join(ranked.alias("y"), F.col("b") == F.col("y.node"))
             .where(_like_sketches(percent)).select("a", "b"))
    tried = stored(tried, "tried")
    links = _linked(tried, sets, docs, n, percent)
    components = stored(connected_components(links), "components")

    # Of two rows in a block, one is the hub: such pairs have been tried.
    placed = members.where("held > 2").join(components, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = stored(placed.join(mixed.select("key"), "key"), "placed")
    more = _linked(_pairs(_across(placed, ranked, percent)).join(tried, ["a", "b"], "left_anti"), sets, docs, n, percent)
    if not more.isEmpty():
        components = stored(connected_components(links.union(more)), "components")

    named = sets.select("set_id", "node").join(components, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component_id"))
    return documents.select("doc_id", "set_id", "n_shingles").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of 3-word shingles have a similarity of 0.9 or more."""
    return near_duplicates(table(spark, folder, "documents"), n=3, percent=90)
