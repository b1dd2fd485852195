"""Substring de-duplication: documents parsed relative to all earlier text, long repeated factors removed.

The reference text is all documents, indexed by windows of ``window`` words and
dealt into blocks by fingerprint. Every document is factored against every
block: a factor begins at a window that a document with a smaller id holds too,
and grows greedily while the next window, which covers the factor's boundary,
is found as well. The words under factors are removed.

Windows travel packed by batch of documents. In each batch all but the first
holder of a window are settled before the shuffle, so a passage that very many
documents share costs one entry per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import (planes, sized_broadcast, slices_for, stored, table, text_chunks, unplaned,
                                window_fingerprints, word_fingerprints)

#: Windows gathered before a batch is packed.
BATCH_WINDOWS = 2_000_000
_PACKED = "slice int, settled boolean, ids binary, counts binary, gaps binary, prints binary"
_FACTORS = "doc_id long, starts array<int>, ends array<int>"


def _packed(slices: np.ndarray, count: int, settled: bool, ids, positions, prints) -> Iterator[pa.RecordBatch]:
    """One row for each slice: runs of entries by document, ascending positions as gaps."""
    order = np.argsort(slices, kind="stable")
    slices, ids, positions = slices[order], ids[order], positions[order]
    prints = prints[order] if prints is not None else None
    cuts = np.searchsorted(slices, np.arange(count + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[k], cuts[k + 1]
        doc, at = ids[a:b], positions[a:b]
        first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] <= at[:-1])])
        gaps = np.diff(at, prepend=0)
        gaps[first] = at[first]
        row = [int(k), settled, doc[first].tobytes(), planes(np.diff(np.r_[first, b - a])), planes(gaps),
               prints[a:b].tobytes() if prints is not None else b""]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.bool_(), *[pa.binary()] * 4))],
            ["slice", "settled", "ids", "counts", "gaps", "prints"])


def _entries(ids: bytes, counts: bytes, gaps: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Document and position of each entry of a packed row."""
    docs = np.frombuffer(ids, np.int64)
    counts = unplaned(counts, len(docs))
    n = int(counts.sum())
    sums = np.cumsum(unplaned(gaps, n))
    first = np.cumsum(counts) - counts
    before = np.where(first > 0, sums[first - 1], 0)
    return np.repeat(docs, counts), sums - np.repeat(before, counts)


def _later(prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have an equal fingerprint in a document with a smaller id."""
    order = np.argsort(prints, kind="stable")
    ranked = prints[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    smallest = np.minimum.reduceat(ids[order], first)
    later = np.zeros(len(ids), bool)
    later[order] = ids[order] > np.repeat(smallest, np.diff(np.r_[first, len(ids)]))
    return later


def _doc_slices(ids: np.ndarray, count: int) -> np.ndarray:
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % count


def _spread(window: int, slices: int):
    """Pack the windows of documents by fingerprint; settle those that repeat an earlier document of the batch."""

    def pack(held):
        ids, positions, prints = (np.concatenate(x) for x in zip(*held))
        later = _later(prints, ids)
        if later.any():
            yield from _packed(_doc_slices(ids[later], slices), slices, True, ids[later], positions[later], None)
        ids, positions, prints = ids[~later], positions[~later], prints[~later]
        at = ((prints >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
        yield from _packed(at, slices, False, ids, positions, prints)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_chunks(batch.column("text")):
                words, first = word_fingerprints(data, offsets, lower=False)
                prints = window_fingerprints(words, window)
                if not len(prints):
                    continue
                rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
                whole = rows[:len(prints)] == rows[window - 1:]
                rows = rows[:len(prints)][whole]
                positions = np.flatnonzero(whole) - first[rows]
                held.append((doc_ids[row + rows].astype(np.int64), positions, prints[whole]))
                size += len(rows)
                if size >= BATCH_WINDOWS:
                    yield from pack(held)
                    held, size = [], 0
        if size:
            yield from pack(held)

    return run


def _matched(slices: int):
    """Find, in one block of the index, the windows that a smaller document holds; pass settled ones on."""

    def run(batches):
        found, prints = [], []
        for batch in batches:
            for row in batch.to_pylist():
                ids, positions = _entries(row["ids"], row["counts"], row["gaps"])
                if row["settled"]:
                    yield from _packed(_doc_slices(ids, slices), slices, True, ids, positions, None)
                else:
                    found.append((ids, positions.astype(np.uint32)))
                    prints.append(np.frombuffer(row["prints"], np.uint64))
        if found:
            ids, positions = (np.concatenate(x) for x in zip(*found))
            later = _later(np.concatenate(prints), ids)
            ids, positions = ids[later], positions[later].astype(np.int64)
            order = np.lexsort((positions, ids))
            if len(order):
                yield from _packed(_doc_slices(ids[order], slices), slices, True, ids[order], positions[order], None)

    return run


def _factors(window: int):
    """Join the windows found for each document into factors: runs of words, end exclusive."""

    def run(batches):
        held = [_entries(row["ids"], row["counts"], row["gaps"]) for batch in batches for row in batch.to_pylist()]
        if not held:
            return
        ids, positions = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((positions, ids))
        ids, positions = ids[order], positions[order]
        new = np.r_[True, (ids[1:] != ids[:-1]) | (positions[1:] > positions[:-1] + window)]
        first = np.flatnonzero(new)
        ends = positions[np.r_[first[1:], len(ids)] - 1] + window
        docs = np.flatnonzero(np.r_[True, ids[first][1:] != ids[first][:-1]])
        offsets = pa.array(np.r_[docs, len(first)].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[first][docs]), pa.ListArray.from_arrays(offsets, pa.array(positions[first].astype(np.int32))),
             pa.ListArray.from_arrays(offsets, pa.array(ends.astype(np.int32)))], ["doc_id", "starts", "ends"])

    return run


def repeated_factors(docs: DataFrame, window: int = 13) -> DataFrame:
    """Runs of words of each document (``starts``, ``ends``) that consist of windows found in a smaller ``doc_id``.

    Rows without doc_id take no part; rows that share a doc_id count as one
    document's texts and never repeat each other. Documents without such runs
    have no row. Windows are compared by 64-bit fingerprints.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    slices = slices_for(texts, "text")
    index = texts.mapInArrow(_spread(window, slices), _PACKED).repartitionById(slices, "slice")
    found = index.mapInArrow(_matched(slices), _PACKED).repartitionById(slices, "slice")
    return found.mapInArrow(_factors(window), _FACTORS)


def _kept(batches):
    for batch in batches:
        rows = []
        for doc_id, text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "starts", "ends"))):
            words = (text or "").encode().split()
            n, kept, at = len(words), [], 0
            for a, b in zip(starts or (), ends or ()):
                kept += words[at:a]
                at = b
            kept = kept + words[at:] if at else words
            rows.append((doc_id, n, n - len(kept), b" ".join(kept).decode()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.large_string()))]
            if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.large_string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: each text without words under factors of earlier documents.

    A null or empty text has no words and an empty ``kept_text``; kept words are
    joined by one space. Every input row gives one row.
    """
    found = sized_broadcast(stored(repeated_factors(docs, window), "factors"))
    return (docs.select("doc_id", "text").join(found, "doc_id", "left")
            .mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept_text string"))


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the 13-word passages that earlier documents hold."""
    kept = without_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
