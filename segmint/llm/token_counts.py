"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places that no token spans: before white space that
follows another character. Lengths and token counts of the segments are the leaves of
two trees of sums. An edit finds its segments by descending the tree of lengths; only
they are encoded again, with a neighbour wherever the edit changed what makes their
border safe, and the sums above them are updated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.bpe import encoder_for
from segmint.llm.common import sized_broadcast

#: Least characters of a segment.
SEGMENT_CHARS = 400
_TREES = "array<int>"


def safe_border(text: str, at: int) -> bool:
    """No token reaches over a place where white space follows another character."""
    return 0 < at < len(text) and text[at].isspace() and not text[at - 1].isspace() and text[at] not in "\x1c\x1d\x1e\x1f"


def segment_borders(text: str) -> list[int]:
    """Places where segments begin and end."""
    borders, at = [0], SEGMENT_CHARS
    while at < len(text):
        if safe_border(text, at):
            borders.append(at)
            at += SEGMENT_CHARS
        else:
            at += 1
    return [*borders, len(text)]


def sum_tree(leaves: list[int]) -> list[int]:
    """Leaves in the second half (a power of two), each node above them the sum of its two children, the root at 1."""
    size = 1 << max(0, len(leaves) - 1).bit_length()
    tree = [0] * size + leaves + [0] * (size - len(leaves))
    for k in range(size - 1, 0, -1):
        tree[k] = tree[2 * k] + tree[2 * k + 1]
    return tree


def put(tree: list[int], leaf: int, value: int) -> None:
    """Set a leaf and add the difference to all sums above it."""
    k, more = leaf + len(tree) // 2, value - tree[leaf + len(tree) // 2]
    while k:
        tree[k] += more
        k //= 2


def find(tree: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds character ``at`` (the last one with characters, if beyond), and the leaf's first character."""
    at, k, start = max(0, min(at, tree[1] - 1)), 1, 0
    while k < len(tree) // 2:
        k *= 2
        if at - start >= tree[k]:
            start += tree[k]
            k += 1
    return k - len(tree) // 2, start


def apply_edit(text: str, lengths: list[int], tokens: list[int], start: int, removed: int, inserted: str, count) -> tuple[str, int]:
    """Edit the text and update its trees; also returns how many characters were encoded again."""
    start = max(0, min(start, len(text)))
    removed = max(0, min(removed, len(text) - start))
    leaf, low = find(lengths, start)
    last, high = find(lengths, start + removed)
    high += lengths[last + len(lengths) // 2]
    after = text[:start] + inserted + text[start + removed:]
    grown = len(after) - len(text)
    while low > 0 and not safe_border(after, low):
        leaf, low = find(lengths, low - 1)
    while high < len(text) and not safe_border(after, high + grown):
        last, begins = find(lengths, high)
        high = begins + lengths[last + len(lengths) // 2]
    for k in range(leaf + 1, last + 1):
        put(lengths, k, 0)
        put(tokens, k, 0)
    part = after[low:high + grown]
    put(lengths, leaf, len(part))
    put(tokens, leaf, count(part))
    return after, len(part)


def build_counts(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id, lengths, tokens``: the two trees of every text; a null text counts as empty."""
    def run(batches):
        encode = encoder_for(rank_lines).encode
        for batch in batches:
            trees = []
            for text in batch.column("text").to_pylist():
                borders = segment_borders(text or "")
                parts = [(text or "")[a:b] for a, b in zip(borders, borders[1:])]
                trees.append((sum_tree(list(map(len, parts))), sum_tree([len(encode(p)) // 4 for p in parts])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array([t[k] for t in trees], pa.list_(pa.int32())) for k in (0, 1)]],
                ["doc_id", "lengths", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, lengths {_TREES}, tokens {_TREES}")


def count_after_edits(docs: DataFrame, counts: DataFrame, edits: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id, n_tokens_before, n_tokens, n_chars, n_chars_encoded`` for every document of ``counts``.

    ``edits`` has ``doc_id, seq, start, removed, inserted``: at character ``start`` of the
    text as the edits of lower ``seq`` left it, ``removed`` characters give way to
    ``inserted``. Places beyond the text mean its end; nulls mean 0 or nothing. Edits of
    unknown documents have no effect. ``doc_id`` is unique in ``docs``; rows without it are left out.
    """
    listed = edits.where("doc_id is not null").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
        "seq", F.coalesce("start", F.lit(0)).cast("long").alias("start"), F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("inserted", F.lit("")).alias("inserted")))).alias("edits"))
    changed = sized_broadcast(counts.join(listed, "doc_id"))

    def run(batches):
        encode = encoder_for(rank_lines).encode
        for batch in batches:
            rows = []
            for doc_id, text, lengths, tokens, todo in zip(*(c.to_pylist() for c in batch.columns)):
                text, before, encoded = text or "", tokens[1], 0
                for e in todo:
                    text, n = apply_edit(text, lengths, tokens, e["start"], e["removed"], e["inserted"], lambda t: len(encode(t)) // 4)
                    encoded += n
                rows.append((doc_id, before, tokens[1], len(text), encoded))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded"])

    done = docs.select(F.col("doc_id").cast("long"), "text").join(changed, "doc_id").select("doc_id", "text", "lengths", "tokens", "edits").mapInArrow(
        run, "doc_id long, n_tokens_before long, n_tokens long, n_chars long, n_chars_encoded long")
    root = lambda tree: F.element_at(tree, 2).cast("long")
    same = counts.where("doc_id is not null").join(listed, "doc_id", "left_anti").select(
        "doc_id", root("tokens"), root("tokens"), root("lengths"), F.lit(0).cast("long"))
    return done.union(same)
