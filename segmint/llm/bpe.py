"""Byte-level BPE encoding by backtracking over longest matches, and decoding.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick automaton over
strings finds all vocabulary entries in a piece at once. The encoder takes the
longest entry at each place and steps back to a shorter one where two neighbours
are not compatible. Two tokens are compatible if merging their joined bytes gives
the two back; a sequence of compatible neighbours is what the merges produce. The
answers are remembered, and so are the pieces seen, within fixed sizes.
"""

from __future__ import annotations

import base64
import hashlib
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import table

#: How texts are split before encoding, as the vocabulary was made for.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Remembered pieces and token pairs; each memory is emptied when it is full.
MOST_PIECES = 400_000
MOST_PAIRS = 500_000


class BytePairEncoder:
    """Encodes texts by a vocabulary of byte strings and ranks (base64 and number on each line)."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
        self.entries = {rank: entry for entry, rank in self.ranks.items()}
        self.table = np.full(max(self.entries, default=-1) + 1, None, object)
        self.table[list(self.entries)] = list(self.entries.values())
        self.split = regex.compile(SPLIT).findall
        whole = {entry for entry, rank in self.ranks.items() if self.merged(entry) == [rank]}
        self.reach = max(map(len, whole))
        self.automaton = ahocorasick.Automaton()
        for entry in whole:
            self.automaton.add_word(entry.decode("latin-1"), self.ranks[entry])
        self.automaton.make_automaton()
        self.shorter = {self.ranks[entry]: next((self.ranks[entry[:k]] for k in range(len(entry) - 1, 0, -1)
                                                 if entry[:k] in whole), None) for entry in whole}
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, data: bytes) -> list[int]:
        """Plain merging: join the neighbours of the lowest rank until none can be joined."""
        rank, none = self.ranks.get, 1 << 60
        parts = [data[k:k + 1] for k in range(len(data))]
        joined = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (least := min(joined)) < none:
            k = joined.index(least)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del joined[k]
            if k:
                joined[k - 1] = rank(parts[k - 1] + parts[k], none)
            if k < len(joined):
                joined[k] = rank(parts[k] + parts[k + 1], none)
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            known = self.merged(self.entries[left] + self.entries[right]) == [left, right]
            self.pairs[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        text = piece.decode("latin-1")

        def longest(at: int) -> int:  # looks no further than an entry can reach
            return next(self.automaton.iter_long(text[at:at + self.reach]))[1]

        entries, shorter, compatible = self.entries, self.shorter, self.compatible
        tokens: list[int] = []
        dead, at, rank = bytearray(len(piece) + 1), 0, longest(0)
        while True:
            while rank is not None and (dead[at + len(entries[rank])] or tokens and not compatible(tokens[-1], rank)):
                rank = shorter[rank]
            if rank is None:
                dead[at] = 1
                rank = tokens.pop()
                at -= len(entries[rank])
                rank = shorter[rank]
            else:
                tokens.append(rank)
                at += len(entries[rank])
                if at == len(piece):
                    return tokens
                rank = longest(at)

    def _encode_chunk(self, chunk: str) -> bytes:
        known, found = self.pieces, []
        for piece in self.split(chunk):
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self.encode_piece(piece.encode()), np.int32).tobytes()
                _remember(known, piece, ids)
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Token ids as packed 32-bit numbers.

        No piece reaches over a space that follows another character than white space,
        so such a text is encoded, and remembered, from space to space.
        """
        first, *rest = text.split(" ")
        found = list(map(self.chunks.get, rest))
        if None in found:
            for k, ids in enumerate(found):
                if ids is None:
                    if not rest[k] or rest[k][-1].isspace():
                        return self._encode_chunk(text)
                    found[k] = self._encode_chunk(" " + rest[k])
                    _remember(self.chunks, rest[k], found[k])
        if first and first[-1].isspace():
            return self._encode_chunk(text)
        return self._encode_chunk(first) + b"".join(found)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(self.table[ids].tolist())


def _remember(known: dict[str, bytes], key: str, ids: bytes) -> None:
    if len(key) < 64:
        if len(known) >= MOST_PIECES:
            known.clear()
        known[key] = ids


_ENCODERS: dict[bytes, BytePairEncoder] = {}


def encoder_for(rank_lines: bytes) -> BytePairEncoder:
    """The encoder of this process for a vocabulary."""
    key = hashlib.sha256(rank_lines).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = BytePairEncoder(rank_lines)
    return _ENCODERS[key]


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id, ids``: the token ids of each text, without special tokens; none for a null or empty text."""
    def run(batches):
        encoder = encoder_for(rank_lines)
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                packed = [encoder.encode(text.as_py() or "") for text in part.column("text")]
                offsets = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: adds the bytes that the ids stand for."""
    def run(batches):
        decode = encoder_for(rank_lines).decode
        for batch in batches:
            decoded = [decode(ids.values.to_numpy()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Number and digest of each text's token ids, and the digest of the bytes decoded from them."""
    return decode_ids(encode_texts(docs, rank_lines), rank_lines).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the 50k byte-level vocabulary in TOKENIZER_DIR, and decoded again."""
    return token_digests(table(spark, folder, "documents"), read_ranks())
