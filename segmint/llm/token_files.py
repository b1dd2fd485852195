"""Token ids of documents as Parquet files that can be read in parts.

The files hold one row per document in ascending order: its id, its place and number of
tokens, and the tokens as a list column. Tokens are dictionary-encoded (an id takes as many
bits as the vocabulary needs), the numbers beside them as deltas. Small row groups and pages
with an index let readers skip what they do not need: a query for places reads no tokens, and
one for some documents or a span of tokens reads only the pages that hold them.

A file knows places within itself; the table ``parts`` (one row per file) has the tokens
before each file, so no second pass over the tokens is needed.

Texts are encoded by the tokenizers library, once for each different run of characters: a word with
the space before it, or the symbols after it. No token reaches over the start of a run.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import scratch_folder, table, text_chunks

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
ROW_SCHEMA = "doc_id long, part int, place long, n_tokens long, ids array<int>"
PART_SCHEMA = "part int, before long, tokens long"
#: Settings of the Parquet writer: bytes of a row group and a page, and encodings by column.
LAYOUT = {
    "parquet.block.size": 16 << 20, "parquet.page.size": 64 << 10, "parquet.page.row.count.limit": 2000,
    "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true", "compression": "zstd",
}
#: Bytes of text whose runs are looked up at once.
CHUNK_BYTES = 4 << 20
#: Remembered tokens of runs; the memory is emptied when it is full.
MOST_REMEMBERED = 4_000_000


class RunEncoder:
    """Encodes texts run by run and remembers the tokens of the runs it has seen."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _numbers(self, runs: list[str]) -> np.ndarray:
        """The number under which each run's tokens are remembered."""
        numbers = list(map(self.known.get, runs))
        if None in numbers:
            new = [run for run, number in zip(runs, numbers) if number is None]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.starts = np.r_[self.starts, len(self.pool) + np.cumsum(lengths) - lengths]
            self.lengths = np.r_[self.lengths, lengths]
            self.pool = np.r_[self.pool, np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())]
            numbers = list(map(self.known.get, runs))
        return np.array(numbers, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the texts at ``offsets`` in ``data``, and how many each text has."""
        if len(self.pool) > MOST_REMEMBERED:
            self._forget()
        starts = run_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        runs = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.r_[starts, len(data)]), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        number = self._numbers(runs.dictionary.to_pylist())[runs.indices.to_numpy()]
        lengths = self.lengths[number]
        before = np.r_[0, np.cumsum(lengths)]
        tokens = self.pool[np.arange(before[-1]) + np.repeat(self.starts[number] - before[:-1], lengths)]
        return tokens, np.diff(before[np.searchsorted(starts, offsets)])


_SYMBOL = np.zeros(256, bool)
_SYMBOL[[k for k in range(33, 127) if not chr(k).isalnum() and chr(k) != "'"]] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[[k for k in range(128) if chr(k).isalnum()]] = True


def run_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of texts, of white space (space or line feed) after other characters, and of symbols after letters or digits.

    After a character whose last bytes may be those of a white space beyond ASCII no run starts.
    """
    blank = (data == 32) | (data == 10)
    after = np.zeros(len(data), bool)
    after[1:] = (data[:-1] > 32) & (data[:-1] != 127)
    after[2:] &= data[:-2] != 0xC2
    after[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    starts = blank & after
    starts[1:] |= _SYMBOL[data[1:]] & _PLAIN[data[:-1]]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


_ENCODERS: dict[str, RunEncoder] = {}


def _encoder_for(tokenizer_json: str) -> RunEncoder:
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = RunEncoder(tokenizer_json)
    return _ENCODERS[key]


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_in_order(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """Rows of the token files, sorted by ``doc_id``; equal ids follow a hash of the text, null ids come first."""
    def run(batches):
        encoder, part, place = _encoder_for(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
                tokens, counts = encoder.encode(data, offsets)
                ends = np.cumsum(counts)
                tokens, counts = np.insert(tokens, ends, end_id), counts + 1
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)), pa.array(np.full(len(counts), part, np.int32)),
                     pa.array(place + ends - counts), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(tokens, pa.int32()))],
                    ["doc_id", "part", "place", "n_tokens", "ids"])
                place += int(ends[-1])

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, ROW_SCHEMA)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode every text (null: empty), end each document with ``end_id``, and write the files to a new ``folder``."""
    encoded_in_order(docs, tokenizer_json, end_id).write.options(**LAYOUT).parquet(f"{folder}/tokens")
    spark = docs.sparkSession
    files = spark.read.schema(ROW_SCHEMA).parquet(f"{folder}/tokens")
    sizes = sorted(files.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).collect())
    before = accumulate((r.tokens for r in sizes), initial=0)
    parts = [(r.part, b, r.tokens) for r, b in zip(sizes, before)]
    spark.createDataFrame(parts, PART_SCHEMA).coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: ``start`` is the number of tokens of all documents before.

    Columns that are not selected are not read, and filters on ``doc_id`` skip pages.
    """
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{folder}/parts")  # one row per file: safe to send to all
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{folder}/tokens")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def read_token_span(spark: SparkSession, folder: str, first: int, end: int) -> DataFrame:
    """``doc_id, start, ids``: the tokens at places ``first`` to ``end - 1`` of all tokens, document by document."""
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{folder}/parts").where(
        (F.col("before") < end) & (F.col("before") + F.col("tokens") > first))
    low, high = parts.agg(F.min("part"), F.max("part")).first()
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{folder}/tokens").where(F.col("part").between(low, high))
    start = F.col("before") + F.col("place")
    skipped = F.greatest(F.lit(first) - start, F.lit(0))
    wanted = F.least(F.lit(end) - start, F.col("n_tokens")) - skipped
    return rows.join(F.broadcast(parts), "part").where((start < end) & (start + F.col("n_tokens") > first)).select(
        "doc_id", (start + skipped).alias("start"),
        F.slice("ids", (skipped + 1).cast("int"), wanted.cast("int")).alias("ids"))


def token_checksums(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: checksums of the tokens as little-endian 32-bit numbers."""
    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            tokens = np.asarray(ids.values).astype("<u4", copy=False)
            offsets = np.asarray(ids.offsets)
            sums = [zlib.crc32(tokens[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of every document, read them back and return places and checksums."""
    files = scratch_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), files, read_tokenizer())
    return token_checksums(read_token_files(spark, files))
