"""Token files: every token comes back, at the right place, and readers skip what they do not ask for."""

from __future__ import annotations

import glob
import tempfile
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from segmint.llm import token_files

# Made-up texts with white space and symbols at unusual places.
TEXTS = ["It's a test,  with\n\ntwo spaces.", "", None, " lead and trail ", "日本 語　z \xa0 é “q” — z", "x" * 5000,
         "<|endoftext|> is text", "a\x85 b\x1c c \n\t d'll 12!!!34", "same words same words"]


def _tokenizer():
    found = Tokenizer.from_str(token_files.read_tokenizer())
    found.encode_special_tokens = True
    return found


def _docs(spark, rows):
    return spark.createDataFrame(rows, "ids string, doc_id long, text string, part string")


@pytest.fixture(scope="module")
def written(spark):
    rows = [("x", 10 * k % 97, TEXTS[k % len(TEXTS)], "y") for k in range(60)] + [("x", 500, "twice", "y")] * 2 + [("x", None, "no id", "y")]
    folder = tempfile.mkdtemp(prefix="tokens-") + "/new"
    token_files.write_token_files(_docs(spark, rows), folder, token_files.read_tokenizer())
    return rows, folder


def _expected(rows):
    tokenizer = _tokenizer()
    in_order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0))
    encoded = [(r[1], tokenizer.encode(r[2] or "", add_special_tokens=False).ids + [2]) for r in in_order]
    starts = np.cumsum([0] + [len(ids) for _, ids in encoded])
    return [(doc_id, int(start), len(ids), ids) for (doc_id, ids), start in zip(encoded, starts)]


def test_round_trip_in_order(spark, written):
    rows, folder = written
    found = [tuple(r) for r in token_files.read_token_files(spark, folder).orderBy("start").collect()]
    assert found == _expected(rows)


def test_checksums(spark, written):
    rows, folder = written
    found = token_files.token_checksums(token_files.read_token_files(spark, folder)).orderBy("start").collect()
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(e[3], "<u4").tobytes()) for e in _expected(rows)]


@pytest.mark.parametrize("first, end", [(0, 1), (3, 40), (100, 5000), (10 ** 9, 10 ** 9 + 5), (7, 7)])
def test_span_of_tokens(spark, written, first, end):
    rows, folder = written
    whole = [token for e in _expected(rows) for token in e[3]]
    found = token_files.read_token_span(spark, folder, first, end).orderBy("start").collect()
    assert [token for r in found for token in r.ids] == whole[first:end]
    assert not found or found[0].start == first


def test_layout_and_column_pruning(spark, written):
    _, folder = written
    for path in glob.glob(f"{folder}/tokens/*.parquet"):
        group = pq.ParquetFile(path).metadata.row_group(0)
        columns = {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())
        assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
        assert "DELTA_BINARY_PACKED" in columns["place"].encodings
    places = token_files.read_token_files(spark, folder).where("doc_id = 500").select("start", "n_tokens")
    plan = places._jdf.queryExecution().toString()
    scan = plan[plan.index("== Physical Plan =="):]
    assert "ids" not in scan and "EqualTo(doc_id,500)" in scan
    assert places.count() == 2


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="tokens-") + "/new"
    token_files.write_token_files(_docs(spark, []), folder, token_files.read_tokenizer())
    assert token_files.read_token_files(spark, folder).count() == 0
    assert token_files.read_token_span(spark, folder, 0, 9).count() == 0


def test_runs_encode_like_whole_texts():
    rng, signs = np.random.default_rng(3), list(" \n\t a1'sé　\xa0日! \x1c\x85\x0b#Z")
    texts = ["".join(rng.choice(signs, rng.integers(1, 25))) for _ in range(4000)]
    encoder = token_files.RunEncoder(token_files.read_tokenizer())
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    tokens, counts = encoder.encode(data, offsets)
    assert [list(t) for t in np.split(tokens, np.cumsum(counts)[:-1])] == \
        [e.ids for e in _tokenizer().encode_batch(texts, add_special_tokens=False)]
