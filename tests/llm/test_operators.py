"""Operators on small made-up rows against plain restatements, with odd rows among them."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from segmint.llm import (bpe, licenses, main_text, neighbours, ngram_join, passages, personal_data, quality,
                         token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, node long, size long, slice int"
SPACES = r"[^\x20\x09-\x0D]+"


def made_up_texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages, blank, short and very long texts."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice(("an", "or", "É", "st.", "ly")) * rng.randint(1, 3) for _ in range(n))
    long, passage = prose(120), prose(20)
    near = long.split()
    near[60] = "changed"
    return [None, "", " \n\t", "one", "one two", "One TWO", long, long, " ".join(near), long + " end", f"{prose(30)} {passage}\n{prose(9)}",
            f"{passage} {prose(25)}", "same same " * 40, prose(60_000), "Licensed under the Apache License, Version 2.0.\nx", prose(40), prose(40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with clashing extra columns, a null id and a repeated row."""
    rows = [(k, t, ("en", None)[k % 2], ("a", "b", None)[k % 3], len(t or ""), "w", 1, 2, 3) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(df) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_licence_places(docs, empty):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for k, text in texts_of(docs).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = [i for i in range(len(words)) if words[i:i + 2] == ["apache", "license"]]
        assert (got[k].n_words, got[k].n_base, got[k].first_word) == (len(words), len(places), min(places, default=None))
        assert 0 <= got[k].score <= 1 and ("apache" in got[k].base_labels) == bool(places)
    assert licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_duplicate_components(docs, n, percent):
    sets = {}
    for k, text in texts_of(docs).items():
        words = re.findall(SPACES, lowered(text))
        sets[k] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = ngram_join.near_duplicates(docs.union(docs.where("doc_id = 7")), n, percent).collect()
    assert len(got) == len(sets) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), root[k]) for k, s in sets.items()}


def test_links_among_documents_that_share_a_passage(spark):
    """Made-up texts, half of each one passage: only the few changed copies among them are linked."""
    rng, passage, rows = random.Random(3), [f"p{k}" for k in range(200)], []
    for k in range(60):
        words = passage + [f"w{rng.randint(0, 10**9)}" for _ in range(200)]
        rows.append((k, " ".join(words)))
        if k % 10 == 0:
            words[rng.randint(0, 399)] = "changed"
            rows.append((100 + k, " ".join(words)))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k % 100 for k, _ in rows}


def test_rows_that_share_many_blocks_are_paired_once(spark):
    """Nodes 1 to 4 share blocks 0 to 39, and only nodes 1 and 5 share block 40."""
    held = [(key, node, node) for key in range(40) for node in range(1, 5)] + [(40, 1, 1), (40, 5, 5)]
    placed = spark.createDataFrame(held, "key long, node long, component long")
    ranked = spark.range(1, 6).select(F.col("id").alias("node"), F.lit(100).alias("n_shingles"),
                                      *[F.lit(0).cast("long").alias(f"p{k}") for k in range(4)])
    got = ngram_join._across(placed, ranked, 80).select("x.node", F.col("y.node").alias("other")).collect()
    assert sorted(map(tuple, got)) == [(1, 2), (1, 3), (1, 4), (1, 5), (2, 3), (2, 4), (3, 4)]


def test_large_group_of_near_copies(spark):
    """Copies of one text, each changed in up to three places: links exist between few of them only."""
    rng, base = random.Random(1), [f"w{k}" for k in range(150)]
    rows = []
    for k in range(120):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(0, 3)):
            words[at] = f"x{rng.randint(0, 9)}"
        rows.append((k, " ".join(words)))
    sets = {k: {tuple(t.split()[i:i + 3]) for i in range(148)} for k, t in rows}
    root = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert {r.doc_id: r.component_id for r in got.collect()} == root


def test_quality_statistics_and_outliers(spark, docs, empty):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for k, text in texts_of(docs).items():
        words = re.findall(SPACES, text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality.judge_quality(empty).count() == 0
    plain = [(k, " ".join(f"word{(7919 * k + j * j) % 9973}" for j in range(1, 60 + k)), "en", "s") for k in range(1, 60)]
    junk = [(100 + k, " ".join(f"word{(7919 * k + j * j) % 9973}###" for j in range(1, 60)), "en", "s") for k in range(1, 6)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[k] for k, *_ in plain) and not any(kept[k] for k, *_ in junk)


def test_good_documents_without_id_stay(spark, docs):
    kept = corpus_pipeline.good_documents(spark, docs, "").select("text").collect()
    without = corpus_pipeline.good_documents(spark, docs.withColumn("doc_id", F.lit(None).cast("long")), "")
    got = without.select("doc_id", "text").collect()
    assert kept and sorted(r.text for r in got) == sorted(r.text for r in kept) and all(r.doc_id for r in got)


def test_rows_that_share_an_id_become_one_or_get_their_own(spark):
    texts = [" ".join(f"{start}{k}" for k in range(30)) for start in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[2]), (2, texts[2])]
    got = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in got) == texts and len({r.doc_id for r in got}) == 3 and {1, 2} < {r.doc_id for r in got}


def test_passages_of_earlier_documents_go(docs, empty):
    texts, first = texts_of(docs), {}
    for k in sorted(texts):
        words = re.findall(SPACES, texts[k])
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), k)
    for r in passages.without_repeats(docs).collect():
        words = re.findall(SPACES, texts[r.doc_id])
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < r.doc_id for j in range(i, i + 13)}
        assert r.kept_text == " ".join(w for j, w in enumerate(words) if j not in gone) and r.n_removed == len(gone)
    assert passages.without_repeats(empty).count() == 0


def test_encoding_equals_tiktoken_and_decodes(docs, empty):
    ranks = bpe.read_ranks(os.environ.get("TOKENIZER_DIR"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoder = bpe.encoder_for(ranks)
    peer = tiktoken.Encoding("peer", pat_str=pattern, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choice("aeiou thsn  \n\t'sdé漢😀\x1c\x85 12!#<|endoftext|>") for _ in range(rng.randint(0, 80)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == peer.encode_ordinary(text)
    texts = texts_of(docs)
    for r in bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect():
        assert r.ids == peer.encode_ordinary(texts[r.doc_id]) and bytes(r.decoded).decode() == texts[r.doc_id]
    assert bpe.token_digests(empty, ranks).count() == 0


def test_main_text_of_unlike_pages(spark):
    pages = spark.createDataFrame([
        (1, "u", "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>Short  <b>bold</b>\ntext.<p>More</article><footer>(c)</footer>"),
        (2, None, None), (3, "u", ""), (4, "u", "<article><p>Text<section class='comments'><p>I think so too</section></article>"),
        (5, "u", "<main><p>Real<script>var a='<p>no</p>'</script><form>Name</form><p>text</main>")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "A & B\nShort bold text.\nMore", 2: "", 3: "", 4: "Text", 5: "Real\ntext"}


@pytest.mark.parametrize("html,text", [
    ("<main><p>One<select><option>A<option>B</select><p>Two</main>", "One\nTwo"),
    ("<main><p>One<select><optgroup><option>A<optgroup><option>B</select><p>Two</main>", "One\nTwo"),
    ("<main><p>One<datalist><option>A<option>B</option></datalist><p>Two</main>", "One\nTwo"),
    ("<html><head><title>T</title><body><main><p>One</main>", "One"),
    ("<head><meta charset=utf-8><title>T</title><main><p>One</main>", "One"),
    ("<title>T</title><main><p>One</main>", "One"),
    ("<head><title>T</title></head><main><button><svg><g></svg>Go</button><p>One</main>", "One")])
def test_main_text_after_end_tags_left_out(html, text):
    assert main_text.main_text(html, main_text.block_classifier()) == text


def test_personal_data_beside_other_numbers(spark, empty):
    # Made-up addresses and numbers.
    text = "Call +1 (269) 555-3296 4524132264652876 or a.b@mail.example.com from 10.0.0.1, version 1.2.3 of 2019-10-12"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(rows, redact=True).collect()}
    assert got[1].text == "Call [PHONE] [CARD] or [EMAIL] from [IP], version 1.2.3 of 2019-10-12"
    assert (got[1].n_phone, got[1].n_card, got[1].n_email, got[1].n_ip) == (0, 0, 1, 1)
    assert (got[2].text, got[2].spans, got[3].spans) == (None, "", "")
    assert personal_data.find_personal_data(empty).count() == 0


def test_addresses_that_plain_patterns_miss(spark):
    # Made-up addresses; the last lines have none.
    texts = {"Write to anna@müller.de today": "Write to [EMAIL] today", "josé@example.com": "[EMAIL]", "name (at) example.com": "[EMAIL]",
             "mail anna dot meier at example dot com now": "mail [EMAIL] now", "rené.b@example.com": "[EMAIL]", "иван@почта.рф": "[EMAIL]",
             "We looked at polka dot dresses": None, "Read more at example.com today.": None, "3 @ 4.50 each": None, "thanks @john.doe for it": None}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(rows, redact=True).collect()}
    assert [got[k].text for k in range(len(texts))] == [after or before for before, after in texts.items()]
    assert [got[k].base_spans for k in range(4)] == [""] * 4


def test_counts_follow_edits(spark, docs):
    ranks = bpe.read_ranks()
    count = lambda t: len(bpe.encoder_for(ranks).encode(t)) // 4
    rng = random.Random(4)
    edits = [(k, s, rng.randint(0, 300), rng.choice((0, 5, 400)), rng.choice(("", " ", "new words", None))) for k in range(2, 15) for s in range(4)]
    texts = texts_of(docs)
    for k, _, start, removed, inserted in edits:
        texts[k] = texts[k][:start] + (inserted or "") + texts[k][start + removed:]
    counts = token_counts.build_counts(docs, ranks)
    table = spark.createDataFrame(edits, "doc_id long, seq int, start int, removed int, inserted string")
    got = {r.doc_id: (r.n_tokens, r.n_chars) for r in token_counts.count_after_edits(docs, counts, table, ranks).collect()}
    assert got == {k: (count(t), len(t)) for k, t in texts.items()}


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((900, 16)) * rng.uniform(0.5, 2, (900, 1))
    x[100:160] = x[100]  # equal vectors
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16)]
    got = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 900, 20))
    found = 0
    for k, best in got.items():
        products = x @ x[k]
        assert [r for r, _, _ in sorted(best)] == list(range(1, 11))
        assert all(s == pytest.approx(products[v]) for _, v, s in best)
        wanted = [v for v in np.lexsort((np.arange(900), -np.round(products, 9))) if v != k][:10]
        found += len(set(wanted) & {v for _, v, _ in best})
    assert found >= 0.9 * 10 * len(got)


@pytest.mark.parametrize("outer, article", [("has-sidebar", ""), ("no-sidebar", "share-story"), ("nav-closed", "ads-free"), ("", "")])
def test_class_names_around_an_article_never_empty_it(outer, article):
    line = "The harbour was quiet that morning and nobody spoke of what had happened the night before, not even the old pilot."
    html = (f"<html class='{outer}'><body class='{outer}'><nav><a>Home</a></nav><article class='{article}'><p>{line}<p>{line}</article>"
            f"<div class='sidebar'><p>{line}</div></body></html>")
    assert main_text.main_text(html, main_text.block_classifier()) == f"{line}\n{line}"


def test_plain_spans_equal_each_pattern_alone():
    rng = random.Random(4)
    for _ in range(20_000):  # made-up text of the characters that addresses and numbers share
        text = "".join(rng.choice("a1@._-+ 2.3%é0,") for _ in range(rng.randint(1, 25)))
        assert personal_data.plain_spans(text) == sorted(
            (m.start(), k, m.end()) for k, kind in enumerate(personal_data.KINDS)
            for m in personal_data.PATTERNS[kind].finditer(text) if personal_data._valid(kind, m[0]))


def test_very_long_words_take_linear_time():
    began = time.process_time()
    for word in ("7" * 1_000_000, "a" * 1_000_000 + " x@example.org", "1." * 500_000):
        personal_data.plain_spans(word), personal_data.proposals(word), personal_data.mail_proposals(word)
    encoder = bpe.BytePairEncoder(bpe.read_ranks())
    assert encoder.encode("ab" * 500_000)
    assert time.process_time() - began < 60
