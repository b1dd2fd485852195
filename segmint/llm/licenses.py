"""Licence scan: find licence notices in texts through a positional index of their rarest words.

Each notice template is indexed by the two words of its mandatory key phrase
that are rarest in the corpus. A text's places of such words, less the words'
places in the template, are possible starts; starts on which both words agree are
looked at word by word. Everything is column expressions over one row's words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import table

#: Everything between words, once A-Z are lower case: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: its words, the label it gives and the phrase (words of the text) that must be there."""
    text: str
    label: str
    key: str
    base: bool = False


#: Plain mentions of a licence, reported with all their places, and longer notices.
NOTICES = (
    Notice("gnu general public license", "gpl", "gnu general public license", base=True),
    Notice("apache license", "apache", "apache license", base=True),
    Notice("cc by", "cc-by", "cc by", base=True),
    Notice("mit license", "mit", "mit license", base=True),
    Notice("licensed under the apache license version 2 0", "apache-2.0", "apache license version 2 0"),
    Notice("licensed under the gnu general public license version 2", "gpl-2.0", "general public license version 2"),
    Notice("licensed under the gnu general public license version 3", "gpl-3.0", "general public license version 3"),
    Notice("gnu lesser general public license", "lgpl", "lesser general public license"),
    Notice("licensed under cc by nc 4 0", "cc-by-nc", "cc by nc"),
    Notice("licensed under cc by sa 4 0", "cc-by-sa", "cc by sa"),
    Notice("licensed under a creative commons attribution", "cc-by", "creative commons attribution"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit",
           "permission is hereby granted free of charge"),
    Notice("redistribution and use in source and binary forms with or without modification are permitted", "bsd",
           "redistribution and use in source and binary forms"),
    Notice("subject to the terms of the mozilla public license", "mpl", "mozilla public license"),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency, over all documents, of the words that notices use."""
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    held = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counts = docs.select(F.explode(F.array_append(held, "")).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}  # one row for each word of the notices at most
    return {w: math.log((1 + found.get("", 0)) / (1 + found.get(w, 0))) for w in vocabulary}


def _rarest(notice: Notice, rarity: dict[str, float]) -> list[int]:
    """Places in the key phrase of its two rarest words."""
    key = notice.key.split()
    return sorted(range(len(key)), key=lambda k: (-rarity[key[k]], k))[:2]


def _supposed_starts(word: str, place: int) -> Column:
    return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - place)


def _starts(notice: Notice, rarity: dict[str, float]) -> Column:
    """Places (words from 0) where the notice's key phrase stands."""
    key = notice.key.split()
    aligned = [_supposed_starts(key[k], k) for k in _rarest(notice, rarity)]
    return F.filter(F.array_intersect(*aligned), lambda s: (s >= 0) & _all_equal(s, key))


def _all_equal(start: Column, key: list[str]) -> Column:
    same = F.lit(True)
    for k, word in enumerate(key):
        same = same & F.coalesce(F.get("words", start + k) == word, F.lit(False))
    return same


def _agreement(notice: Notice, starts: Column, rarity: dict[str, float]) -> Column:
    """The largest share, by rarity, of the notice's words that stand where the notice has them."""
    words = notice.text.split()
    shift = next(k for k in range(len(words)) if words[k:k + len(notice.key.split())] == notice.key.split())
    weights = [rarity[w] + 1e-9 for w in words]
    met = lambda s: sum((F.when(F.get("words", F.greatest(s + (k - shift), F.lit(0))) == w, weights[k] / sum(weights)).otherwise(0.0)
                         for k, w in enumerate(words)), F.lit(0.0))
    return F.coalesce(F.array_max(F.transform(starts, met)), F.lit(0.0))


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row for each document with the licence notices in its text.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: number, smallest and
    largest start of plain mentions; ``base_labels`` and ``labels``: distinct, sorted
    and comma-joined, empty if none; ``score``: how much of the best matching notice
    is there, 0 to 1. A null text counts as empty. Repeated rows give repeated results.
    """
    rarity = word_rarity(docs, notices)
    indexed = {n.key.split()[k] for n in notices for k in _rarest(n, rarity)}
    place = lambda w, i: F.when(w.isin(sorted(indexed)), F.struct(w.alias("word"), i.alias("at")))
    found = (docs.select("doc_id", _words(F.col("text")).alias("words"))
             .withColumn("hits", F.array_compact(F.transform("words", place)))
             .select("doc_id", "words", F.size("words").cast("long").alias("n_words"),
                     *[_starts(n, rarity).alias(f"at{k}") for k, n in enumerate(notices)]))
    base = F.flatten(F.array(*[F.col(f"at{k}") for k, n in enumerate(notices) if n.base]))
    labels = lambda only_base: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(F.size(f"at{k}") > 0, F.lit(n.label)) for k, n in enumerate(notices) if n.base or not only_base])))), ",")
    score = F.greatest(*[_agreement(n, F.col(f"at{k}"), rarity) for k, n in enumerate(notices)])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels(True).alias("base_labels"), labels(False).alias("labels"),
        F.least(F.lit(1.0), F.round(score, 6)).alias("score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence mentions and notices of every document."""
    return scan_licenses(table(spark, folder, "documents"))
