"""From raw documents to token ids: filter, remove near duplicates, redact, mix and encode.

Every stage takes the documents that the one before it kept, and its decisions take
effect: run() writes each stage's result as Parquet in the shared folder and reads it
again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm import bpe, mixing, ngram_join, personal_data, quality
from segmint.llm.common import stored, table


def _made_id(docs: DataFrame) -> Column:
    """An id from a row's contents, above all ids that count up from 0."""
    return F.shiftrightunsigned(F.xxhash64(*docs.columns), 2) + F.lit(1 << 62)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep; rows without a doc_id get one from their contents."""
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", _made_id(docs)))
    rejected = quality.judge_quality(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def _own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with each id once: equal rows become one, and of unlike rows all but one get an id from their contents."""
    shared = stored(docs.groupBy("doc_id").agg(F.count("*").alias("rows_"), F.min(_made_id(docs)).alias("first_"))
                    .where("rows_ > 1"), "shared-ids")
    if shared.isEmpty():
        return docs
    made = _made_id(docs)
    again = docs.join(shared, "doc_id").withColumn(
        "doc_id", F.when(made == F.col("first_"), F.col("doc_id")).otherwise(made)).select(docs.columns).dropDuplicates()
    return docs.join(shared, "doc_id", "left_anti").select(docs.columns).unionByName(again)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8): the smallest id."""
    docs = _own_ids(docs.where("doc_id is not null"))
    linked = ngram_join.near_duplicates(docs, n=5, percent=80)
    copies = linked.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs, redact=True).select(docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often, and as far, as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each mixed text."""
    return bpe.encode_texts(docs, bpe.read_ranks())


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("personal data", redacted_documents),
    ("source mixture", mixed_documents),
    ("byte-pair encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
