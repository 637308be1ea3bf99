"""Prepare a text corpus for training: identify languages, deduplicate three ways, pack.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns the packed pieces.  Stages hand over through written Parquet, so each
starts from stored data.  Documents are known by ``doc_id``; where some have none, stages that look
documents up by it give each row a key for that time, in the order of the ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbias.llm import exact, language, packing, passages, simhash
from gridbias.llm.common import read_documents
from gridbias.llm.tokens import tokenizer_path
from gridbias.session import materialize

#: Least probability of a document's language.
SURE = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_keys(stage: Stage) -> Stage:
    """Let a stage that looks documents up by ``doc_id`` keep those without one; they come after all others."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        if docs.where("doc_id IS NULL").isEmpty():
            return stage(spark, docs, folder)
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        keyed = materialize(ordered.withColumn("row_key", F.monotonically_increasing_id()), "keyed_rows")
        left = stage(spark, keyed.withColumn("doc_id", F.col("row_key")).drop("row_key"), folder)
        ids = keyed.select("row_key", "doc_id")
        return left.withColumnRenamed("doc_id", "row_key").join(ids, "row_key").select(docs.columns)

    return run_stage


def rows_of(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose id is among the kept ones; joined by sorting at every size, since both sides grow alike."""
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").select(docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of documents without a label, and reject those that are in none.

    Rejected are texts that are NULL or have no letter, and texts whose language is less probable
    than ``SURE``, which fit several languages alike.  Repeated rows are judged alike.  If nothing is
    labelled there is nothing to tell languages by, and any text with a letter stays.
    """
    model = language.fit_languages(docs, tokenizer_path("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    found = docs.select(F.struct(*docs.columns).alias("row"), language.language_of(F.col("text"), model).alias("found"))
    kept = found.where((F.col("found.lang_pred") != language.NO_LANGUAGE) & (F.col("found.score") >= SURE))
    return kept.select("row.*", "found.lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@with_keys
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts, and one row of it."""
    kept = materialize(exact.exact_duplicates(docs.select("doc_id", "text")).where("kept").select("doc_id"), "unique_texts")
    left = rows_of(docs, kept)
    repeated = kept.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return left.dropDuplicates(["doc_id", "text"]) if repeated else left


@with_keys
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, within=2, shingle=3)
    kept = materialize(groups.where("id = component_id").select(F.col("id").alias("doc_id")), "group_heads")
    return rows_of(docs, kept)


@with_keys
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document holds; drop what is left empty."""
    cut = passages.remove_passages(docs, length=50).where("n_removed = 0 OR trim(text) <> ''").select(F.col("id").alias("doc_id"), "text")
    others = docs.drop("text", "n_chars")
    joined = others.join(cut, "doc_id").withColumn("n_chars", F.length("text").cast("bigint"))
    return joined.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
