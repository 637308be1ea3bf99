"""Corpus operators applied to a folder of tables, each returning digests of its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbias.llm import (bpe, exact, language, manifest, ngrams, packing, passages, quality, resampling, sharding, simhash,
                          tiers, token_files)
from gridbias.llm.common import held_out, read_documents
from gridbias.llm.tokens import tokenizer_path
from gridbias.session import scratch_path

#: Id that closes a document in packed sequences and token files.
END_ID = 2


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece with its place."""
    placed = packing.pack_documents(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), END_ID)
    return placed.withColumnRenamed("id", "doc_id")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; one row per document with digests of ids and bytes."""
    coded = bpe.round_trip(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files and describe each document from the files."""
    path = scratch_path(spark, "token_ids")
    token_files.write_token_files(read_documents(spark, folder), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return token_files.starts(spark, path, token_files.checksums(spark, path)) \
        .select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: 3-word shingles, links at 2 differing bits or fewer."""
    found = simhash.near_duplicates(read_documents(spark, folder), within=2, shingle=3)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of equal text that stays, which is the one with the largest id."""
    docs = read_documents(spark, folder).select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return exact.exact_duplicates(docs, keep="largest").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to eight shards by id, and show where a ninth shard would take them."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_documents(spark, folder).select("doc_id", (F.length(text) + 1).cast("long").alias("size"),
                                                F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(docs, "doc_id", 8).withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), 9))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base check and verdict for every document.

    A document fails the base check if it has fewer than 10 words or if more than a fifth of its
    words repeat; the others are kept by the probability that the rules' votes give them.
    """
    judged = quality.judge_quality(read_documents(spark, folder))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select(F.col("id").alias("doc_id"), *counts, failed.alias("base_failed"),
                         (~failed & F.col("good")).alias("kept"), "quality")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read_documents(spark, folder)
    apart = held_out(F.col("doc_id"), 4)
    model = language.fit_languages(docs.where(~apart), tokenizer_path("piece_bpe_32k.model"))
    found = language.identify_languages(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Backoff and unigram scores of every document; a seventh of the documents is held out."""
    apart = held_out(F.col("doc_id"), 7)
    scored = ngrams.katz_scores(read_documents(spark, folder), ~apart).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that an earlier document holds."""
    stripped = passages.remove_passages(read_documents(spark, folder), length=50)
    return stripped.withColumnRenamed("id", "doc_id").drop("text")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root of the dataset, after tampering with a fifth of the texts.

    Tampering puts A to Z in lower case; it is found wherever a text has such a letter.
    """
    docs = read_documents(spark, folder)
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = manifest.row_digest(*about, F.col("text"))
    claimed = F.when(held_out(F.col("doc_id"), 5, 0), manifest.row_digest(*about, lowered)).otherwise(leaf)
    proved = manifest.prove_rows(docs, leaf, claimed)
    folded = manifest.fold(F.col("claimed"), F.col("proof"))
    return proved.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def tiered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens whose lengths are powers of two; one row per piece."""
    placed = tiers.pack_tiers(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return placed.withColumnRenamed("id", "doc_id")


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents with 20 words or more, by likeness to the benchmark texts."""
    target = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return resampling.resample(read_documents(spark, folder), target).withColumnRenamed("id", "doc_id")
