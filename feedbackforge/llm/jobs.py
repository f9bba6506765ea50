"""Training-data jobs over the documents table. Each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackforge.llm import decontamination, filter_audit, masked_model, passage_dedup, repetition, shards, similar_documents, source_divergence, source_mix, string_dedup, token_files
from feedbackforge.llm.tables import documents, read_table
from feedbackforge.session import work_path

#: File of the tokenizer folder, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the written token files.

    tokenizers is the folder of tokenizer files; TOKENIZER_DIR names it if it is not given.
    """
    path = work_path(spark, "token-files")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(documents(spark, folder), path, tokenizer, END_ID)
    return token_files.token_checksums(spark, path)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2 and 1 takes of each document."""
    return source_mix.mix_sources(documents(spark, folder)).select("document.doc_id", "size", "source_size", "target", "taken")


def judge_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether it repeats itself too much to be kept."""
    return repetition.judge_repetition(documents(spark, folder)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_covered", "longest_repeat"
    )


def shard_documents(spark: SparkSession, folder: str, count: int = 24) -> DataFrame:
    """Shard and slot of every document, and the shard it would have with one more shard."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shards.jump_shard(F.col("doc_id"), count).alias("shard"), shards.jump_shard(F.col("doc_id"), count + 1).alias("grown_shard"),
    )
    return shards.shard_slots(rows.withColumn("tie", F.col("text_crc32"))).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in 13-word windows of benchmark items."""
    found = decontamination.find_contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
    names = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), names.alias("items_sha256"), "contaminated")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur more than once."""
    cleaned = string_dedup.remove_repeated_strings(documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 35-word passages that occur more than once."""
    cleaned = passage_dedup.remove_repeated_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their 3-word shingles, directly or through others."""
    return similar_documents.similar_documents(documents(spark, folder), width=3, percent=90)


def score_by_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words can be told from the words around them."""
    scored = masked_model.score_by_neighbours(documents(spark, folder))
    return scored.select("document.doc_id", "n_words", "log_likelihood", "mean_log_likelihood")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other in their words, and what sets each apart."""
    return source_divergence.source_divergence(documents(spark, folder))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove at each step of every order, by language."""
    return filter_audit.audit_filters(documents(spark, folder), read_table(spark, folder, "labels"))
