"""From raw documents to sharded training data.

STAGES run in order. Each function takes (spark, documents, folder of tables) and returns the documents
that it leaves; its result is written before the next one starts, so that a lost executor costs one
stage at most. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedbackforge.llm import decontamination, repetition, shards, similar_documents, source_mix
from feedbackforge.llm.tables import read_table, stored
from feedbackforge.session import ship_package

SHARDS = 24


def keep_varied_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of under 50 words and those that mostly repeat themselves."""
    ship_package(spark)
    return repetition.judge_repetition(docs).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its 5-word shingles."""
    ship_package(spark)
    return similar_documents.drop_similar_documents(docs, width=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least one word in 20 stands in a passage of a benchmark item."""
    ship_package(spark)
    return decontamination.find_contamination(docs, read_table(spark, folder, "benchmark")).where("not contaminated").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its share of the mix, small sources up to three times over."""
    ship_package(spark)
    return source_mix.mixed_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard, which stays when others are added."""
    return shards.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_varied_documents),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("source mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
