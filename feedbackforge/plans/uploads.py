"""Exploring many uploaded files in one run, each with a vocabulary and topics of its own.

Text work -- cleaning, scoring, counting terms, weighting them -- runs over the records of all files at
once, grouped by file where a file's own figures matter. Then each file's matrix goes to one task, which
fits its topics there. A file whose matrix is too large for that is fitted over the cluster instead, by
the same steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators import nmf
from ..operators import topics as TP
from ..operators import vocabulary as VOC
from ..operators.sentiment import enrich_reviews
from ..session import ship_package

# Matrix entries of a file that one task fits, at 12 bytes each.
TASK_ENTRIES = 10_000_000
TOPIC_SCHEMA = "export_id long, record_no long, topic_id int, top_terms array<int>"


def _file_matrices(scored: DataFrame, stop_words: DataFrame, max_terms: int) -> tuple[DataFrame, DataFrame]:
    """Each file's vocabulary, and the TF-IDF rows of all its records; those without terms have empty ones."""
    tokens = VOC.with_topic_tokens(scored.select("export_id", "record_no", "text_clean"), stop_words)
    terms = VOC.with_terms(tokens).select("export_id", "record_no", F.explode("terms").alias("term"))
    counts = terms.groupBy("export_id", "record_no", "term").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    records = scored.groupBy("export_id").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("export_id", "term").agg(F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df"))
    frequent = Window.partitionBy("export_id").orderBy(F.desc("tf"), "term")
    kept = totals.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= max_terms)
    by_name = Window.partitionBy("export_id").orderBy("term")
    vocabulary = kept.join(records, "export_id").select(
        "export_id", "term", (F.row_number().over(by_name) - 1).cast("int").alias("term_id"), (F.log((F.col("records") + 1.0) / (F.col("df") + 1.0)) + 1.0).alias("idf")
    ).checkpoint(eager=True)
    entries = counts.join(vocabulary, ["export_id", "term"]).select("export_id", "record_no", "term_id", (F.col("n") * F.col("idf")).alias("w"))
    rows = entries.groupBy("export_id", "record_no").agg(F.array_sort(F.collect_list(F.struct("term_id", "w"))).alias("e"))
    every = scored.select("export_id", "record_no").join(rows, ["export_id", "record_no"], "left").withColumn("e", F.coalesce("e", F.array().cast("array<struct<term_id:int,w:double>>")))
    # Summed in the order of terms, so that a file's matrix is the same to the last bit in every run.
    norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda total, x: total + x["w"] * x["w"]))
    return vocabulary, every.withColumn("norm", norm).select(
        "export_id", "record_no", F.transform("e", lambda x: x["term_id"]).alias("term_ids"), F.transform("e", lambda x: x["w"] / F.col("norm")).alias("weights")
    )


def _top_terms(h: np.ndarray) -> list[list[int]]:
    """The heaviest terms of each topic, by falling weight and then by term."""
    rounded = np.round(h, TP.WEIGHT_DECIMALS)
    return [[int(j) for j in np.lexsort((np.arange(len(row)), -row))[: TP.TOP_TERMS] if row[j] > 0] for row in rounded]


def _fit_file(k: int):
    """Topics of one file's records, for a grouped run."""

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("record_no", kind="stable", ignore_index=True)
        sizes = frame["term_ids"].map(len).to_numpy()
        matrix = nmf.SparseRows(len(frame), np.repeat(np.arange(len(frame)), sizes), np.concatenate(frame["term_ids"]).astype(np.int64), np.concatenate(frame["weights"]))
        terms = int(matrix.cols.max(initial=-1)) + 1
        model = nmf.fit_topics(matrix, terms, min(k, matrix.n, terms))
        topics, top = nmf.largest_weights(model.h, matrix), _top_terms(model.h) or [[]]
        return pd.DataFrame({"export_id": frame["export_id"], "record_no": frame["record_no"], "topic_id": topics, "top_terms": [top[topic] for topic in topics]})

    return fit


def file_topics(matrices: DataFrame, k: int, task_entries: int = TASK_ENTRIES) -> DataFrame:
    """(export_id, record_no, topic_id, top_terms) of every record; k falls to a small file's records or terms."""
    ship_package(matrices.sparkSession)
    matrices = matrices.checkpoint(eager=True)
    large = matrices.groupBy("export_id").agg(F.count(F.lit(1)).alias("records"), F.sum(F.size("term_ids")).alias("entries"), F.max(F.array_max("term_ids")).alias("last")).where(F.col("entries") > task_entries).collect()
    small = matrices.where(~F.col("export_id").isin([r["export_id"] for r in large])) if large else matrices
    found = small.groupBy("export_id").applyInPandas(_fit_file(k), TOPIC_SCHEMA)
    for r in large:
        matrix = nmf.materialize(matrices.where(F.col("export_id") == r["export_id"]))
        terms = r["last"] + 1
        model = nmf.fit_topics(matrix, terms, min(k, r["records"], terms))
        top = F.array(*[F.array(*map(F.lit, ids)).cast("array<int>") for ids in _top_terms(model.h)])
        topics = nmf.dominant_topics(matrix, model.h, "record_no")
        found = found.unionByName(topics.select(F.lit(r["export_id"]).alias("export_id"), "record_no", "topic_id", top[F.col("topic_id")].alias("top_terms")))
    return found


def explore_files(rows: DataFrame, sentiment_words: DataFrame, stop_words: DataFrame, theme_keywords: DataFrame, k: int = 6,
                  max_terms: int = VOC.MAX_TERMS, task_entries: int = TASK_ENTRIES) -> DataFrame:
    """Themes of each file: reviews with text, shares of negative and positive records, and the worst quote.

    ``rows`` has export_id, record_no and review_text. Records without terms take the file's first topic; a
    file without any term has the one theme 'Other'.
    """
    scored = enrich_reviews(rows.select("export_id", "record_no", "review_text"), sentiment_words, clean_text).checkpoint(eager=True)
    vocabulary, matrices = _file_matrices(scored, stop_words, max_terms)
    topics = file_topics(matrices, k, task_entries).checkpoint(eager=True)

    # Ten terms at most for each topic of each file.
    top = topics.select("export_id", "topic_id", "top_terms").distinct().select("export_id", "topic_id", F.posexplode("top_terms").alias("place", "term_id"))
    terms = top.join(vocabulary.select("export_id", "term_id", "term"), ["export_id", "term_id"]).groupBy("export_id", "topic_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "term"))), lambda x: x["term"]).alias("terms")
    )
    labels = TP.label_term_lists(terms, theme_keywords, "interactive").select("export_id", "topic_id", "theme")
    placed = scored.join(topics.drop("top_terms"), ["export_id", "record_no"])
    themed = placed.join(labels, ["export_id", "topic_id"], "left").fillna(TP.OTHER, ["theme"])
    share = {label: F.avg((F.col("sentiment_label") == label).cast("double")) for label in ("negative", "positive")}
    worst = F.min_by(F.struct("review_text"), F.struct("sent_compound", "record_no"))
    return themed.groupBy("export_id", "theme").agg(
        F.count("review_text").alias("count"), share["negative"].alias("neg_share"), share["positive"].alias("pos_share"), worst["review_text"].alias("quote")
    )
