"""Find the reviews that best match questions in plain words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..session import save_once
from . import vocabulary as VOC


def _tokens(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    return VOC.with_topic_tokens(texts, stop_words).select("review_id", "tokens")


def _ordered_sum(values: Column) -> Column:
    """Sum of collected numbers from the smallest on, so that equal texts get equal sums."""
    return F.aggregate(F.array_sort(F.collect_list(values)), F.lit(0.0), lambda total, x: total + x)


def search_reviews(cleaned: DataFrame, stop_words: DataFrame, questions: list[str], m: int = 20) -> DataFrame:
    """The ``m`` reviews most similar to each question, by the cosine of their TF-IDF vectors.

    Takes (review_id, review_text, text_clean). Every term of the reviews counts. Ties go to the lower review_id.
    A question whose terms no review has finds nothing.
    """
    spark = cleaned.sparkSession
    asked = spark.createDataFrame(list(enumerate(questions, 1)), "review_id long, text string").withColumn("text_clean", clean_text(F.col("text")))
    asked = VOC.review_term_counts(_tokens(asked, stop_words)).select("review_id", F.inline("counts")).collect()
    wanted = sorted({x["term"] for x in asked})

    tokens = save_once(_tokens(cleaned, stop_words), "review_tokens")
    reviews, counts = tokens.count(), VOC.review_term_counts(tokens)
    per_term = counts.select(F.explode_outer("counts.term").alias("term")).where(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = per_term.select("term", VOC.smoothed_idf(F.col("df"), reviews).alias("idf")).checkpoint()
    known = {x["term"]: x["idf"] for x in idf.where(F.col("term").isin(wanted)).collect()}
    weights = [(x["review_id"], x["term"], x["n"] * known[x["term"]]) for x in asked if x["term"] in known]
    lengths = {n: math.sqrt(math.fsum(w * w for k, _, w in weights if k == n)) for n, _, _ in weights}
    vectors = spark.createDataFrame([(n, term, w / lengths[n]) for n, term, w in weights], "question_no int, term string, share double")

    # Only reviews with a term of some question need their whole vector.
    hits = counts.where(F.arrays_overlap("counts.term", F.lit(sorted(known)))) if known else counts.limit(0)
    weighted = hits.select("review_id", F.inline("counts")).join(idf, "term").select("review_id", "term", (F.col("n") * F.col("idf")).alias("w"))
    of_question = F.collect_list(F.when(F.col("term").isin(sorted(known)), F.struct("term", "w")))
    vector = weighted.groupBy("review_id").agg(F.sqrt(_ordered_sum(F.col("w") * F.col("w"))).alias("length"), of_question.alias("found"))
    matches = vector.select("review_id", "length", F.inline("found")).join(F.broadcast(vectors), "term")
    scores = matches.groupBy("question_no", "review_id").agg(F.round(_ordered_sum(F.col("w") / F.col("length") * F.col("share")), 6).alias("score"))
    best = Window.partitionBy("question_no").orderBy(F.desc("score"), "review_id")
    top = scores.where(F.col("score") > 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= m)
    return cleaned.select("review_id", "review_text").join(F.broadcast(top), "review_id").select("question_no", "rank", "review_id", "score", "review_text")
