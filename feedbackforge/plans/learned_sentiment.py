"""Sentiment learned from star ratings: a logistic regression over the TF-IDF vectors of the reviews.

A saved model is a folder with ``terms`` (each term's inverse document frequency and coefficient), ``constant`` and
``stop_words``; later reviews are scored from these files alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..operators import vocabulary as VOC
from ..session import save_once, work_path
from .topic_model import review_terms

#: Weight of the squared coefficients beside the mean loss.
PENALTY = 0.00005
#: One in so many examples is left out of the fit that measures accuracy.
HELD_OUT = 5


def learn_weights(examples: DataFrame, terms: int, tolerance: float = 1e-11) -> np.ndarray:
    """The coefficients, and the constant as the last, with the smallest penalised loss over (entries, y).

    All are 0 without examples.
    """
    numbers = F.concat(F.transform("entries", lambda e: e["term_id"]), F.array(F.lit(terms)))
    weights = F.concat(F.transform("entries", lambda e: e["weight"]), F.array(F.lit(1.0)))

    def example(sign: float, label: Column) -> Column:
        vector = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(terms + 1).alias("size"), numbers.alias("indices"), F.transform(weights, lambda w: w * sign).alias("values"))
        return F.struct(vector.alias("features"), label.cast("double").alias("label"))

    # The constant is penalised like the coefficients, so it is a feature; but the fit ignores features that never
    # vary. An example and its mirror image have the same loss, and with both of them the constant varies.
    both = F.array(example(1.0, F.col("y")), example(-1.0, 1 - F.col("y")))
    path = work_path(examples.sparkSession, "rated_examples")
    examples.select(F.inline(both)).write.parquet(path)
    # Sparse vectors are stored as such structs.
    rows = examples.sparkSession.read.schema(StructType([StructField("features", VectorUDT()), StructField("label", DoubleType())])).parquet(path)
    if rows.isEmpty():
        return np.zeros(terms + 1)
    fit = LogisticRegression(fitIntercept=False, standardization=False, regParam=2 * PENALTY, maxIter=2000, tol=tolerance).fit(rows)
    return fit.coefficients.toArray()


def save_weights(weights: np.ndarray, vocabulary: DataFrame, stop_words: DataFrame, path: str) -> None:
    spark = vocabulary.sparkSession
    *coefficients, constant = weights.tolist()
    numbered = spark.createDataFrame(list(enumerate(coefficients)), "term_id int, coefficient double")
    vocabulary.select("term_id", "term", "idf").join(numbered, "term_id").write.parquet(f"{path}/terms")
    spark.createDataFrame([(constant,)], "constant double").write.parquet(f"{path}/constant")
    stop_words.select("word", "list_name").write.parquet(f"{path}/stop_words")


def negative_probabilities(cleaned: DataFrame, path: str) -> DataFrame:
    """(review_id, neg_probability) of reviews with ``text_clean``, by the model saved at ``path``."""
    spark = cleaned.sparkSession
    terms = spark.read.schema("term_id int, term string, idf double, coefficient double").parquet(f"{path}/terms")
    stop_words = spark.read.schema("word string, list_name string").parquet(f"{path}/stop_words")
    constant = spark.read.parquet(f"{path}/constant").first()["constant"]
    rows = VOC.tfidf_rows(VOC.review_term_counts(review_terms(cleaned, stop_words)), terms)
    # The terms are at most as many as the vocabulary may have, and numbered from 0.
    coefficients = [r["coefficient"] for r in terms.select("term_id", "coefficient").orderBy("term_id").collect()]
    return rows.select("review_id", _probability(coefficients, constant).alias("neg_probability"))


def _probability(coefficients: list[float], constant: float) -> Column:
    """Probability of being negative that a model gives the review with these ``entries``."""
    known = F.lit(coefficients).cast("array<double>")
    score = F.aggregate("entries", F.lit(constant), lambda total, e: total + e["weight"] * F.get(known, e["term_id"]))
    return 1 / (1 + F.exp(-score))


def learn_sentiment(scored: DataFrame, stop_words: DataFrame, model: str, report: str) -> DataFrame:
    """Learn from ratings, save the model and its accuracy, and return every review's probability of being negative.

    Reviews rated 2 or less are negative examples and those rated 4 or more are others. ``report`` gets one
    row: for examples left out of a fit, their number and the accuracy of the learned model and of the lexicon's labels.
    """
    scored = save_once(scored.select("review_id", "rating", "text_clean", "sentiment_label"), "scored_reviews")
    vocabulary = VOC.build_vocabulary(VOC.review_term_counts(review_terms(scored, stop_words)), scored.count()).checkpoint()
    size = vocabulary.count()
    rated = F.when(F.col("rating") <= 2, 1).when(F.col("rating") >= 4, 0)
    # Equal texts are left out together.
    left_out = F.pmod(F.xxhash64("text_clean"), F.lit(HELD_OUT)) == 0
    # What is known of an example stays beside its terms, so that its vector needs no join.
    known = F.struct(rated.alias("y"), "sentiment_label", left_out.alias("left_out")).alias("example")
    terms = review_terms(scored.where(rated.isNotNull()).withColumn("example", known), stop_words, keep=("example",))
    vectors = VOC.tfidf_rows(VOC.review_term_counts(terms, "example"), vocabulary, "example")
    numbers = F.transform("entries", lambda e: F.struct(e["term_id"].alias("term_id"), e["weight"].alias("weight")))
    examples = save_once(vectors.select("example.*", numbers.alias("entries")), "examples")

    trial = f"{model}/trial"
    # Accuracy needs no more than rough weights.
    weights = learn_weights(examples.where("not left_out"), size, tolerance=1e-6)
    save_weights(weights, vocabulary, stop_words, trial)
    *coefficients, constant = weights.tolist()
    judged = examples.where("left_out").withColumn("neg_probability", _probability(coefficients, constant))
    judged.agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg(((F.col("neg_probability") > 0.5) == (F.col("y") == 1)).cast("double")).alias("learned_accuracy"),
        F.avg(((F.col("sentiment_label") == "negative") == (F.col("y") == 1)).cast("double")).alias("lexicon_accuracy"),
    ).write.parquet(report)

    save_weights(learn_weights(examples, size), vocabulary, stop_words, f"{model}/final")
    return negative_probabilities(scored, f"{model}/final")
