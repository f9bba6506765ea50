"""Reviews sentence by sentence: what each sentence is about, and what complaints cost in stars.

A long review often praises one thing and complains about another. Here every sentence gets a theme and a
sentiment label of its own, by the rules that whole reviews follow.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_sentences
from .sentiment import label_column, with_sentiment
from .themes import with_keyword_theme


def label_sentences(reviews: DataFrame, lexicon: DataFrame, theme_keywords: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sentence: review_id, ``keep``, text_clean, sentiment_label and theme.

    A review without sentences keeps one row with null text_clean, which is neutral.
    """
    each = reviews.select("review_id", *keep, F.explode_outer(clean_sentences(F.col("review_text"))).alias("text_clean"))
    labelled = with_sentiment(each, lexicon).withColumn("sentiment_label", label_column(F.col("sent_compound")))
    return with_keyword_theme(labelled, theme_keywords).select("review_id", *keep, "text_clean", "sentiment_label", "theme")


def analyze_sentences(themed: DataFrame, lexicon: DataFrame, theme_keywords: DataFrame) -> DataFrame:
    """Sentences, reviews and sentiment shares of each theme, from reviews with their own theme and label.

    hidden_complaints counts the reviews that complain about the theme in a sentence but, taken as a whole,
    belong to another theme or aren't negative.
    """
    whole = themed.select("review_id", "review_text", F.col("theme").alias("whole_theme"), F.col("sentiment_label").alias("whole_label"))
    sentences = label_sentences(whole, lexicon, theme_keywords, ("whole_theme", "whole_label")).where(F.col("text_clean").isNotNull())
    negative = F.col("sentiment_label") == "negative"
    hidden = negative & ((F.col("whole_theme") != F.col("theme")) | (F.col("whole_label") != "negative"))
    # Reviews are already dealt by review_id, so this step needs no shuffle; the next one sends a row per task and theme.
    per_review = sentences.groupBy("review_id", "theme").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(negative).alias("negative"),
        F.count_if(F.col("sentiment_label") == "positive").alias("positive"), F.max(hidden.cast("long")).alias("hidden"),
    )
    totals = per_review.groupBy("theme").agg(F.count(F.lit(1)).alias("reviews"), *(F.sum(x).alias(x) for x in ("n", "negative", "positive", "hidden")))
    return totals.select(
        "theme", F.col("n").alias("sentences"), "reviews", (F.col("negative") / F.col("n")).alias("neg_share"),
        (F.col("positive") / F.col("n")).alias("pos_share"), F.col("hidden").alias("hidden_complaints"),
    )


IMPACT_SCHEMA = "theme string, reviews bigint, avg_rating double, effect double"


def theme_rating_impact(reviews: DataFrame, lexicon: DataFrame, theme_keywords: DataFrame) -> DataFrame:
    """Stars that a complaint about each theme costs when complaints about other themes are accounted for.

    A least-squares fit of the ratings to a base and an effect for every theme that a review complains about.
    Reviews without a rating are left out. Effects are null if the reviews don't tell them apart.
    """
    rated = reviews.where(F.col("rating").isNotNull())
    complained = F.collect_set(F.when(F.col("sentiment_label") == "negative", F.col("theme")))
    per_review = label_sentences(rated, lexicon, theme_keywords, ("rating",)).groupBy("review_id").agg(F.first("rating").alias("rating"), complained.alias("themes"))
    # Null stands for the base, which every review has. There are only as many sums as pairs of themes.
    terms = F.concat(F.array(F.lit(None).cast("string")), F.col("themes"))
    pairs = per_review.select("rating", terms.alias("terms")).select("rating", "terms", F.explode("terms").alias("a")).select("rating", "a", F.explode("terms").alias("b"))
    sums = {(x["a"], x["b"]): (x["n"], x["stars"]) for x in pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")).collect()}
    themes = sorted({a for a, _ in sums if a is not None})
    order = [None, *themes]
    effects = solve([[sums.get((a, b), (0, 0.0))[0] for b in order] for a in order], [sums[a, None][1] for a in order]) if sums else None
    rows = [(x, sums[x, None][0], sums[x, None][1] / sums[x, None][0], effects[n] if effects else None) for n, x in enumerate(themes, 1)]
    return reviews.sparkSession.createDataFrame(rows, IMPACT_SCHEMA)


def solve(matrix: list[list[int]], right: list[float]) -> list[float] | None:
    """Solution of a small system of linear equations, or None if it has several. Fractions make the answer exact."""
    rows = [[Fraction(x) for x in (*row, total)] for row, total in zip(matrix, right, strict=True)]
    for n in range(len(rows)):
        pivot = next((k for k in range(n, len(rows)) if rows[k][n]), None)
        if pivot is None:
            return None
        rows[n], rows[pivot] = rows[pivot], rows[n]
        rows[n] = [x / rows[n][n] for x in rows[n]]
        for k in range(len(rows)):
            if k != n and rows[k][n]:
                rows[k] = [x - rows[k][n] * y for x, y in zip(rows[k], rows[n], strict=True)]
    return [float(row[-1]) for row in rows]
