"""What the hint and lexicon tables miss, and which complaints are new.

All of these count reviews that contain a word or keyword. Each review sends a word at most once, and
counts are partly summed before every shuffle, so that frequent words cost no task more than rare ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_text, clean_text_loose, is_digits
from ..sources.tables import DIMENSION_ROW_LIMIT, bounded_rows
from .sentiment import enrich_reviews, label_column, with_sentiment
from .terms import content_words, fold_plurals, word_counts
from .themes import OTHER, substrings, with_keyword_theme
from .vocabulary import MAX_TERMS, review_term_counts, with_topic_tokens


def _contained_keywords(texts: DataFrame, hints: DataFrame, inline_limit: int) -> DataFrame:
    """(variant, keywords): for each text and variant, the keywords that the text contains."""
    rows = bounded_rows(hints, inline_limit)
    if rows is None:
        keyed = texts.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
        pieces = keyed.select("_row", F.explode(substrings(F.col("text_clean"), hints)).alias("keyword"))
        return pieces.join(hints, "keyword").groupBy("_row", "variant").agg(F.collect_set("keyword").alias("keywords")).drop("_row")
    found = []
    for variant in sorted({row.variant for row in rows}):
        words = F.array(*(F.lit(row.keyword) for row in rows if row.variant == variant))
        found.append(F.struct(F.lit(variant).alias("variant"), F.filter(words, lambda word: F.contains("text_clean", word)).alias("keywords")))
    return texts.select(F.inline(F.array(*found))) if found else texts.select(F.lit("").alias("variant"), F.array().cast("array<string>").alias("keywords"))


def theme_keyword_coverage(cleaned: DataFrame, theme_keywords: DataFrame, inline_limit: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """For every keyword of both hint lists, the reviews that contain it and those that contain no other of its list."""
    hints = theme_keywords.where("keyword is not null and variant is not null").groupBy("variant", "keyword").agg(F.min("theme").alias("theme"))
    contained = _contained_keywords(cleaned.select("text_clean"), hints.select("variant", "keyword"), inline_limit)
    counts = (
        contained.select("variant", (F.size("keywords") == 1).alias("sole"), F.explode("keywords").alias("keyword"))
        .groupBy("variant", "keyword")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("sole").alias("sole_reviews"))
    )
    return hints.join(counts, ["variant", "keyword"], "left").select(
        "variant", "keyword", "theme", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("reviews", "sole_reviews"))
    )


def suggest_sentiment_words(cleaned: DataFrame, lexicon: DataFrame, stop_words: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Words that the lexicon lacks, with the mean rating of the reviews that use them."""
    rated = cleaned.where("rating is not null").select("rating", "text_clean")
    mean = rated.agg(F.avg("rating")).first()[0]
    words = with_topic_tokens(rated, stop_words).select("rating", F.explode(F.array_distinct("tokens")).alias("term"))
    common = words.groupBy("term").agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating")).where(F.col("reviews") >= min_reviews)
    unknown = common.where(~is_digits(F.col("term"))).join(lexicon.select("term"), "term", "left_anti")
    return unknown.withColumn("rating_lift", F.col("avg_rating") - F.lit(mean).cast("double"))


def suggest_theme_keywords(cleaned: DataFrame, stop_words: DataFrame, theme_keywords: DataFrame, variant: str = "batch", max_terms: int = MAX_TERMS) -> DataFrame:
    """Frequent terms of the reviews in which no keyword of the hint list occurs."""
    themed = with_keyword_theme(cleaned.select("review_id", "text_clean"), theme_keywords, variant)
    tokens = with_topic_tokens(themed, stop_words).select((F.col("theme") == OTHER).alias("uncovered"), "tokens")
    each = review_term_counts(tokens, "uncovered").select("uncovered", F.inline_outer("counts")).where(F.col("term").isNotNull())
    per_term = each.groupBy("term").agg(F.sum("n").alias("times"), F.count(F.lit(1)).alias("reviews"), F.count_if("uncovered").alias("uncovered_reviews"))
    vocabulary = per_term.orderBy(F.desc("times"), "term").limit(max_terms)
    return vocabulary.where("uncovered_reviews > 0").select("term", "reviews", "uncovered_reviews", (F.col("uncovered_reviews") / F.col("reviews")).alias("uncovered_share"))


def compare_batch_and_interactive(typed: DataFrame, lexicon: DataFrame, theme_keywords: DataFrame) -> DataFrame:
    """How many reviews have each pair of themes in the batch report and in the interactive view, and how many change their label."""
    batch = with_keyword_theme(enrich_reviews(typed.select("review_text"), lexicon, cleaner=clean_text), theme_keywords, "batch")
    loose = batch.select(F.col("theme").alias("batch_theme"), F.col("sentiment_label").alias("batch_label"), clean_text_loose(F.col("review_text")).alias("text_loose"))
    both = with_keyword_theme(loose, theme_keywords, "interactive", text_col="text_loose").withColumn("words", F.regexp_replace("text_loose", " +", " "))
    scored = with_sentiment(both, lexicon, text_col="words", out_col="score")
    return scored.groupBy("batch_theme", F.col("theme").alias("interactive_theme")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(label_column(F.col("score")) != F.col("batch_label")).alias("label_changed")
    )


def _without_s(word: Column) -> Column:
    return F.substring(word, F.lit(1), F.char_length(word) - 1)


def emerging_complaints(negative: DataFrame, stop_words: DataFrame, top: int = 20) -> DataFrame:
    """Words whose share of a month's negative reviews grew most since the month before.

    negative has the columns created_at and text_clean. A plural counts as its singular if that occurs in
    any negative review, and a review with both counts once.
    """
    placed = content_words(negative.select(F.trunc("created_at", "month").alias("month"), "text_clean"), stop_words)
    placed = placed.select("month", "words").checkpoint(eager=True)
    folds = fold_plurals(word_counts(placed)).select("word", "target")
    words = F.array_distinct("words")
    plurals = F.filter(words, lambda word: word.endswith("s") & ~word.endswith("ss"))
    # Plurals whose singular the same review lacks: only these add a review to the singular.
    alone = F.transform(F.array_except(F.transform(plurals, _without_s), words), lambda word: F.struct(F.concat(word, F.lit("s")).alias("word"), F.lit(True).alias("alone")))
    every = F.transform(words, lambda word: F.struct(word.alias("word"), F.lit(False).alias("alone")))
    dated = placed.where("month is not null")
    counts = (
        dated.select("month", F.inline(F.concat(every, alone)))
        .groupBy("month", "word")
        .agg(F.count_if(~F.col("alone")).alias("all"), F.count_if("alone").alias("alone"))
        .join(folds, "word")
        .groupBy("month", F.col("target").alias("term"))
        .agg(F.sum(F.when(F.col("word") == F.col("target"), F.col("all")).otherwise(F.col("alone"))).alias("reviews"))
    )
    months = dated.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    shares = counts.join(months, "month").select("month", "term", "reviews", (F.col("reviews") / F.col("total")).alias("share")).checkpoint(eager=True)
    following = F.add_months("month", 1).alias("month")
    previous = shares.select(following, "term", F.col("share").alias("previous_share"))
    rises = (
        shares.join(months.select(following), "month")
        .join(previous, ["month", "term"], "left")
        .withColumn("previous_share", F.coalesce("previous_share", F.lit(0.0)))
        .withColumn("rise", F.round(F.col("share") - F.col("previous_share"), 6))
        .where("rise > 0")
    )
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("rise"), "term"))
    return rises.withColumn("rank", rank).where(F.col("rank") <= top).select("month", "rank", "term", "reviews", "share", "previous_share", "rise")
