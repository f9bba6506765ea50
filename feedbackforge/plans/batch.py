"""The two end-to-end runs: the batch analysis and the interactive theme explorer.

Batch: load (primary input, else fallback) -> profile -> clean and score ->
six topics named by the batch hints -> per-theme summary -> write the enriched
table, theme summary, complaint terms and executive report -> return the
ranked summary. The scored and the enriched table are each saved once, and every output
reads only the columns that it needs.

Interactive: cleaned and scored reviews and the TF-IDF matrix are prepared once
and reused for each choice of k (4 to 10).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators import profile as P
from ..operators import report as R
from ..operators import terms as TM
from ..operators import themes as T
from ..operators import vocabulary as VOC
from ..operators.prompts import pack_prompts, summarize_groups
from ..operators.sentiment import enrich_reviews
from ..session import save_once
from ..sinks import files
from ..sources.csv_reviews import first_existing, load_reviews
from ..sources.tables import cloud_stop_words
from . import topic_model as TMOD

SUMMARY_COLUMNS = ("theme", "count", "avg_rating", "neg_share", "pos_share", "example")


def ranked_summary(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.desc("neg_share"), F.desc("count"), F.asc("theme")).select(*SUMMARY_COLUMNS)


def analyze_reviews(spark: SparkSession, inputs: list[str], sentiment_words: DataFrame, stop_words: DataFrame,
                    theme_keywords: DataFrame, theme_actions: DataFrame, out_dir: str, k: int = 6,
                    as_of: dt.datetime | None = None, complete: Callable[[str], str] | None = None,
                    prepare_requests: bool = False) -> DataFrame:
    """Run the whole batch analysis, write its outputs under ``out_dir``, return the ranked summary.

    ``complete`` is an optional language model; its summary of all feedback is written too, or the error
    if it fails. ``prepare_requests`` writes the requests for a model even when none is given.
    """
    reviews = load_reviews(spark, inputs, as_of)
    input_columns = reviews.columns
    # A Parquet feed arrives reduced to one row per review_id, hash-partitioned by it,
    # so the id is the row key. Supplied CSV ids may repeat or be missing, so a CSV
    # gets a generated key, fixed by saving the rows below.
    from_feed = not first_existing(spark, inputs).rstrip("/").endswith(".csv")
    key = F.col("review_id") if from_feed else F.monotonically_increasing_id()

    scored = enrich_reviews(reviews.withColumn("_key", key), sentiment_words, cleaner=clean_text)
    scored = save_once(VOC.with_topic_tokens(scored, stop_words, out="_tokens"), "scored_reviews")

    # A feed is profiled as it arrived, with all versions and repeats; a CSV as it was loaded.
    if from_feed:
        feed = spark.read.parquet(first_existing(spark, inputs))
        profile, preview = P.profile_reviews(feed), P.preview_reviews(feed)
    else:
        feed = scored
        profile = scored.agg(
            F.count(F.lit(1)).alias("review_count"),
            F.min("created_at").alias("first_date"),
            F.max("created_at").alias("last_date"),
            F.count_if(F.col("rating") >= 4).alias("high_ratings"),
            F.count_if(F.col("rating") <= 2).alias("low_ratings"),
            F.avg(F.char_length(F.coalesce(F.col("review_text"), F.lit("nan")))).alias("avg_text_length"),
        )
        preview = scored.orderBy("_key").limit(5).select(*input_columns)
    profile.write.mode("overwrite").json(f"{out_dir}/profile")
    P.rating_distribution(feed).write.mode("overwrite").json(f"{out_dir}/rating_distribution")
    preview.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out_dir}/preview")

    topic_inputs = TMOD.prepare_tokens(scored.select(F.col("_key").alias("review_id"), F.col("_tokens").alias("tokens")))
    fitted = TMOD.fit_and_label(topic_inputs, theme_keywords, k=k, variant="batch")
    enriched = TMOD.with_topics(scored, topic_inputs, fitted).select(
        *input_columns, "text_clean", "sent_compound", "sentiment_label", "topic_id", "theme"
    )
    enriched = save_once(enriched, "enriched_reviews")
    files.write_csv(enriched, f"{out_dir}/clean_reviews")

    summary = T.theme_summary(enriched).checkpoint(eager=True)
    files.write_csv(summary.orderBy("theme"), f"{out_dir}/theme_summary", single_file=True)

    negatives = enriched.where(F.col("sentiment_label") == "negative").select("text_clean")
    complaint = TM.negative_terms(TM.content_words(negatives, cloud_stop_words(stop_words)))
    complaint.write.mode("overwrite").parquet(f"{out_dir}/negative_terms")
    negatives.agg(F.count(F.lit(1)).alias("reviews")).write.mode("overwrite").json(f"{out_dir}/negative_terms_reviews")

    ranked = T.rank_themes(summary)
    report = R.executive_summary(
        R.overall_sentiment(enriched), T.top_issues(ranked), summary, T.quick_wins(ranked),
        T.recommend_actions(summary, theme_actions),
    )
    files.write_lines(report, f"{out_dir}/executive_summary")
    texts = scored.select(F.lit("all").alias("group"), F.col("_key").alias("id"), F.col("review_text").alias("text"))
    if prepare_requests:
        pack_prompts(texts).select("batch_id", "review_ids", "chars", "prompt").write.mode("overwrite").parquet(f"{out_dir}/model_requests")
    if complete:
        try:
            summarize_groups(texts, complete).select("summary", "error").write.mode("overwrite").json(f"{out_dir}/model_summary")
        except PySparkException as failure:  # a model that executors can't even load; all other outputs are written
            failed = spark.createDataFrame([(None, str(failure))], "summary string, error string")
            failed.write.mode("overwrite").json(f"{out_dir}/model_summary")
    return ranked_summary(summary)


@dataclass
class ThemeExplorer:
    """Scored reviews and the TF-IDF matrix, prepared once, explored for any k."""

    scored: DataFrame
    inputs: TMOD.TopicInputs
    theme_keywords: DataFrame

    @classmethod
    def prepare(cls, reviews: DataFrame, sentiment_words: DataFrame, stop_words: DataFrame,
                theme_keywords: DataFrame, cleaner=clean_text) -> "ThemeExplorer":
        scored = VOC.with_topic_tokens(enrich_reviews(reviews, sentiment_words, cleaner), stop_words, out="_tokens")
        scored = save_once(scored, "scored_reviews")
        inputs = TMOD.prepare_tokens(scored.select("review_id", F.col("_tokens").alias("tokens")))
        return cls(scored, inputs, theme_keywords)

    def explore(self, k: int = 6) -> DataFrame:
        """Ranked interactive KPIs with the worst quote per theme, for ``k`` topics (4 to 10)."""
        if not 4 <= k <= 10:
            raise ValueError("k must be between 4 and 10")
        fitted = TMOD.fit_and_label(self.inputs, self.theme_keywords, k=k, variant="interactive")
        themed = TMOD.with_topics(self.scored, self.inputs, fitted)
        kpis = T.theme_kpis_interactive(themed)
        quotes = T.worst_quotes(themed).select("theme", F.col("review_text").alias("quote"))
        return kpis.join(quotes, "theme", "left").orderBy(
            F.desc("neg_share"), F.desc("count"), F.asc("theme")
        ).select("theme", "count", "neg_share", "pos_share", "quote")
