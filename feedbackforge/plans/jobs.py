"""Runnable jobs: each takes a session and the folder holding the feed's tables.

Every function returns a DataFrame (lazy unless the job must write first) with
the columns its job promises. They read the whole tables; nothing is sampled
or capped except where a limit is the job itself (previews, top-k reports).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text, clean_text_loose
from ..operators import gaps as GAPS
from ..operators import history as HISTORY
from ..operators import languages as LANG
from ..operators import patterns as PATTERNS
from ..operators import profile as P
from ..operators import report as R
from ..operators import themes as T
from ..operators import nmf as NMF
from ..operators import prompts as PROMPTS
from ..operators import search as SEARCH
from ..operators import sentences as SENTENCES
from ..operators import terms as TM
from ..operators import topics as TP
from ..operators import trends as TR
from ..operators import vocabulary as VOC
from ..operators.normalize import normalize_reviews as _normalize
from ..operators.normalize import require_review_text, typed_reviews
from ..operators.sentiment import enrich_reviews
from ..session import save_once, work_path
from ..sinks import files as FILES
from ..sinks.keyed_table import read_keyed_table, upsert_latest
from ..sources import exports as EXPORTS
from ..sources import feed as FEED
from ..sources.tables import cloud_stop_words
from ..streaming import export_streams as EXPORT_STREAMS
from ..streaming import feed_streams as STREAMS
from . import audit as AUDIT
from . import batch as BATCH
from . import learned_sentiment as LEARNED
from . import saved_topics as SAVED
from . import topic_model as TMOD
from . import uploads as UPLOADS
from .inputs import FeedbackTables

SCORED_COLUMNS = ("review_id", "created_at", "rating", "review_text", "text_clean", "sent_compound", "sentiment_label")


# ---------------------------------------------------------------- feed and loader

def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole feed into a fresh keyed table, quarantine keyless rows, return the table."""
    t = FeedbackTables(spark, folder)
    table = work_path(spark, "current_reviews")
    quarantine = work_path(spark, "current_reviews_quarantine")
    FEED.keyless_rows(t.reviews).write.mode("overwrite").parquet(quarantine)
    upsert_latest(spark, table, t.reviews)
    return read_keyed_table(spark, table, like=t.reviews)


def drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return FEED.drop_redeliveries(FeedbackTables(spark, folder).reviews)


def normalize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    require_review_text(t.reviews)
    return _normalize(t.current())


def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return t.typed_current().select("review_id", clean_text(F.col("review_text")).alias("text_clean"))


def clean_review_text_loose(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return t.typed_current().select("review_id", clean_text_loose(F.col("review_text")).alias("text_clean"))


# ---------------------------------------------------------------- profile

def parse_review_dates(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_review_dates(FeedbackTables(spark, folder).reviews)


def profile_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_reviews(FeedbackTables(spark, folder).reviews)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.rating_distribution(FeedbackTables(spark, folder).reviews)


def preview_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return P.preview_reviews(FeedbackTables(spark, folder).reviews)


def review_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Write the failing rows with their check names, then count failures per check."""
    quarantine_path = work_path(spark, "feed_quality_quarantine")
    P.quality_quarantine(P.quality_flags(FeedbackTables(spark, folder).reviews)).write.mode("overwrite").parquet(
        quarantine_path
    )
    written = spark.read.parquet(quarantine_path)
    totals = written.agg(*[F.count_if(F.array_contains("checks", c)).alias(c) for c in P.QUALITY_CHECKS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in P.QUALITY_CHECKS)
    return totals.select(F.expr(f"stack({len(P.QUALITY_CHECKS)}, {pairs}) AS (check, rows)"))


def review_versions(spark: SparkSession, folder: str) -> DataFrame:
    return P.review_versions(FeedbackTables(spark, folder).reviews)


# ---------------------------------------------------------------- sentiment

def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return FeedbackTables(spark, folder).scored_current().select("review_id", "sent_compound")


def label_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return FeedbackTables(spark, folder).scored_current().select("review_id", "sent_compound", "sentiment_label")


def score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Score the current reviews, write them as a CSV folder and return them."""
    scored = FeedbackTables(spark, folder).scored_current().select(*SCORED_COLUMNS).checkpoint(eager=True)
    FILES.write_csv(scored, work_path(spark, "scored_reviews"))
    return scored


def negative_reviews(spark: SparkSession, folder: str) -> DataFrame:
    scored = FeedbackTables(spark, folder).scored_current()
    return scored.where(F.col("sentiment_label") == "negative").select("review_id", "text_clean")


def overall_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return R.overall_sentiment(FeedbackTables(spark, folder).scored_current())


def rating_sentiment_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return TR.rating_sentiment_agreement(FeedbackTables(spark, folder).scored_current())


def monthly_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.monthly_sentiment_trend(FeedbackTables(spark, folder).scored_current())


def product_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return TR.product_sentiment(FeedbackTables(spark, folder).scored_current())


def sentiment_by_app_version(spark: SparkSession, folder: str) -> DataFrame:
    return TR.sentiment_by_app_version(FeedbackTables(spark, folder).scored_current())


def sentiment_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return TR.sentiment_by_source(FeedbackTables(spark, folder).scored_current())


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return TR.approx_sentiment_quantiles(FeedbackTables(spark, folder).scored_current())


def approx_distinct_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return TR.approx_distinct_reviews(FeedbackTables(spark, folder).reviews)


def review_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Scripts and languages of the current reviews of each source and of the reviews of other markets."""
    t = FeedbackTables(spark, folder)
    feeds = [t.current().withColumn("feed", F.col("source")), t.table("market_reviews").withColumn("feed", F.col("market"))]
    return LANG.language_mix(feeds, t.table("language_words"))


# ---------------------------------------------------------------- keyword themes

def keyword_theme_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return T.keyword_theme_reviews(t.cleaned_current(), t.theme_keywords)


def theme_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return T.theme_kpis(FeedbackTables(spark, folder).themed_current())


def theme_kpis_interactive(spark: SparkSession, folder: str) -> DataFrame:
    return T.theme_kpis_interactive(FeedbackTables(spark, folder).themed_current("interactive"))


def theme_examples(spark: SparkSession, folder: str) -> DataFrame:
    return T.theme_examples(FeedbackTables(spark, folder).themed_current())


def worst_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return T.worst_quotes(FeedbackTables(spark, folder).themed_current("interactive")).orderBy("score", "theme")


def theme_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the themes, write the summary as one CSV file in theme order and return it."""
    summary = T.theme_summary(FeedbackTables(spark, folder).themed_current()).checkpoint(eager=True)
    FILES.write_csv(summary.orderBy("theme"), work_path(spark, "theme_summary"), single_file=True)
    return summary


def rank_themes(spark: SparkSession, folder: str) -> DataFrame:
    ranked = T.rank_themes(T.theme_summary(FeedbackTables(spark, folder).themed_current()))
    return ranked.select("rank", "theme", "count", "neg_share", "pos_share").orderBy("rank")


def top_issues(spark: SparkSession, folder: str) -> DataFrame:
    return T.top_issues(T.rank_themes(T.theme_summary(FeedbackTables(spark, folder).themed_current())))


def quick_wins(spark: SparkSession, folder: str) -> DataFrame:
    return T.quick_wins(T.rank_themes(T.theme_summary(FeedbackTables(spark, folder).themed_current())))


def recommend_actions(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return T.recommend_actions(T.theme_summary(t.themed_current()), t.theme_actions)


def _report_from_themed(themed: DataFrame, scored: DataFrame, theme_actions: DataFrame) -> DataFrame:
    summary = T.theme_summary(themed).checkpoint(eager=True)
    ranked = T.rank_themes(summary)
    return R.executive_summary(
        R.overall_sentiment(scored),
        T.top_issues(ranked),
        summary,
        T.quick_wins(ranked),
        T.recommend_actions(summary, theme_actions),
    )


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report as one text file and return its lines."""
    t = FeedbackTables(spark, folder)
    # Only what the report needs, scored once for the totals and the themes.
    themed = t.themed_current().select("review_id", "rating", "review_text", "sent_compound", "sentiment_label", "theme").checkpoint(eager=True)
    report = _report_from_themed(themed, themed, t.theme_actions).checkpoint(eager=True)
    FILES.write_lines(report, work_path(spark, "executive_summary"))
    return report


def theme_summary_by_product(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import Window

    kpis = T.theme_kpis(FeedbackTables(spark, folder).themed_current(), by=("product_id", "theme"))
    # At most one row per (product, theme): the window ranks a few rows per product.
    w = Window.partitionBy("product_id").orderBy(F.desc("neg_share"), F.desc("count"), F.asc("theme"))
    return kpis.withColumn("rank", F.row_number().over(w).cast("int"))


def monthly_theme_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.monthly_theme_trend(FeedbackTables(spark, folder).themed_current())


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Theme figures of every past month-end report, from the review versions received by then."""
    t = FeedbackTables(spark, folder)

    def with_themes(versions: DataFrame) -> DataFrame:
        return T.with_keyword_theme(enrich_reviews(typed_reviews(versions), t.sentiment_words), t.theme_keywords)

    return HISTORY.report_history(t.reviews, with_themes)


# ---------------------------------------------------------------- single sentences

def analyze_sentences(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return SENTENCES.analyze_sentences(t.themed_current(), t.sentiment_words, t.theme_keywords)


def theme_rating_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return SENTENCES.theme_rating_impact(t.typed_current(), t.sentiment_words, t.theme_keywords)


def complaint_patterns(spark: SparkSession, folder: str, least: int = 10, one_in: int = 200) -> DataFrame:
    """Word sets that recur in at least ``least`` negative sentences and in one of ``one_in`` of them."""
    t = FeedbackTables(spark, folder)
    sentences = SENTENCES.label_sentences(t.typed_current(), t.sentiment_words, t.theme_keywords).where("text_clean is not null and sentiment_label = 'negative'")
    negative = VOC.with_topic_tokens(sentences, t.stop_words).select("review_id", "tokens").checkpoint()
    return PATTERNS.closed_word_sets(negative, max(least, -(-negative.count() // one_in)))


# ---------------------------------------------------------------- search and learned sentiment

QUESTIONS = ("The app crashes after the last update", "Charged again after I cancelled", "I would like a dark mode")


def search_reviews(spark: SparkSession, folder: str, questions: tuple[str, ...] = QUESTIONS, m: int = 20) -> DataFrame:
    """The reviews that best match each question."""
    t = FeedbackTables(spark, folder)
    return SEARCH.search_reviews(t.cleaned_current(), t.stop_words, list(questions), m)


def learn_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from star ratings which reviews are negative; saves the model and how it compares with the lexicon."""
    t = FeedbackTables(spark, folder)
    return LEARNED.learn_sentiment(t.scored_current(), t.stop_words, work_path(spark, "learned_sentiment"), work_path(spark, "learned_sentiment_accuracy"))


# ---------------------------------------------------------------- complaint terms

def _negative_texts(t: FeedbackTables, extra: tuple[str, ...] = ()) -> DataFrame:
    scored = t.scored_current()
    return scored.where(F.col("sentiment_label") == "negative").select("review_id", *extra, "text_clean")


def negative_terms(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return TM.negative_terms(TM.content_words(_negative_texts(t), cloud_stop_words(t.stop_words)))


def negative_phrases(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return TM.negative_phrases(_negative_texts(t), cloud_stop_words(t.stop_words))


def complaint_terms_by_theme(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    themed = t.themed_current()
    negatives = themed.where(F.col("sentiment_label") == "negative").select("review_id", "theme", "text_clean")
    words = TM.content_words(negatives, cloud_stop_words(t.stop_words))
    per_theme = TM.negative_terms(words, by=("theme",))
    return TM.top_terms_per_group(per_theme, "theme", 20)


def approx_top_negative_terms(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    words = TM.content_words(_negative_texts(t), cloud_stop_words(t.stop_words)).select("words")
    return TM.approx_top_terms(words, m=200, eps=1e-4, fold=True).select(
        "term", F.col("est").alias("est_count")
    )


def emerging_complaints(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return GAPS.emerging_complaints(_negative_texts(t, ("created_at",)), cloud_stop_words(t.stop_words))


# ---------------------------------------------------------------- gaps in the hint and lexicon tables

def theme_keyword_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return GAPS.theme_keyword_coverage(t.cleaned_current(), t.theme_keywords)


def suggest_theme_keywords(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return GAPS.suggest_theme_keywords(t.cleaned_current(), t.stop_words, t.theme_keywords)


def suggest_sentiment_words(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return GAPS.suggest_sentiment_words(t.cleaned_current(), t.sentiment_words, t.stop_words)


def compare_batch_and_interactive(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return GAPS.compare_batch_and_interactive(t.typed_current(), t.sentiment_words, t.theme_keywords)


# ---------------------------------------------------------------- vocabulary and TF-IDF

def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return TMOD.review_terms(t.cleaned_current(), t.stop_words).select("review_id", "tokens")


def review_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    return TMOD.review_terms(t.cleaned_current(), t.stop_words).select("review_id", "terms")


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    tokens = TMOD.saved_tokens(t.cleaned_current(), t.stop_words)
    return VOC.most_frequent_terms(VOC.term_totals(tokens), tokens.count())


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    tokens = TMOD.saved_tokens(t.cleaned_current(), t.stop_words)
    vocabulary = VOC.most_frequent_terms(VOC.term_totals(tokens), tokens.count())
    return VOC.tfidf_vectors(VOC.tfidf_rows(VOC.review_term_counts(tokens), vocabulary))


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    terms = TMOD.review_terms(t.cleaned_current(), t.stop_words).select(F.col("terms").alias("words"))
    return TM.approx_top_terms(terms, m=5000, eps=1e-5, fold=False).select("term", F.col("est").alias("est_tf"))


# ---------------------------------------------------------------- topics

def _topic_inputs(spark: SparkSession, folder: str) -> tuple[FeedbackTables, TMOD.TopicInputs]:
    t = FeedbackTables(spark, folder)
    return t, TMOD.prepare(t.cleaned_current(), t.stop_words)


def seed_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The NNDSVDa starting H for six topics, with each topic's singular value."""
    t, inputs = _topic_inputs(spark, folder)
    seed = NMF.seed_topics(inputs.matrix, inputs.vocab_size, inputs.topic_count(6), with_initial_loss=False)
    inputs.release()
    weights = TP.topic_weights(spark, seed.h, inputs.term_list)
    sv = spark.createDataFrame([(i, float(s)) for i, s in enumerate(seed.singular_values)], "topic_id int, singular_value double")
    return weights.join(F.broadcast(sv), "topic_id")


def fit_topics(spark: SparkSession, folder: str) -> DataFrame:
    t, inputs = _topic_inputs(spark, folder)
    fit = NMF.fit_topics(inputs.matrix, inputs.vocab_size, inputs.topic_count(6))
    inputs.release()
    return TP.topic_weights(spark, fit.h, inputs.term_list)


def topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    return TP.topic_terms(fit_topics(spark, folder))


def assign_review_topics(spark: SparkSession, folder: str) -> DataFrame:
    t, inputs = _topic_inputs(spark, folder)
    assignments = TMOD.fit_and_label(inputs, t.theme_keywords, k=6, variant="batch").assignments.checkpoint(eager=True)
    inputs.release()
    return assignments


def assign_new_reviews(spark: SparkSession, folder: str, cutoff: str = "2024-07-01 00:00:00", k: int = 6) -> DataFrame:
    """Fit and save topics on the reviews that arrived before ``cutoff``, and give the later ones theirs."""
    t = FeedbackTables(spark, folder)
    model = work_path(spark, "topic_model")
    reviews = t.cleaned_current().select("review_id", "text_clean", (F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")).alias("known"))
    reviews = save_once(reviews, "cleaned_reviews")
    inputs = TMOD.prepare(reviews.where("known"), t.stop_words)
    SAVED.save_topic_model(inputs, TMOD.fit_and_label(inputs, t.theme_keywords, k=k, variant="batch"), t.stop_words, model)
    inputs.release()
    return SAVED.assign_topics(reviews.where("not known"), model)


def topic_stability(spark: SparkSession, folder: str, k: int = 6, seeds: tuple[int, ...] = (42, 43, 44, 45, 46)) -> DataFrame:
    """How well the reviews' topics agree between fits that start from different random factors."""
    t, inputs = _topic_inputs(spark, folder)
    rows = TMOD.agreement_of_seeds(inputs, k, list(seeds))
    inputs.release()
    return spark.createDataFrame(rows, "seed_a int, seed_b int, reviews bigint, agreement double")


def label_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topic labelling applied to stand-in topics: each product's ten most frequent terms."""
    t = FeedbackTables(spark, folder)
    terms = TMOD.review_terms(t.cleaned_current(), t.stop_words, keep=("product_id",))
    top = TP.product_top_terms(terms)
    products = t.current().select("product_id").distinct()
    lists = products.join(top, "product_id", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast("array<string>"))
    )
    return TP.label_term_lists(lists, t.theme_keywords, "batch").select("product_id", "joined", "theme", "hits")


def topic_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit quality and themes found for every k from 4 to 10, fitted side by side from one shared seed."""
    t, inputs = _topic_inputs(spark, folder)
    counts = list(range(4, 11))
    fits = TMOD.fit_topic_counts(inputs, counts)
    found = TMOD.themes_of_fits(inputs, fits, t.theme_keywords, "interactive")
    inputs.release()
    rows = [(k, float(fit.loss), TMOD.relative_loss(fit), *themes) for k, fit, themes in zip(counts, fits, found)]
    return spark.createDataFrame(rows, "k int, loss double, relative_loss double, themes int, top_theme string")


def explore_themes(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    t = FeedbackTables(spark, folder)
    explorer = BATCH.ThemeExplorer.prepare(t.typed_current(), t.sentiment_words, t.stop_words, t.theme_keywords)
    return explorer.explore(k).checkpoint(eager=True)


def explore_uploads(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Explore each partner file on its own; files that can't be read are written to a list of errors."""
    t = FeedbackTables(spark, folder)
    EXPORTS.quarantine_export_files(t.review_exports).write.parquet(work_path(spark, "explore_uploads_errors"))
    rows = EXPORTS.parse_export_rows(t.review_exports).select("export_id", "record_no", "review_text")
    return UPLOADS.explore_files(rows, t.sentiment_words, t.stop_words, t.theme_keywords, k)


def analyze_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The batch run over ``<folder>/reviews.csv`` if present, else the Parquet feed."""
    t = FeedbackTables(spark, folder)
    base = folder.rstrip("/")
    return BATCH.analyze_reviews(
        spark, [f"{base}/reviews.csv", f"{base}/reviews.parquet"], t.sentiment_words, t.stop_words,
        t.theme_keywords, t.theme_actions, work_path(spark, "analysis"),
    )


def audit_batch_run(spark: SparkSession, folder: str, complete=None) -> DataFrame:
    """The batch run with requests for an optional model, and the reviews that each output accounts for."""
    t = FeedbackTables(spark, folder)
    out_dir = work_path(spark, "audited_analysis")
    BATCH.analyze_reviews(
        spark, [f"{folder.rstrip('/')}/reviews.parquet"], t.sentiment_words, t.stop_words, t.theme_keywords, t.theme_actions, out_dir,
        complete=complete, prepare_requests=True,
    )
    return AUDIT.output_totals(spark, out_dir)


def write_enriched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scored reviews as CSV and return what a reader gets back, as strings."""
    path = work_path(spark, "enriched_csv")
    scored = FeedbackTables(spark, folder).scored_current().select(*SCORED_COLUMNS)
    FILES.write_csv(scored, path)
    back = FILES.read_csv_strings(spark, path)
    return back.select(
        "review_id", F.coalesce("review_text", F.lit("")).alias("review_text"), "text_clean", "sent_compound",
        "sentiment_label",
    )


# ---------------------------------------------------------------- partner exports

def ingest_partner_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every partner file, append the rows (extra columns kept) to a review table, return its rows."""
    t = FeedbackTables(spark, folder)
    table = work_path(spark, "partner_reviews")
    quarantine = work_path(spark, "partner_quarantine")
    EXPORTS.quarantine_export_files(t.review_exports).write.mode("append").parquet(quarantine)
    EXPORTS.parse_export_rows(t.review_exports).write.mode("append").parquet(table)
    return spark.read.parquet(table).select(*EXPORTS.EXPORT_ROW_COLUMNS)


def quarantine_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return EXPORTS.quarantine_export_files(FeedbackTables(spark, folder).review_exports)


# ---------------------------------------------------------------- streams

def stream_current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into the current-version table and return the table once caught up."""
    stream = STREAMS.feed_stream(spark, folder)
    return STREAMS.stream_current_reviews(spark, stream, work_path(spark, "stream_current_reviews"))


def stream_sentiment_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    stream = STREAMS.feed_stream(spark, folder)
    return STREAMS.stream_sentiment_daily(spark, stream, work_path(spark, "stream_sentiment_daily"), t.sentiment_words)


def stream_theme_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    stream = STREAMS.feed_stream(spark, folder)
    return STREAMS.stream_theme_kpis(spark, stream, work_path(spark, "stream_theme_kpis"), t.sentiment_words,
                                     t.theme_keywords)


def stream_theme_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t = FeedbackTables(spark, folder)
    stream = STREAMS.feed_stream(spark, folder)
    return STREAMS.stream_theme_alerts(spark, stream, work_path(spark, "stream_theme_alerts"), t.sentiment_words,
                                       t.theme_keywords)


def stream_ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    stream = STREAMS.feed_stream(spark, folder, table="review_exports")
    return EXPORT_STREAMS.stream_ingest_exports(spark, stream, work_path(spark, "stream_ingest_exports"))


# ---------------------------------------------------------------- summaries

def summary_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return PROMPTS.summary_prompts(_normalize(FeedbackTables(spark, folder).current()))


def _summaries(texts: DataFrame, stop_words: DataFrame, complete: Callable[[str], str] | None) -> DataFrame:
    return PROMPTS.summarize_groups(texts, complete) if complete else PROMPTS.count_summaries(texts, stop_words)


def summarize_feedback(spark: SparkSession, folder: str, complete: Callable[[str], str] | None = None) -> DataFrame:
    """One summary of all feedback; ``complete`` is the caller's model. Without one, word counts are the summary."""
    t = FeedbackTables(spark, folder)
    normalized = _normalize(t.current())
    texts = normalized.select(F.lit("all").alias("group"), F.col("review_id").alias("id"),
                              F.col("review_text").alias("text"))
    return _summaries(texts, cloud_stop_words(t.stop_words), complete).select("summary", "error")


def summarize_feedback_by_theme(spark: SparkSession, folder: str, complete: Callable[[str], str] | None = None) -> DataFrame:
    """One summary per theme of its negative reviews; see summarize_feedback."""
    t = FeedbackTables(spark, folder)
    texts = t.themed_current().where(F.col("sentiment_label") == "negative").select(
        F.col("theme").alias("group"), F.col("review_id").alias("id"), F.col("review_text").alias("text")
    )
    return _summaries(texts, cloud_stop_words(t.stop_words), complete).select(F.col("group").alias("theme"), "summary", "error")
