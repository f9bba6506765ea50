"""Control totals of the batch run, and every job that must also work on feeds without rows."""

import pytest
from pyspark.sql import functions as F

from feedbackforge.plans import jobs

TABLES = ("reviews", "sentiment_words", "stop_words", "theme_keywords", "theme_actions")


def _failing_model(prompt):
    """Executors can't import this module, so they fail before the first request."""
    raise RuntimeError("the model is down")


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    """The tables of a feed that has no rows yet."""
    folder = tmp_path_factory.mktemp("empty")
    for name in (*TABLES, "review_exports", "market_reviews", "language_words"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        rows = rows if name.endswith(("words", "keywords", "actions")) else rows.limit(0)
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_totals_with_a_failing_model(spark, odd):
    found = {r.output: r.reviews for r in jobs.audit_batch_run(spark, odd, _failing_model).collect()}
    feed = spark.read.parquet(f"{odd}/reviews.parquet")
    current = jobs.normalize_reviews(spark, odd)
    assert found == {
        "profile": feed.count(),
        "rating_distribution": feed.where(F.col("rating").isNotNull() & ~F.isnan("rating")).count(),
        "preview": 5,
        "enriched_reviews": current.count(),
        "theme_summary": current.count(),
        "report": current.count(),
        "complaint_terms": jobs.negative_reviews(spark, odd).count(),
        "model_summary": current.where("review_text is not null").count(),
    }


def test_totals_of_an_empty_feed(spark, empty):
    found = {r.output: r.reviews for r in jobs.audit_batch_run(spark, empty).collect()}
    assert len(found) == 8 and set(found.values()) == {0}


@pytest.mark.parametrize("name", [
    "seed_topics", "fit_topics", "topic_terms", "assign_review_topics", "assign_new_reviews", "explore_themes", "explore_uploads", "analyze_reviews",
    "current_reviews", "stream_current_reviews", "review_language_mix",
])
def test_jobs_on_an_empty_feed(spark, small, empty, name):
    assert getattr(jobs, name)(spark, empty).count() == 0


def test_sweep_and_stability_of_an_empty_feed(spark, empty):
    assert [tuple(r) for r in jobs.topic_count_sweep(spark, empty).collect()] == [(k, 0.0, 0.0, 1, "Other") for k in range(4, 11)]
    assert {(r.reviews, r.agreement) for r in jobs.topic_stability(spark, empty).collect()} == {(0, 1.0)}
