"""Keyword coverage, suggested words and new complaints, by hand-counted rows. All reviews are made up."""

import datetime as dt

import pytest

from feedbackforge.operators import gaps
from feedbackforge.plans import jobs

HINTS = [("batch", "slow", "Speed", 1), ("batch", "login", "Access", 2), ("batch", "log", "Access", 2), ("interactive", "slow", "Speed", 1), ("interactive", "dark mode", "Looks", 3)]


@pytest.fixture(scope="module")
def hints(spark):
    return spark.createDataFrame(HINTS, "variant string, keyword string, theme string, priority int")


@pytest.fixture(scope="module")
def stops(spark):
    return spark.createDataFrame([("the", "topic"), ("the", "cloud")], "word string, list_name string")


@pytest.mark.parametrize("limit", [100, 1])
def test_keyword_coverage(spark, hints, limit):
    texts = spark.createDataFrame([("slow slow",), ("the login is slow",), ("catalog",), ("nothing",), ("",)], "text_clean string")
    found = {(x.variant, x.keyword): (x.theme, x.reviews, x.sole_reviews) for x in gaps.theme_keyword_coverage(texts, hints, limit).collect()}
    assert found == {
        ("batch", "slow"): ("Speed", 2, 1), ("batch", "login"): ("Access", 1, 0), ("batch", "log"): ("Access", 2, 1),
        ("interactive", "slow"): ("Speed", 2, 2), ("interactive", "dark mode"): ("Looks", 0, 0),
    }


def test_suggested_words(spark, hints, stops):
    rows = [(1, 1.0, "the battery drains battery"), (2, 3.0, "battery fine 12"), (3, 5.0, "12 slow battery"), (4, None, "battery"), (5, 5.0, "")]
    cleaned = spark.createDataFrame(rows, "review_id long, rating double, text_clean string")
    lexicon = spark.createDataFrame([("fine", 1.0, "word")], "term string, valence double, kind string")
    found = {x.term: (x.reviews, x.avg_rating, x.rating_lift) for x in gaps.suggest_sentiment_words(cleaned, lexicon, stops, min_reviews=1).collect()}
    assert found == {"battery": (3, 3.0, -0.5), "drains": (1, 1.0, -2.5), "slow": (1, 5.0, 1.5)}
    terms = {x.term: (x.reviews, x.uncovered_reviews) for x in gaps.suggest_theme_keywords(cleaned, stops, hints).collect()}
    assert terms["battery"] == (4, 3) and "slow" not in terms and terms["battery fine"] == (1, 1)


def test_emerging_complaints(spark, stops):
    may, june, august = dt.date(2024, 5, 3), dt.date(2024, 6, 4), dt.date(2024, 8, 1)
    rows = [(may, "crash"), (may, "bill"), (june, "crashes crash"), (june, "bills bill"), (june, "bills"), (june, "the news"), (august, "crash"), (None, "new crash")]
    negative = spark.createDataFrame(rows, "created_at date, text_clean string")
    found = [(x.month.month, x["rank"], x.term, x.reviews, x.share, x.previous_share, x.rise) for x in gaps.emerging_complaints(negative, stops).orderBy("month", "rank").collect()]
    # "news" counts as "new", which a review without a date has; July has no reviews, so August is left out.
    assert found == [(6, 1, "crashes", 1, 0.25, 0.0, 0.25), (6, 2, "new", 1, 0.25, 0.0, 0.25)]


def test_views_compared_over_all_reviews(spark, small):
    found = jobs.compare_batch_and_interactive(spark, small).collect()
    assert sum(x.reviews for x in found) == jobs.current_reviews(spark, small).count()
    assert all(0 <= x.label_changed <= x.reviews for x in found)
