"""Single sentences, complaint patterns and rating effects against plain Python. All reviews are made up."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedbackforge.functions.text import clean_sentences, clean_text
from feedbackforge.operators import patterns, sentences
from feedbackforge.plans import jobs


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([("bad", -3.0, "word"), ("good", 3.0, "word")], "term string, valence double, kind string")


@pytest.fixture(scope="module")
def hints(spark):
    return spark.createDataFrame([("batch", "slow", "Speed", 1), ("batch", "login", "Access", 2)], "variant string, keyword string, theme string, priority int")


def test_sentences_join_to_the_cleaned_text(spark, odd):
    texts = ["One. Two!Three? Four", "v3.1 is fine... See www.a.b. Next\r\n\n-- \nEnd.", "!!!", "", "http. x", "A. B"]
    rows = spark.createDataFrame([(x,) for x in texts], "t string")
    found = [x[0] for x in rows.select(clean_sentences(F.col("t"))).collect()]
    assert found == [["one", "two three", "four"], ["v3 1 is fine", "see", "next", "end"], [], [], ["x"], ["a", "b"]]
    reviews = spark.read.parquet(f"{odd}/reviews.parquet").where("review_text is not null")
    assert reviews.where(F.array_join(clean_sentences(F.col("review_text")), " ") != clean_text(F.col("review_text"))).count() == 0


def test_theme_figures_of_sentences(spark, lexicon, hints):
    rows = [(1, "Slow and bad. Login good! Login good.", "Access", "positive"), (2, "bad slow", "Speed", "negative"), (3, None, "Other", "neutral"), (4, "!", "Other", "neutral")]
    themed = spark.createDataFrame(rows, "review_id long, review_text string, theme string, sentiment_label string")
    found = {x.theme: tuple(x)[1:] for x in sentences.analyze_sentences(themed, lexicon, hints).collect()}
    assert found == {"Speed": (2, 2, 1.0, 0.0, 1), "Access": (2, 1, 0.0, 1.0, 0)}


def test_rating_effects(spark, lexicon, hints):
    rows = [(1, 5.0, "good"), (2, 4.0, None), (3, 2.0, "slow, bad. login bad"), (4, 3.0, "slow bad"), (5, 1.0, "bad login"), (6, None, "bad"), (7, 4.0, "SLOW BAD. slow bad")]
    found = {x.theme: x for x in sentences.theme_rating_impact(spark.createDataFrame(rows, "review_id long, rating double, review_text string"), lexicon, hints).collect()}
    design = np.array([[1, 0, 0], [1, 0, 0], [1, 1, 1], [1, 1, 0], [1, 0, 1], [1, 1, 0]])
    best = np.linalg.lstsq(design, np.array([5, 4, 2, 3, 1, 4]), rcond=None)[0]
    assert {x: (r.reviews, r.avg_rating) for x, r in found.items()} == {"Speed": (3, 3.0), "Access": (2, 1.5)}
    assert [found["Speed"].effect, found["Access"].effect] == pytest.approx(best[1:])


def test_rating_effects_that_cannot_be_told_apart(spark, lexicon, hints):
    rows = spark.createDataFrame([(1, 2.0, "slow bad"), (2, 4.0, "slow bad")], "review_id long, rating double, review_text string")
    assert [tuple(x) for x in sentences.theme_rating_impact(rows, lexicon, hints).collect()] == [("Speed", 2, 3.0, None)]
    assert sentences.theme_rating_impact(rows.limit(0), lexicon, hints).collect() == []


@pytest.mark.parametrize("seed", range(2))
def test_closed_sets_match_all_subsets(spark, seed):
    chance = random.Random(seed)
    rows = [(chance.randrange(12), [x for x in "abcdefg" if chance.random() < 0.6] * chance.choice([1, 2])) for _ in range(40)] + [(99, [])]
    least = 6
    counts = {}
    for size in range(1, 8):
        for words in itertools.combinations("abcdefg", size):
            held = [key for key, tokens in rows if set(words) <= set(tokens)]
            if len(held) >= least:
                counts[words] = (len(held), len(set(held)))
    closed = {" ".join(x): n for x, n in counts.items() if len(x) > 1 and not any(set(x) < set(y) and n[0] == m[0] for y, m in counts.items())}
    found = patterns.closed_word_sets(spark.createDataFrame(rows, "review_id long, tokens array<string>"), least)
    assert {x.words: (x.sentences, x.reviews) for x in found.collect()} == closed


def test_patterns_of_the_feed(spark, small):
    found = jobs.complaint_patterns(spark, small).collect()
    assert all(x.sentences >= x.reviews > 0 and x.sentences >= 10 and len(x.words.split()) > 1 for x in found)
