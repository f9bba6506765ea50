"""Topics for new reviews from a saved model, agreement between seeds, and feeds without terms."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from feedbackforge.operators import vocabulary as VOC
from feedbackforge.plans import jobs, saved_topics
from feedbackforge.plans import topic_model as TMOD

THEMES = {"login": "login password account locked", "price": "price expensive refund money", "speed": "slow lag loading freeze"}


@pytest.fixture(scope="module")
def texts():
    """Made-up reviews, each mostly about one of three topics."""
    rng = random.Random(3)
    rows = []
    for n in range(90):
        own = THEMES[list(THEMES)[n % 3]].split()
        rows.append((n, " ".join(rng.choices(own, k=6) + rng.choices("app phone update today".split(), k=2))))
    return [*rows, (90, ""), (91, "the of"), (92, "words that nobody used before")]


@pytest.fixture(scope="module")
def tables(spark):
    stops = spark.createDataFrame([("the", "topic"), ("of", "topic"), ("app", "cloud")], "word string, list_name string")
    hints = spark.createDataFrame([("password", "Login", 1, "batch"), ("refund", "Price", 2, "batch"), ("lag", "Speed", 3, "batch")], "keyword string, theme string, priority int, variant string")
    return stops, hints


def test_assignment_from_the_saved_files_alone(spark, texts, tables, tmp_path):
    stops, hints = tables
    every = spark.createDataFrame(texts, "review_id long, text_clean string")
    inputs = TMOD.prepare(every.where("review_id < 92"), stops)
    fitted = TMOD.fit_and_label(inputs, hints, k=3)
    saved_topics.save_topic_model(inputs, fitted, stops, str(tmp_path / "model"))
    inputs.release()

    together = {r.review_id: (r.topic_id, r.theme) for r in saved_topics.assign_topics(every.repartition(5), str(tmp_path / "model")).collect()}
    assert {n: together[n] for n in range(92)} == {r.review_id: (r.topic_id, r.theme) for r in fitted.assignments.collect()}
    assert {together[n][1] for n in range(0, 90, 3)} == {"Login"}
    assert {together[n][1] for n in range(1, 90, 3)} == {"Price"}
    assert {together[n][0] for n in (90, 91, 92)} == {0}
    for n in (0, 4, 92):
        alone = saved_topics.assign_topics(every.where(F.col("review_id") == n), str(tmp_path / "model")).first()
        assert (alone.topic_id, alone.theme) == together[n]


def test_topics_beside_the_tokens_need_no_shuffle(spark, texts, tables):
    stops, hints = tables
    every = spark.createDataFrame(texts, "review_id long, text_clean string")
    inputs = TMOD.prepare(every, stops)
    fitted = TMOD.fit_and_label(inputs, hints, k=3)
    beside = TMOD.with_topics(VOC.with_topic_tokens(every, stops, out="_tokens"), inputs, fitted).select("review_id", "topic_id", "theme")
    assert sorted(map(tuple, beside.collect())) == sorted(map(tuple, fitted.assignments.collect()))
    assert "hashpartitioning(review_id" not in beside._jdf.queryExecution().toString()


def test_reviews_without_any_term(spark, tables, tmp_path):
    stops, hints = tables
    empty = spark.createDataFrame([(1, ""), (2, "the")], "review_id long, text_clean string")
    inputs = TMOD.prepare(empty, stops)
    fitted = TMOD.fit_and_label(inputs, hints)
    expected = [(1, 0, "Other"), (2, 0, "Other")]
    assert sorted(map(tuple, fitted.assignments.collect())) == expected
    saved_topics.save_topic_model(inputs, fitted, stops, str(tmp_path / "model"))
    assert sorted(map(tuple, saved_topics.assign_topics(empty, str(tmp_path / "model")).collect())) == expected
    assert TMOD.agreement_of_seeds(inputs, 6, [1, 2]) == [(1, 2, 0, 1.0)]


def test_seeds_agree_on_clear_topics_however_rows_are_partitioned(spark, texts, tables):
    found = []
    for parts in (1, 5):
        inputs = TMOD.prepare(spark.createDataFrame(texts[:90], "review_id long, text_clean string").repartition(parts), tables[0])
        found.append(TMOD.agreement_of_seeds(inputs, 3, [42, 43, 44]))
        inputs.release()
    assert [row[:3] for row in found[0]] == [(42, 43, 90), (42, 44, 90), (43, 44, 90)]
    assert max(row[3] for row in found[0]) > 0.9
    assert all(abs(a[3] - b[3]) <= 0.01 for a, b in zip(*found))


def test_side_by_side_fits_equal_single_ones(spark, texts, tables):
    inputs = TMOD.prepare(spark.createDataFrame(texts, "review_id long, text_clean string"), tables[0])
    together = TMOD.fit_topic_counts(inputs, [2, 3, 4])
    for k, fit in zip([2, 3, 4], together):
        # The seed of the largest count serves all, so a single fit starts from its first rows too.
        alone = TMOD.fit_topic_counts(inputs, [k, 4])[0]
        assert abs(alone.loss - fit.loss) < 1e-9
        assert 0 <= TMOD.relative_loss(fit) <= 1
    themes = TMOD.themes_of_fits(inputs, together, tables[1], "batch")
    assert themes[1][0] == 3
    inputs.release()


def test_later_reviews_do_not_change_the_topics(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/reviews.parquet")
    cutoff = dt.datetime(2024, 7, 1)
    found = []
    # Leave out two thirds of the reviews that were not known before the cutoff.
    known = feed.where(F.col("ingested_at") < F.lit(cutoff)).select("review_id").distinct().withColumn("known", F.lit(True))
    fewer = feed.join(known, "review_id", "left").where("known or review_id % 3 = 0").select(feed.columns)
    for name, rows in (("all", feed), ("fewer", fewer)):
        folder = tmp_path / name
        for table in ("stop_words", "theme_keywords"):
            spark.read.parquet(f"{small}/{table}.parquet").write.parquet(str(folder / f"{table}.parquet"))
        rows.write.parquet(str(folder / "reviews.parquet"))
        found.append({r.review_id: (r.topic_id, r.theme) for r in jobs.assign_new_reviews(spark, str(folder)).collect()})
    current = jobs.normalize_reviews(spark, small).count()
    assert 0 < len(found[0]) < current
    assert len(found[1]) > 20
    assert sum(found[0][n] == found[1][n] for n in found[1]) / len(found[1]) > 0.95
