"""Past reports, search and learned sentiment. All reviews are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedbackforge.operators import search
from feedbackforge.plans import jobs, learned_sentiment
from feedbackforge.plans.inputs import FeedbackTables


def test_past_reports_equal_reports_on_the_feed_of_then(spark, odd, scratch):
    found = {}
    for x in jobs.report_history(spark, odd).collect():
        found.setdefault(x.month, {})[x.theme] = x
    feed = spark.read.parquet(f"{odd}/reviews.parquet")
    months = sorted(found)
    assert months == sorted(x[0] for x in feed.select(F.trunc(F.col("ingested_at").cast("date"), "month")).distinct().collect())
    for name in ("sentiment_words", "theme_keywords"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    today = {x.review_id: (x.theme, x.sentiment_label) for x in FeedbackTables(spark, odd).themed_current().collect()}
    for month in (months[0], months[len(months) // 2], months[-1]):
        folder = f"{scratch}/{month}"
        feed.where(F.trunc(F.col("ingested_at").cast("date"), "month") <= F.lit(month)).write.parquet(f"{folder}/reviews.parquet")
        for name in ("sentiment_words", "theme_keywords"):
            spark.read.parquet(f"{scratch}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
        ranked = {x.theme: x for x in jobs.rank_themes(spark, folder).collect()}
        then = FeedbackTables(spark, folder).themed_current().collect()
        assert set(found[month]) == set(ranked)
        for x in jobs.theme_kpis(spark, folder).collect():
            row = found[month][x.theme]
            assert (row["count"], row["rank"]) == (x["count"], ranked[x.theme]["rank"])
            assert [row.avg_rating, row.neg_share, row.pos_share] == pytest.approx([x.avg_rating, x.neg_share, x.pos_share])
            assert row.revised == sum(v.theme == x.theme and (v.theme, v.sentiment_label) != today[v.review_id] for v in then)
    assert all(x.revised == 0 for x in found[months[-1]].values())


def test_no_past_reports_of_an_empty_feed(spark, odd, scratch):
    for name in ("reviews", "sentiment_words", "theme_keywords"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        (table.limit(0) if name == "reviews" else table).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.report_history(spark, scratch).collect() == []


def test_search_ranks_by_cosine(spark):
    texts = {1: "App crashes daily", 2: "app CRASHES daily!", 3: "nice app", 4: "", 5: "crashes", 6: None}
    rows = [(n, x, " ".join((x or "nan").lower().replace("!", "").split())) for n, x in texts.items()]
    cleaned = spark.createDataFrame(rows, "review_id long, review_text string, text_clean string")
    stops = spark.createDataFrame([("the", "topic")], "word string, list_name string")

    def terms(text):
        words = [x for x in text.split() if x != "the"]
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    documents = {n: terms(clean) for n, _, clean in rows}
    idf = {t: math.log(7 / (1 + sum(t in x for x in documents.values()))) + 1 for x in documents.values() for t in x}

    def vector(of):
        found = {t: of.count(t) * idf[t] for t in of if t in idf}
        length = math.sqrt(sum(x * x for x in found.values()))
        return {t: x / length for t, x in found.items()}

    questions = ["The app crashes", "unheard words", "nice"]
    expected = []
    for number, question in enumerate(questions, 1):
        asked = vector(terms(question.lower())) if set(terms(question.lower())) & set(idf) else {}
        scores = [(-round(sum(w * vector(x).get(t, 0) for t, w in asked.items()), 6), n) for n, x in documents.items() if x]
        expected += [(number, rank, n, -score, texts[n]) for rank, (score, n) in enumerate(sorted(x for x in scores if x[0] < 0)[:3], 1)]
    found = search.search_reviews(cleaned, stops, questions, m=3).orderBy("question_no", "rank").collect()
    assert [tuple(x) for x in found] == expected
    assert search.search_reviews(cleaned, stops, ["unheard"], m=3).collect() == []


def _smallest_loss(matrix, y):
    """Newton's method for the same penalised loss."""
    weights = np.zeros(matrix.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-matrix @ weights))
        slope = matrix.T @ (p - y) / len(y) + 2 * learned_sentiment.PENALTY * weights
        curve = (matrix * (p * (1 - p))[:, None]).T @ matrix / len(y) + 2 * learned_sentiment.PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def test_learned_weights_are_the_minimum(spark):
    chance = np.random.default_rng(3)
    matrix = np.where(chance.random((60, 6)) < 0.5, chance.random((60, 6)), 0)
    y = (matrix[:, 0] + chance.normal(0, 0.3, 60) > 0.3).astype(int)
    rows = [([(k, str(k), float(w)) for k, w in enumerate(x) if w], int(label)) for x, label in zip(matrix, y)]
    schema = "entries array<struct<term_id:int,term:string,weight:double>>, y int"
    found = learned_sentiment.learn_weights(spark.createDataFrame(rows, schema), 6)
    assert found == pytest.approx(_smallest_loss(np.column_stack([matrix, np.ones(60)]), y), abs=1e-4)
    one_sided = learned_sentiment.learn_weights(spark.createDataFrame([([], 1), ([], 1)], schema), 2)
    assert one_sided == pytest.approx([0, 0, *_smallest_loss(np.ones((2, 1)), np.ones(2))], abs=1e-3)


def test_learned_sentiment_is_saved_and_judged(spark, small, scratch):
    t = FeedbackTables(spark, small)
    scored = t.scored_current()
    found = {x.review_id: x.neg_probability for x in learned_sentiment.learn_sentiment(scored, t.stop_words, f"{scratch}/model", f"{scratch}/report").collect()}
    assert len(found) == scored.count() and all(0 < x < 1 for x in found.values())
    accuracy = spark.read.parquet(f"{scratch}/report").first()
    assert accuracy.examples > 20 and accuracy.learned_accuracy > 0.6 and 0 <= accuracy.lexicon_accuracy <= 1
    alone = scored.where("review_id = %d" % min(found))
    assert learned_sentiment.negative_probabilities(alone, f"{scratch}/model/final").first().neg_probability == pytest.approx(found[min(found)])


def test_without_ratings_nothing_is_learned(spark, small, scratch):
    t = FeedbackTables(spark, small)
    scored = t.scored_current().withColumn("rating", F.lit(None).cast("double"))
    found = learned_sentiment.learn_sentiment(scored, t.stop_words, f"{scratch}/model", f"{scratch}/report").select("neg_probability").distinct().collect()
    assert [x[0] for x in found] == [0.5]
