import math

from pyspark.sql import functions as F
from feedbackforge.operators import vocabulary as VOC
from feedbackforge.plans.topic_model import review_terms


def _setup(spark):
    cleaned = spark.createDataFrame([(1, "slow app"), (2, "slow the login"), (3, "a")], "review_id long, text_clean string")
    stops = spark.createDataFrame([("the", "topic"), ("app", "cloud")], "word string, list_name string")
    counts = VOC.review_term_counts(review_terms(cleaned, stops))
    vocab = VOC.build_vocabulary(counts, 3)
    return counts, vocab


def test_vocabulary_and_weights(spark):
    counts, vocab = _setup(spark)
    v = {r.term: r for r in vocab.collect()}
    assert sorted(v) == ["app", "login", "slow", "slow app", "slow login"]
    assert [v[t].term_id for t in sorted(v)] == [0, 1, 2, 3, 4]
    assert abs(v["slow"].idf - 1.287682) < 1e-6
    assert abs(v["app"].idf - 1.693147) < 1e-6
    rows = VOC.tfidf_vectors(VOC.tfidf_rows(counts, vocab)).collect()
    r1 = {r.term: r.weight for r in rows if r.review_id == 1}
    assert abs(r1["app"] - 0.622766) < 1e-6 and abs(r1["slow"] - 0.473630) < 1e-6 and abs(r1["slow app"] - 0.622766) < 1e-6
    r3 = [r for r in rows if r.review_id == 3]
    assert len(r3) == 1 and r3[0].term is None and r3[0].weight is None
    for rid in (1, 2):
        assert abs(sum(r.weight ** 2 for r in rows if r.review_id == rid) - 1) < 1e-12


def test_vocabulary_cap_and_ties(spark):
    cleaned = spark.createDataFrame([(i, t) for i, t in enumerate(["bb aa", "cc", "aa"])], "review_id long, text_clean string")
    stops = spark.createDataFrame([], "word string, list_name string")
    counts = VOC.review_term_counts(review_terms(cleaned, stops))
    vocab = VOC.build_vocabulary(counts, 3, max_terms=3)
    assert [r.term for r in vocab.orderBy("term_id").collect()] == ["aa", "bb", "bb aa"]
    assert math.isclose(vocab.where(F.col("term") == "aa").first().idf, math.log(4 / 3) + 1)


def test_term_counts_take_one_row_per_review(spark):
    cleaned = spark.createDataFrame([(1, "bb aa bb aa"), (2, "a"), (2, "cc")], "review_id long, text_clean string")
    stops = spark.createDataFrame([], "word string, list_name string")
    rows = VOC.review_term_counts(review_terms(cleaned, stops)).collect()
    found = sorted((r.review_id, [(c.term, c.n) for c in r.counts]) for r in rows)
    assert found == [(1, [("aa", 2), ("aa bb", 1), ("bb", 2), ("bb aa", 2)]), (2, []), (2, [("cc", 1)])]


def test_term_totals_have_one_row_a_batch(spark):
    tokens = spark.range(500, numPartitions=1).select(F.array(F.lit("same"), F.lit("words"), F.lit("same")).alias("tokens"))
    assert sorted(map(tuple, VOC.term_totals(tokens).collect())) == [("same", 1000, 500), ("same words", 500, 500), ("words", 500, 500), ("words same", 500, 500)]
