from pyspark.sql import functions as F

from feedbackforge.operators import sentiment as S

LEXICON = [("good", "word", 2.0), ("bad", "word", -2.0), ("very", "booster", None), ("not", "negator", None),
           ("but", "contrast", None), ("slightly", "dampener", None), ("blank", "word", None)]
CASES = [
    ("good", 0.4588), ("very good", 0.5095), ("not good", -0.357), ("good but bad", -0.4588),
    ("isn t good", 0.4588), ("", 0.0), ("nan", 0.0), ("blank", 0.0), ("not very good", -0.4013),
    ("good good good good good good good good", 0.9719),
]


def _lexicon(spark):
    return spark.createDataFrame(LEXICON, "term string, kind string, valence double")


def _brute(text):
    lex = {t: (k, v) for t, k, v in LEXICON}
    toks = text.split(" ")
    vals, contrast = [], None
    for i, tok in enumerate(toks):
        kind, val = lex.get(tok, (None, None))
        if kind == "contrast" and contrast is None:
            contrast = i
        if kind != "word" or val is None:
            continue
        for d, f in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            if i - d < 0:
                break
            mk = lex.get(toks[i - d], (None, None))[0]
            if mk == "booster":
                val += 0.293 * f * (1 if val > 0 else -1)
            elif mk == "dampener":
                val -= 0.293 * f * (1 if val > 0 else -1)
            elif mk == "negator":
                val *= -0.74
        vals.append((i, val))
    if not vals:
        return 0.0
    s = sum(v * (1 if contrast is None else (0.5 if i < contrast else 1.5)) for i, v in vals)
    return round(s / (s * s + 15) ** 0.5, 4)


def test_worked_examples(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "review_id long, text_clean string")
    got = {r.review_id: r.sent_compound for r in S.with_sentiment(df, _lexicon(spark)).collect()}
    for i, (text, expected) in enumerate(CASES):
        assert abs(got[i] - expected) < 1e-9, text
        assert abs(got[i] - _brute(text)) < 1e-9, text


def test_join_path_matches_inline_path(spark, small):
    from feedbackforge.plans.inputs import FeedbackTables

    t = FeedbackTables(spark, small)
    cleaned = t.cleaned_current().select("review_id", "text_clean")
    inline = S.with_sentiment(cleaned, t.sentiment_words)
    tokens = cleaned.withColumn("_tokens", F.split("text_clean", " "))
    joined = S._hits_by_join(tokens, "review_id", "_tokens", t.sentiment_words).select(
        "review_id", S.compound_from_hits(F.col("_hits")).alias("j")
    )
    diff = inline.join(joined, "review_id").where(F.col("sent_compound") != F.col("j"))
    assert diff.count() == 0
    assert inline.count() == cleaned.count()


def test_labels_at_thresholds(spark):
    scores = spark.createDataFrame([(i, s) for i, s in enumerate([0.2, 0.1999, 0.0, -0.1999, -0.2])],
                                   "review_id long, sent_compound double")
    labels = [r.sentiment_label for r in S.label_sentiment(scores).orderBy("review_id").collect()]
    assert labels == ["positive", "neutral", "neutral", "neutral", "negative"]


def test_a_small_lexicon_is_looked_up_for_many_texts_at_once(spark):
    df = spark.createDataFrame([(1, "not good"), (2, None)], "review_id long, text_clean string")
    scored = S.with_sentiment(df, _lexicon(spark))
    assert "lambdafunction" not in scored._jdf.queryExecution().executedPlan().toString()
    assert {r.review_id: r.sent_compound for r in scored.collect()} == {1: -0.357, 2: None}
