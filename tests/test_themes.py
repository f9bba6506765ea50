from pyspark.sql import functions as F
from feedbackforge.operators import themes as T
from feedbackforge.sources.tables import read_table

LABEL_CASES = [
    (["slow", "login"], "Login/Auth", "Login/Auth"),
    (["slow", "crash", "login"], "Performance", "Performance"),
    (["slow", "slow app", "login"], "Login/Auth", "Login/Auth"),
    (["build", "quick"], "UI/UX", "UI/UX"),
    (["pricing"], "Other", "Pricing/Billing"),
    (["dark", "mode"], "Other", "UI/UX"),
    (["weather"], "Other", "Other"),
]


def _rows(spark, rows):
    return spark.createDataFrame(
        rows, "review_id long, theme string, rating double, review_text string, sent_compound double, sentiment_label string"
    )


def test_kpis_examples_and_quotes(spark):
    themed = _rows(spark, [
        (1, "A", 5.0, None, -0.9, "negative"),
        (2, "A", None, "second", -0.5, "negative"),
        (None, "A", 1.0, "third", 0.5, "positive"),
        (4, "B", None, None, 0.0, "neutral"),
    ])
    kpis = {r.theme: r for r in T.theme_kpis(themed).collect()}
    assert kpis["A"]["count"] == 2  # a null id lowers the count, not the shares
    assert abs(kpis["A"].neg_share - 2 / 3) < 1e-12
    assert kpis["A"].avg_rating == 3.0
    assert kpis["B"].avg_rating is None
    examples = {r.theme: r.example for r in T.theme_examples(themed).collect()}
    assert examples == {"A": "second", "B": None}
    quotes = {r.theme: r.review_text for r in T.worst_quotes(themed).collect()}
    assert quotes == {"A": None, "B": None}
    inter = {r.theme: r["count"] for r in T.theme_kpis_interactive(themed).collect()}
    assert inter == {"A": 2, "B": 0}


def test_quick_wins_rules(spark):
    summary = spark.createDataFrame(
        [("W", 5, 0.4), ("X", 1, 1.0), ("Y", 8, 0.375), ("Z", 2, 0.5), ("V", 3, 0.6667), ("U", 4, 0.75)],
        "theme string, count long, neg_share double",
    ).withColumn("example", F.lit(None).cast("string")).withColumn("pos_share", F.lit(0.0))
    ranked = T.rank_themes(summary)
    wins = [r.theme for r in T.quick_wins(ranked).collect()]
    assert wins == ["U", "V", "Z"]
    ties = T.rank_themes(spark.createDataFrame([("b", 3, 0.5), ("a", 3, 0.5), ("c", 9, 0.5)],
                                               "theme string, count long, neg_share double"))
    assert [r.theme for r in ties.orderBy("rank").collect()] == ["c", "a", "b"]


def test_recommendations_fall_back(spark):
    summary = spark.createDataFrame([("Support",), ("Mystery",)], "theme string")
    actions = spark.createDataFrame([("Support", "act")], "theme string, action string")
    got = {r.theme: r.action for r in T.recommend_actions(summary, actions).collect()}
    assert got == {"Support": "act", "Mystery": T.DEFAULT_ACTION}


def test_keyword_theme_paths_agree(spark, small, odd):
    """The inline expression and the substring join give the same themes."""
    import os

    from feedbackforge.functions.text import clean_text

    keywords = read_table(spark, small, "theme_keywords")
    texts = []
    for folder in (small, odd):
        reviews = spark.read.parquet(os.path.join(folder, "reviews.parquet"))
        texts.append(reviews.select("review_id", clean_text(F.col("review_text")).alias("text_clean")))
    extra = spark.createDataFrame(
        [(-1, None), (-2, ""), (-3, "a"), (-4, "loginloginlogin crash crashes refund")], "review_id long, text_clean string"
    )
    df = texts[0].unionByName(texts[1]).unionByName(extra)
    for variant in ("batch", "interactive"):
        inline = T.with_keyword_theme(df, keywords, variant)
        joined = T.with_keyword_theme(df, keywords, variant, inline_limit=1)
        want = inline.select("review_id", "text_clean", "theme", "hits")
        got = joined.select("review_id", "text_clean", "theme", "hits")
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_keywords_are_looked_up_for_many_texts_at_once(spark):
    hints = spark.createDataFrame([("log", "B", 1, "batch"), ("pay", "A", 1, "batch"), ("pay", "C", 2, "batch")], "keyword string, theme string, priority int, variant string")
    df = spark.createDataFrame([(1, "pay to log in"), (2, "repay"), (3, None)], "review_id long, text_clean string")
    themed = T.with_keyword_theme(df, hints)
    assert "instr(" not in themed._jdf.queryExecution().executedPlan().toString()
    # Of themes with equal priority the later name wins.
    assert {r.review_id: (r.theme, r.hits) for r in themed.collect()} == {1: ("B", 1), 2: ("A", 1), 3: ("Other", 0)}
