"""Scripts and languages of reviews against the same rules in plain Python. The texts are made up."""

from collections import Counter

import regex
from pyspark.sql import functions as F

from feedbackforge.operators import languages

TEXTS = [
    "The app is great", "Das ist der beste", "el la de", "la de la", "", None, "12 :) !", "Приложение не работает", "abc где", "abcd где",
    "アプリは最高です", "최고의 앱", "แอปดีมาก", "अच्छा ऐप है", "δεν λειτουργεί", "התוסף", "التطبيق جيد", "漢字漢字かな", "ⴰⵣⵓⵍ a", "DER THE", "Ⅷ ª",
]
WORDS = [("the", "en"), ("is", "en"), ("das", "de"), ("der", "de"), ("ist", "de"), ("la", "es"), ("la", "fr"), ("de", "es"), ("de", "fr"), ("el", "es"), ("не", "ru"), ("है", "hi")]


def told(text):
    letters = regex.findall(r"\p{L}", text or "")
    counts = [sum(bool(regex.match(rf"\p{{Script={name}}}", x)) for x in letters) for name in languages.SCRIPTS]
    counts.append(len(letters) - sum(counts))
    script = (*languages.SCRIPTS, "Other")[counts.index(max(counts))] if letters else "None"
    votes = Counter(lang for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower()) for listed, lang in WORDS if word == listed)
    return script, min(votes, key=lambda lang: (-votes[lang], lang)) if votes else "unknown"


def test_mix_of_each_feed(spark, monkeypatch):
    rows = [(n, ["web", None, "store"][n % 3], text) for n, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "review_id long, feed string, review_text string")
    words = spark.createDataFrame(WORDS, "word string, lang string")
    twice = languages.language_mix([table, table.where("feed = 'web' or feed is null")], words)
    expected = Counter()
    for _, feed, text in rows:
        expected[(feed, *told(text))] += 1 if feed == "store" else 2
    found = {(r.feed, r.script, r.language): r.reviews for r in twice.collect()}
    assert found == expected
    assert all(abs(r.total - 1) < 1e-9 for r in twice.groupBy("feed").agg(F.sum("share").alias("total")).collect())
    joined = languages.with_language(languages.with_script(table), words, "review_id", limit=1)
    assert {r.review_id: (r.script, r.language) for r in joined.collect()} == {n: told(text) for n, _, text in rows}
    assert languages.language_mix([table.limit(0)], words).count() == 0
