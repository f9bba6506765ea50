import pytest
from pyspark.sql import functions as F

from feedbackforge.functions.text import clean_text, clean_text_loose, unigrams_and_bigrams
from feedbackforge.functions.values import parse_iso_timestamp

CLEANING = [
    ("See https://x.io/a NOW!!", "see now", "see https   x io a now"),
    ("Don't like it :(", "don t like it", "don t like it"),
    ("awwww nice", "a nice", "awwww nice"),
    ("Café 2FA", "caf 2fa", "caf  2fa"),
    ("www.a.b good", "good", "www a b good"),
    ("a\\sb\\c", "a sb c", "a b\\c"),
    ("!!!", "", ""),
    (None, "nan", "nan"),
    ("  Tabs\tand\r\nCRLF  ", "tabs and crlf", "tabs and  crlf"),
    ("zero​width http://x​y z", "zero width z", "zero width http   x y z"),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CLEANING], "t string")
    got = df.select(clean_text(F.col("t")).alias("c2"), clean_text_loose(F.col("t")).alias("c3")).collect()
    for (_, c2, c3), row in zip(CLEANING, got):
        assert row.c2 == c2
        assert row.c3 == c3


def test_cleaning_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CLEANING if t], "t string")
    once = df.select(clean_text(F.col("t")).alias("a"), clean_text(F.upper("t")).alias("b"))
    twice = once.select("a", "b", clean_text(F.col("a")).alias("c"))
    for r in twice.collect():
        assert r.a == r.c
        assert r.a == r.b


def test_ngrams(spark):
    df = spark.createDataFrame([(["slow", "login"],), ([],), (["a"],)], "t array<string>")
    got = [r[0] for r in df.select(unigrams_and_bigrams(F.col("t"))).collect()]
    assert got == [["slow", "login", "slow login"], [], ["a"]]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2024-01-05", "2024-01-05 00:00:00"),
        ("2024-01-05 10:11:12", "2024-01-05 10:11:12"),
        ("2024-01-05T10:11:12", "2024-01-05 10:11:12"),
        ("01/05/2024", None),
        ("0000-00-00", None),
        ("2024-02-30", None),
        ("2024-01-05 25:00:00", None),
        ("", None),
        ("not a date", None),
        (None, None),
    ],
)
def test_date_parsing(spark, raw, expected):
    row = spark.createDataFrame([(raw,)], "s string").select(parse_iso_timestamp(F.col("s")).cast("string")).first()
    assert row[0] == expected
