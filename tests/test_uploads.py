"""Exploring files side by side. The files are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from feedbackforge.plans import uploads


def make_files():
    rng = random.Random(2)
    subjects = ["password login locked", "refund price money", "slow lag freeze", "crash bug broken"]
    rows = []
    for export in range(4):
        for n in range(1, 31):
            words = rng.choices(subjects[min(n % 7, 3)].split(), k=5) + rng.choices(["terrible", "great", "phone"], k=2)
            rows.append((export, n, " ".join(words) if n % 9 else None))
    return rows + [(10, 1, ""), (10, 2, "!"), (11, 1, "terrible crash"), (12, 1, None)]


@pytest.fixture(scope="module")
def words(spark, small):
    return [spark.read.parquet(f"{small}/{name}.parquet") for name in ("sentiment_words", "stop_words", "theme_keywords")]


def explored(spark, rows, words, **options):
    table = spark.createDataFrame(rows, "export_id long, record_no long, review_text string").repartition(3)
    return sorted(map(tuple, uploads.explore_files(table, *words, **options).collect()), key=repr)


def test_files_do_not_depend_on_each_other_or_on_where_they_are_fitted(spark, words):
    rows = make_files()
    together = explored(spark, rows, words)
    for export in (1, 10, 11, 12):
        assert explored(spark, [row for row in rows if row[0] == export], words) == [row for row in together if row[0] == export]
    # With a limit of 100 entries the larger file is fitted over the cluster.
    spread = explored(spark, [row for row in rows if row[0] in (1, 10)], words, task_entries=100)
    assert spread == [row for row in together if row[0] in (1, 10)]

    texts = {}
    for export, _, text in rows:
        texts[export] = texts.get(export, 0) + (text is not None)
    found = {}
    for row in together:
        found[row[0]] = found.get(row[0], 0) + row[2]
    assert found == texts
    assert [row[:3] for row in together if row[0] == 12] == [(12, "Other", 0)]
    assert explored(spark, rows[:0], words) == []


def test_quotes_hold_the_lowest_score(spark, words):
    from feedbackforge.operators.sentiment import enrich_reviews

    rows = make_files()
    scored = enrich_reviews(spark.createDataFrame(rows, "export_id long, record_no long, review_text string"), words[0])
    worst = scored.groupBy("export_id").agg(F.min_by(F.struct("review_text"), F.struct("sent_compound", "record_no"))["review_text"].alias("text")).collect()
    quotes = {(row[0], row[5]) for row in explored(spark, rows, words)}
    assert {(row.export_id, row.text) for row in worst} <= quotes
