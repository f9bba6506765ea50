"""Spot signatures against the same rule in plain Python. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedbackforge.llm.spot_signatures import CHAIN, COMMON_WORDS, fingerprint, likeness, similar_to, with_spot_signatures


def chains(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = [0] + [n + 1 for n, word in enumerate(words) if word in COMMON_WORDS]
    found = {" ".join([word for word in words[n:] if word not in COMMON_WORDS][:CHAIN]) for n in starts} - {""}
    return found or ({text} if text else set())


def edited_copies():
    rng, rows = random.Random(4), []
    for group in range(12):
        words = [rng.choice(["the", "und", "de", f"w{rng.randrange(900)}", f"w{rng.randrange(900)}"]) for _ in range(rng.choice([3, 30, 300]))]
        for _ in range(4):
            rows.append((1000 + len(rows), " ".join(words)))
            words[rng.randrange(len(words))] = f"other{group}"
    return rows


def test_sizes_and_likeness_equal_those_of_chains(spark, document_rows):
    rows = [row for row in [(row[0], row[1]) for row in document_rows] + edited_copies() + [(7, "the of and"), (8, "?!"), (9, "Of THE river")]]
    pairs = [(*rows[n], *rows[n - 1]) for n in range(len(rows))]
    table = spark.createDataFrame(pairs, "a long, left string, b long, right string").repartition(3)
    signed = with_spot_signatures(with_spot_signatures(table, "left", "x"), "right", "y")
    got = signed.select("left", "right", F.size("x").alias("size"), likeness(F.col("x"), F.col("y")).alias("alike"), fingerprint(F.col("x")).alias("print")).collect()
    assert len(got) == len(pairs)
    for row in got:
        left, right = chains(row.left), chains(row.right)
        assert (row.size, len(row.print)) == (len(left), 8 * len(left))
        assert row.alike == pytest.approx(len(left & right) / len(left | right) if left | right else 1)


def test_sizes_that_differ_too_much_are_not_alike(spark):
    sets = spark.createDataFrame([(list(range(n)), list(range(m))) for n in range(0, 40, 3) for m in range(0, 40, 3)], "a array<int>, b array<int>")
    for row in sets.select(F.size("a").alias("n"), F.size("b").alias("m"), likeness(F.col("a"), F.col("b"), 80).alias("alike")).collect():
        exact = min(row.n, row.m) / max(row.n, row.m) if row.n or row.m else 1
        assert row.alike == pytest.approx(exact) if exact >= 0.8 else row.alike in (0, pytest.approx(exact))


def test_search_finds_all_that_is_alike(spark, document_table, document_rows):
    rows = [(row[0], row[1]) for row in document_rows] + edited_copies()
    extra = spark.createDataFrame(edited_copies(), "doc_id long, text string")
    table = document_table.select("doc_id", "text").unionByName(extra)
    asked = table.where("doc_id % 5 = 0")
    found = {(row.query_id, row.doc_id) for row in similar_to(asked, table, 80).collect()}
    sets = [(number, chains(text)) for number, text in rows]
    assert found == {(a, b) for a, x in sets for b, y in sets if a is not None and a % 5 == 0 and x and y and len(x & y) >= 0.8 * len(x | y)}
    assert similar_to(asked.limit(0), table).count() == 0
