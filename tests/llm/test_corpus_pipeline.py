"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline


def test_near_copies_with_a_tenth_changed_or_added_go(spark):
    """Made-up texts: an original, a copy with two other words, one with 15 more words, and one that is half new."""
    words = [f"w{n}" for n in range(100)]
    changed = ["other" if n in (30, 70) else word for n, word in enumerate(words)]
    added = words + [f"more{n}" for n in range(15)]
    half = words[:50] + [f"new{n}" for n in range(50)]
    rows = [(n, " ".join(text), "s") for n, text in enumerate([words, changed, added, half])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 3]


def test_all_stages(spark, tmp_path):
    """Made-up texts: each stage has something to drop, and clean documents reach a shard."""
    chance = random.Random(5)

    def prose(size):
        return " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(size))

    clean, question = [prose(80) for _ in range(12)], prose(20)
    rows = [(n, text, "s") for n, text in enumerate(clean)]
    rows += [(20, prose(49), "s"), (21, "ab cd " * 100, "s"), (22, None, "s"), (23, "", "s"), (24, f"{clean[3]} {prose(4)}", "s"), (25, f"{prose(40)} {question} {prose(40)}", "s"), (26, clean[4], "s")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "source", "shard"]
    kept = found.collect()
    # One of each two copies stays, whichever it is.
    assert sorted({24: 3, 26: 4}.get(x.doc_id, x.doc_id) for x in kept) == list(range(12))
    assert all(0 <= x.shard < 24 and x.text == dict((a, b) for a, b, _ in rows)[x.doc_id] for x in kept)


def test_all_stages_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
