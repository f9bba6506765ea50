"""Mixing sources against budgets filled by hand."""

import re
from collections import defaultdict

import pytest

from feedbackforge.llm.source_mix import mix_sources, mixed_documents, source_targets


def targets(sizes: dict, weights=(5, 2, 1), repeats=3) -> dict:
    """Share all words by weight; full sources stop and the rest is shared anew."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(names)}
    found, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > repeats * sizes[s]}
        if not full:
            return found | share
        for s in full:
            found[s] = repeats * sizes[s]
            left -= found[s]
        open_ -= full
    return found


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_budgets(document_table, document_rows):
    sizes = defaultdict(int)
    for row in document_rows:
        sizes[row[2]] += len(words(row[1]))
    expected = targets(dict(sizes))
    found = mix_sources(document_table).collect()
    assert len(found) == len(document_rows)
    taken = defaultdict(int)
    for row in found:
        source = row.document.source
        assert row.size == len(words(row.document.text)) and row.source_size == sizes[source]
        assert row.target == pytest.approx(expected[source])
        assert 0 <= row.taken <= 3 * row.size
        taken[source] += row.taken
    for source, total in taken.items():
        assert abs(total - expected[source]) <= 3
    again = mix_sources(document_table.repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 5, "c": 5}, {f"s{n:02}": 60 + n for n in range(20)} | {"hot": 4_000, None: 70}, {"a": 10}, {"a": 10, "b": 10, "c": 0}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {x.source: x.target for x in source_targets(rows, (5, 2, 1), 3).collect()} == pytest.approx(targets(sizes))


def test_mix_holds_the_taken_words(document_table):
    total = sum(row.taken for row in mix_sources(document_table).collect())
    mixed = mixed_documents(document_table)
    assert mixed.columns == document_table.columns
    texts = [row.text for row in mixed.collect()]
    assert sum(len(words(text)) for text in texts) == total


def test_empty_table(document_table):
    assert mix_sources(document_table.limit(0)).count() == 0
    assert mixed_documents(document_table.where("text is null")).count() == 0
