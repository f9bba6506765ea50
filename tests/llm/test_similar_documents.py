"""Groups of similar documents against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from feedbackforge.llm import set_trie, similar_documents
from feedbackforge.llm.components import smallest_linked, smallest_reachable


def shingles(text, width):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[n : n + width]) for n in range(max(1, len(own) - width + 1))} if own else set()


def near_copies():
    """Made-up texts: originals of many sizes with lightly edited copies, also copies of copies."""
    rng = random.Random(5)
    rows = []
    for group in range(8):
        words = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice([1, 2, 3, 12, 40, 150, 400]))]
        for _ in range(rng.choice([1, 3, 12])):
            rows.append((len(rows) * 7 % 101, " ".join(words), f"group {group}"))
            words = list(words)
            for _ in range(rng.randrange(1 + len(words) // 60 + (len(words) > 10))):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    return rows


def expected_groups(rows, width, percent):
    sets = [shingles(row[1], width) for row in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {}
    for row, own in zip(rows, label, strict=True):
        if row[0] is not None:
            smallest[own] = min(row[0], smallest.get(own, row[0]))
    return [(row[0], len(s), smallest.get(own)) for row, s, own in zip(rows, sets, label, strict=True)], [smallest.get(own) for own in set(label)]


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1024), (5, 80, 1024), (3, 90, 2), (5, 80, 3)])
def test_groups(spark, document_rows, width, percent, block, monkeypatch):
    from feedbackforge.session import ship_package

    ship_package(spark)
    monkeypatch.setattr(similar_documents, "BLOCK_SETS", block)
    rows = [(row[0], row[1], row[3]) for row in document_rows] + [(row[0] + 1000, *row[1:]) for row in near_copies()]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)
    found = similar_documents.similar_documents(table, width, percent).collect()
    expected, one_of_each = expected_groups(rows, width, percent)
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)

    kept = similar_documents.drop_similar_documents(table, width, percent)
    assert kept.columns == table.columns
    assert sorted((row.doc_id for row in kept.collect()), key=repr) == sorted(one_of_each, key=repr)


def test_joined_tree_finds_all_pairs():
    rng = np.random.default_rng(2)
    for percent in (80, 90):
        sets: list[set] = []
        for size in (1, 9, 10, 11, 20, 60, 300):
            base = rng.integers(0, 1 << 63, size=size, dtype=np.uint64).tolist()
            for _ in range(5):
                own = set(base) - set(base[: rng.integers(0, size // 9 + 1)]) | set(rng.integers(0, 1 << 63, size=rng.integers(0, size // 9 + 1)).tolist())
                if own and own not in sets:
                    sets.append(own)
        members = np.concatenate([np.array(sorted(x), dtype=np.uint64) for x in sets])
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
        expected = {(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])}
        left, right = set_trie.similar_sets(members, offsets, np.zeros(len(sets), dtype=np.int64), np.arange(len(sets)), percent)
        assert sorted((min(x), max(x)) for x in zip(left.tolist(), right.tolist(), strict=True)) == sorted(expected)
        signed: dict[tuple, set] = {}
        for own, signature, step, spare in zip(*(x.tolist() for x in set_trie.signatures(members, offsets, percent)), strict=True):
            signed.setdefault((own, step), set()).add((signature, spare))
        for i, j in expected:
            shared = [(a, b) for x in (0, 1) for y in (0, 1) for a in [signed.get((i, x), set())] for b in [signed.get((j, y), set())] if {n for n, _ in a} & {n for n, _ in b}]
            assert any(len({n for n, _ in a} & {n for n, _ in b}) > max(spare for _, spare in a | b) for a, b in shared)


@pytest.mark.parametrize(("crowd", "size"), [(1000, 7), (3, 7), (3, 50), (1000, 1000)])
def test_lonely_signatures_go(crowd, size, monkeypatch):
    """Sorted rows in small batches: shared signatures stay, each with one count for all of its sets."""
    import pyarrow as pa

    monkeypatch.setattr(similar_documents, "CROWD", crowd)
    rng = random.Random(size)
    rows = sorted((min(rng.randrange(60), rng.randrange(60)), rng.randrange(30), 2) for _ in range(200))
    batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[n : n + size])], names=["signature", "node", "spare"]) for n in range(0, len(rows), size)]
    found = [tuple(row.values()) for batch in similar_documents._drop_lonely(iter(batches)) for row in batch.to_pylist()]
    sets: dict[int, set] = {}
    for signature, node, _ in rows:
        sets.setdefault(signature, set()).add(node)
    edges = {rows[0][0], rows[-1][0]}
    assert sorted(row[:2] for row in found) == sorted({row[:2] for row in rows if len(sets[row[0]]) > 1 or row[0] in edges})
    counts = {row[0]: {other[3] for other in found if other[0] == row[0]} for row in found}
    assert all(len(x) == 1 for x in counts.values())


def test_components(spark):
    rng = random.Random(1)
    links = [(n, n + 1) for n in range(100, 140)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    label = {n: n for link in links for n in link}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {n: low if x == high else x for n, x in label.items()}
    found = smallest_reachable(spark.createDataFrame(links, "node long, other long")).collect()
    assert {x.node: x.root for x in found} == {n: x for n, x in label.items() if n != x}
    inside = smallest_linked(150, *np.array(links).T)
    assert {n: x for n, x in enumerate(inside.tolist()) if n != x} == {n: x for n, x in label.items() if n != x}


def test_empty_table(document_table):
    assert similar_documents.similar_documents(document_table.limit(0)).count() == 0
    assert similar_documents.drop_similar_documents(document_table.where("text is null")).count() == 1


@pytest.mark.parametrize("step", [50, 1_000_000])
def test_bits_never_rule_out_similar_sets(step, monkeypatch):
    """Sets of all sizes with copies that differ in as much as is allowed, next to others."""
    from feedbackforge.llm import set_bits

    monkeypatch.setattr(set_bits, "STEP_PAIRS", step)
    monkeypatch.setattr(set_bits, "STEP_WORDS", step)
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        sets = []
        for size in (1, 4, 9, 63, 64, 65, 130, 500, 1030):
            base = rng.integers(0, 1 << 63, size=2 * size, dtype=np.uint64).tolist()
            for step in np.linspace(0, size // 4, 6).astype(int).tolist():
                sets += [set(base[step : size + step]), set(base[step:size]) or {1}, set(base[size - step : 2 * size])]
        members = np.concatenate([np.array(sorted(x), dtype=np.uint64) for x in sets])
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
        block = np.arange(len(sets)) % 2
        left, right = set_bits.close_pairs(set_bits.bit_rows(members, offsets), np.diff(offsets), block, percent)
        found = {(min(x), max(x)) for x in zip(left.tolist(), right.tolist(), strict=True)}
        every = {(i, j) for j in range(len(sets)) for i in range(j) if block[i] == block[j]}
        similar = {(i, j) for i, j in every if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])}
        assert similar <= found <= every
        assert len(found) < 0.5 * len(every)
