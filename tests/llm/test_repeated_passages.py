"""Removal of repeated byte strings and word passages against counting every window."""

import re
from collections import Counter

import numpy as np
import pytest

from feedbackforge.llm import repeats, tables
from feedbackforge.llm.passage_dedup import factor_windows, remove_repeated_passages
from feedbackforge.llm.string_dedup import equal_windows, remove_repeated_strings, repeated_strings


def kept_flags(documents: list, length: int) -> list[list[bool]]:
    windows = Counter(tuple(d[n : n + length]) for d in documents for n in range(len(d) - length + 1))
    flags = []
    for d in documents:
        keep = [True] * len(d)
        for n in range(len(d) - length + 1):
            if windows[tuple(d[n : n + length])] > 1:
                keep[n : n + length] = [False] * length
        flags.append(keep)
    return flags


def by_id(rows):
    return sorted((tuple(x) for x in rows), key=repr)


@pytest.mark.parametrize("length", [20, 200])
def test_byte_strings(document_table, document_rows, length):
    texts = [(row[1] or "").encode() for row in document_rows]
    expected = []
    for row, text, keep in zip(document_rows, texts, kept_flags(texts, length), strict=True):
        gone = "".join("k" if x else "g" for x in keep)
        expected.append((row[0], len(text), gone.count("g"), len(re.findall("g+", gone)), bytearray(b for b, k in zip(text, keep, strict=True) if k)))
    assert by_id(remove_repeated_strings(document_table, length).collect()) == by_id(expected)


@pytest.mark.parametrize("length", [3, 35])
def test_word_passages(document_table, document_rows, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in document_rows]
    expected = [
        (row[0], len(own), keep.count(False), " ".join(w for w, k in zip(own, keep, strict=True) if k))
        for row, own, keep in zip(document_rows, words, kept_flags(words, length), strict=True)
    ]
    assert by_id(remove_repeated_passages(document_table, length).collect()) == by_id(expected)


@pytest.mark.parametrize("matcher", [repeated_strings, factor_windows])
def test_matchers_find_repeated_windows(matcher):
    """Pieces of different lengths, some of them copied, with nothing between them."""
    rng = np.random.default_rng(5)
    for length in (1, 2, 5, 9, 30):
        pieces = [rng.integers(0, 4, size=length + n) for n in rng.integers(0, 90, size=12)]
        pieces += [np.concatenate([pieces[1], pieces[2]]), pieces[3], pieces[4][: length + 3]]
        ends = np.cumsum([len(x) for x in pieces])
        places = np.concatenate([np.arange(b - len(x), b - length + 1) for x, b in zip(pieces, ends, strict=True)])
        symbols = np.concatenate(pieces).astype(np.uint64)
        windows = [tuple(symbols[p : p + length].tolist()) for p in places.tolist()]
        times = Counter(windows)
        assert matcher(symbols, places, length).tolist() == [times[x] > 1 for x in windows]


def test_equal_windows_share_a_number():
    rng = np.random.default_rng(3)
    for length in (1, 2, 5, 9):
        symbols = rng.integers(0, 3, size=400).astype(np.uint64)
        pieces = [(0, 120), (130, 260), (270, 400)]
        places = np.concatenate([np.arange(a, b - length + 1) for a, b in pieces])
        found: dict[int, set] = {}
        for number, place in zip(equal_windows(symbols, places, length).tolist(), places.tolist(), strict=True):
            found.setdefault(number, set()).add(tuple(symbols[place : place + length].tolist()))
        assert all(len(x) == 1 for x in found.values())
        assert len(found) == len({tuple(symbols[p : p + length].tolist()) for p in places})


def test_hot_anchor_is_split_over_blocks(spark, document_table, monkeypatch):
    """With tiny blocks, windows of one anchor are found across blocks, too."""
    from feedbackforge.llm import repeats

    whole = by_id(remove_repeated_strings(document_table, 20).collect())
    monkeypatch.setattr(repeats, "BLOCK_RUNS", 2)
    assert by_id(remove_repeated_strings(document_table, 20).collect()) == whole


def test_empty_table(document_table):
    assert remove_repeated_strings(document_table.limit(0)).count() == 0
    assert remove_repeated_passages(document_table.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [16, 1 << 28])
def test_text_that_occurs_once_is_left_behind(spark, document_table, monkeypatch, bits):
    expected = by_id(remove_repeated_strings(document_table, 20).collect())
    # A crowded table lets runs through that occur once, and joins work without a broadcast too.
    monkeypatch.setattr(repeats, "TABLE_BITS", bits)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    found = remove_repeated_strings(document_table, 20)
    assert by_id(found.collect()) == expected
    # All runs of windows are read to find the repeated ones, and not again for the result.
    assert not [path for path in found.inputFiles() if "/anchored-runs-" in path]
