"""Rule out that sets are similar from short rows of bits.

A set's row has one to two bits for each member, and every member flips one of them. What two sets have in
common flips the same bits in both, so their rows never differ in more bits than the sets do in members.
A row is folded by laying its halves over each other, which keeps this true for rows of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedbackforge.llm.set_trie import allowed_difference

#: Pairs that one step compares, and 64-bit words of their rows.
STEP_PAIRS, STEP_WORDS = 1_000_000, 4_000_000


def bit_rows(members: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The row of each set, of a power of two of bits, at least 64."""
    sizes = np.diff(offsets)
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(bits)])
    own = np.repeat(np.arange(len(sizes)), sizes)
    place = (members % bits[own].astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(first[own] + place, minlength=first[-1]) & 1).astype(bool), bitorder="little").tobytes()
    return [odd[a:b] for a, b in zip((first[:-1] // 8).tolist(), (first[1:] // 8).tolist(), strict=True)]


def _pairs(block: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one block whose sizes allow for the similarity, the smaller set first, some at a time."""
    order = np.lexsort((sizes, block))
    block, sizes = block[order], sizes[order]
    # Within a block the partners of a set are the next ones in size, up to a limit.
    keys, most = block * (int(sizes.max(initial=0)) + 1), np.minimum(sizes * 100 // percent, sizes.max(initial=0))
    count = np.searchsorted(keys + sizes, keys + most, "right") - np.arange(len(sizes)) - 1
    steps = np.cumsum(count) // STEP_PAIRS
    for own in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(steps)) + 1):
        left = np.repeat(own, count[own])
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
        yield order[left], order[right]


def _folded(rows: list[bytes], words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of this width and of twice as much as a table, and each set's place in it."""
    usable = np.flatnonzero((words == width) | (words == 2 * width))
    table, place = np.zeros((len(usable), width), dtype=np.uint64), np.zeros(len(rows), dtype=np.int64)
    for n, i in enumerate(usable.tolist()):
        table[n] = np.bitwise_xor.reduce(np.frombuffer(rows[i], dtype=np.uint64).reshape(-1, width), axis=0)
    place[usable] = np.arange(len(usable))
    return table, place


def close_pairs(rows: list[bytes], sizes: np.ndarray, block: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets of one block whose bits allow for the similarity, which is at least 50%."""
    words = np.array([len(row) // 8 for row in rows], dtype=np.int64)
    tables = {width: _folded(rows, words, width) for width in np.unique(words).tolist()}
    found = [np.zeros((2, 0), dtype=np.int64)]
    for left, right in _pairs(block, sizes, percent):
        common = np.minimum(words[left], words[right])
        for width in np.unique(common).tolist():
            table, place = tables[width]
            chosen = np.flatnonzero(common == width)
            for start in range(0, len(chosen), max(1, STEP_WORDS // width)):
                a, b = (x[chosen[start : start + max(1, STEP_WORDS // width)]] for x in (left, right))
                apart = np.bitwise_count(table[place[a]] ^ table[place[b]]).sum(axis=1, dtype=np.int64)
                found.append(np.stack([a, b])[:, apart <= allowed_difference(sizes[a] + sizes[b], percent)])
    left, right = np.concatenate(found, axis=1)
    return left, right
