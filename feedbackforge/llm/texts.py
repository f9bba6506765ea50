"""Vectorised text helpers for operators that run inside Arrow batches.

Texts are handled as one byte array with an offset per document. ASCII bytes never occur inside a
longer UTF-8 character, so words can be split and letters lower-cased byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Blank, tab, line feed, vertical tab, form feed and carriage return end a word.
BLANKS = b" \t\n\x0b\x0c\r"
#: The same rule as a pattern for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of text that one step works on at a time, so that memory doesn't follow the batch size.
SLICE_BYTES = 4_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_class(members: bytes, *, inverted: bool = False) -> np.ndarray:
    """Truth table over the 256 byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return ~table if inverted else table


IS_WORD = byte_class(BLANKS, inverted=True)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of text; a longer text stays whole."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
            yield batch.slice(start, min(stop, len(texts)) - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts as one byte array and the offsets of its documents; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each document the index of its first word.

    The last array has one entry more than there are documents: document i has the words
    first[i] to first[i + 1] - 1.
    """
    inside = is_word[data]
    opens, closes = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    opens[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    opens[borders] = inside[borders]
    closes[1:-1] = inside[:-1] & ~inside[1:]
    closes[borders] = inside[borders - 1]
    closes[-1] = len(data) > 0 and inside[-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    found = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20_011).integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of values[start:end] for each pair; equal runs have equal hashes wherever they stand."""
    size = 1 << max(20, int(len(values)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte."""
    return _byte_codes()[data]


def byte_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings between starts and ends."""
    return range_hashes(byte_symbols(data), starts, ends)


def covered(starts: np.ndarray, width: int | np.ndarray, size: int) -> np.ndarray:
    """Truth value for each of `size` positions: does a span of `width` from one of the starts cover it?"""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(np.minimum(starts + width, size), minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Words joined by single blanks."""
    if not len(starts):
        return b""
    sizes = ends - starts + 1
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    at = np.arange(len(shift)) + shift
    out = data[np.minimum(at, len(data) - 1)]
    out[np.cumsum(sizes) - 1] = 32
    return out[:-1].tobytes()
