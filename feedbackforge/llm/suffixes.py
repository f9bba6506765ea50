"""Suffix order of symbol sequences by prefix doubling, vectorised for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _order_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """Positions that sort keys below 2^bits."""
    own = max(1, (len(keys) - 1).bit_length())
    if bits + own > 64:
        return np.argsort(keys, kind="stable")
    packed = (keys << np.uint64(own)) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << own) - 1)).astype(np.int64)


@dataclass
class SuffixOrder:
    """Rotations of a sequence in sorted order.

    order[slot] is where the slot's rotation starts. Rotations that agree in more symbols than were
    compared stand together in any order. levels holds, for each compared width, every position's
    rank by that many symbols.
    """

    codes: np.ndarray
    order: np.ndarray
    levels: list[tuple[int, np.ndarray]] = field(default_factory=list)

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many leading symbols the rotations at left and right share, below twice the top width."""
        left, right, size = left.copy(), right.copy(), len(self.codes)
        shared = np.zeros(len(left), dtype=np.int64)
        for width, rank in reversed(self.levels):
            step = np.where(rank[left % size] == rank[right % size], width, 0)
            shared += step
            left += step
            right += step
        alive = np.ones(len(left), dtype=bool)
        for _ in range(self.levels[0][0] - 1):
            alive &= self.codes[left % size] == self.codes[right % size]
            shared += alive
            left += 1
            right += 1
        return shared


def sort_suffixes(codes: np.ndarray, depth: int | None = None, *, keep_levels: bool = False) -> SuffixOrder:
    """Sort all rotations by their first `depth` symbols at least, or until no two agree.

    codes are small non-negative numbers. Without a depth the rotations must be distinct.
    """
    size = len(codes)
    if not size:
        return SuffixOrder(codes, np.zeros(0, dtype=np.int64))
    bits, own = max(1, int(codes.max()).bit_length()), max(1, (size - 1).bit_length())
    width = max(1, (64 - own) // bits)
    symbols = codes.astype(np.uint64)
    key = np.zeros(size, dtype=np.uint64)
    for step in range(width):
        key = (key << np.uint64(bits)) | np.roll(symbols, -step)
    order = _order_of(key, bits * width)
    slots = np.arange(size)
    rank = np.empty(size, dtype=np.uint32 if size < 1 << 32 else np.uint64)
    ordered = key[order]
    levels = []
    while True:
        opens = np.ones(len(slots), dtype=bool)
        opens[1:] = ordered[1:] != ordered[:-1]
        first = np.maximum.accumulate(np.where(opens, slots, 0))
        rank[order[slots]] = first
        if keep_levels:
            levels.append((width, rank.copy()))
        tied = ~opens
        tied[:-1] |= ~opens[1:]
        slots = slots[tied]
        if not len(slots) or (depth is not None and width >= depth):
            return SuffixOrder(codes, order, levels)
        at = order[slots]
        ordered = (rank[at].astype(np.uint64) << np.uint64(own)) | rank[(at + width) % size].astype(np.uint64)
        moved = _order_of(ordered, 2 * own)
        order[slots] = at[moved]
        ordered = ordered[moved]
        width *= 2
