"""Find similar sets with a prefix tree, vectorised for use inside tasks.

Sets are sorted by one global order, that of their members' hashes. The hash range is cut into equal
parts, and each part of a set, a run of members, labels one edge of the tree. Sets that agree in their
first parts share a path, so whatever is known of the path holds for all of them.

Two sets may differ in few members only, so they must agree in at least one of enough parts. The hash
of a part's run therefore also serves as a signature by which similar sets find each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from feedbackforge.llm import texts


def allowed_difference(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Most members that are in one set only, for sets of `total` members together and this similarity."""
    return total * (100 - percent) // (100 + percent)


@lru_cache(maxsize=8)
def size_bands(percent: int) -> np.ndarray:
    """Largest set of each band; sets that can be similar are in the same band or in neighbouring ones."""
    caps = [next(n for n in range(1, 1000) if allowed_difference(2 * (n + 1), percent) > 0)]
    while caps[-1] < 1 << 31:
        caps.append(max(caps[-1] + 1, caps[-1] * 100 // percent))
    return np.array(caps)


def parts_of_band(band: np.ndarray | int, percent: int) -> tuple[np.ndarray | int, np.ndarray | int]:
    """Parts for sets of this band, and in how many of them at least two similar sets agree."""
    most = allowed_difference(2 * size_bands(percent)[band], percent)
    spare = np.where(most > 0, 1 + most // 10, 1)
    return most + spare, spare


@dataclass(frozen=True)
class Runs:
    """Parts of sets: set i has the parts from first[i] to before first[i + 1], and part p the members
    from bounds[p] to before bounds[p + 1]."""

    first: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray


def cut_runs(members: np.ndarray, offsets: np.ndarray, parts: np.ndarray) -> Runs:
    """Cut each sorted set into its number of parts."""
    own = np.repeat(np.arange(len(parts)), np.diff(offsets))
    first = np.concatenate([[0], np.cumsum(parts)])
    part = ((members >> np.uint64(32)) * parts[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    sizes = np.bincount(first[own] + part, minlength=first[-1])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return Runs(first, bounds, texts.range_hashes(members, bounds[:-1], bounds[1:]))


def signatures(members: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sets and their signatures, such that two different, similar sets have one in common.

    A set signs for its own band (step 0) and for the next (step 1), where a larger partner may be. The
    last two arrays are this step, and how many signatures of the step the set can still do without: it has
    one more than these in common with every similar set.

    Signatures have 48 bits, as they are many; a few that are equal by chance only cost a comparison. Runs of very few
    members say little. A set that has fewer of them than the parts in which it agrees with any similar
    set can do without, as it also agrees in another part.
    """
    sizes, few = np.diff(offsets), 25 // (100 - percent)
    band = np.searchsorted(size_bands(percent), sizes)
    found = []
    for step in (0, 1):
        parts, agreeing = parts_of_band(band + step, percent)
        runs = cut_runs(members, offsets, parts)
        own = np.repeat(np.arange(len(parts)), parts)
        place = np.arange(len(own)) - runs.first[own]
        salt = texts.mix((place + (band[own] + step) * (1 << 32)).astype(np.uint64))
        weak = np.diff(runs.bounds) <= few
        needed = np.bincount(own[weak], minlength=len(parts)) >= agreeing
        # Sets of a band with a single part are only similar if they are equal.
        good = (parts[own] > 1) & (~weak | needed[own])
        spare = agreeing - 1 - np.where(needed, 0, np.bincount(own[weak], minlength=len(parts)))
        found.append((own[good], texts.mix(runs.labels + salt)[good] >> np.uint64(16), np.full(good.sum(), step), spare[own[good]]))
    own, signature, step, spare = (np.concatenate(x) for x in zip(*found, strict=True))
    return own, signature, step, spare


def _expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of `count` numbers from `first`: which range, and the number."""
    own = np.repeat(np.arange(len(count)), count)
    return own, np.arange(len(own)) - np.repeat(np.cumsum(count) - count - first, count)


def _shared_bits(members: np.ndarray, first: np.ndarray, count: np.ndarray, block: np.ndarray) -> np.ndarray:
    """One row of bits for each run, such that members that two runs of a block share are common bits.

    Members that only one run of the block has need no bit.
    """
    own, at = _expand(first, count)
    keys = texts.mix(members[at] + block[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct, code, times = np.unique(keys, return_inverse=True, return_counts=True)
    example = np.zeros(len(distinct), dtype=np.int64)
    example[code] = block[own]
    shared = np.flatnonzero(times > 1)
    order = shared[np.argsort(example[shared], kind="stable")]
    place = np.zeros(len(distinct), dtype=np.int64)
    place[order] = np.arange(len(order)) - np.searchsorted(example[order], example[order])
    kept = times[code] > 1
    own, bit = own[kept], place[code[kept]]
    words = int(bit.max(initial=0)) // 64 + 1
    bits = np.zeros((len(count), words), dtype=np.uint64)
    np.bitwise_or.at(bits, (own, bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64))
    return bits


def similar_sets(members: np.ndarray, offsets: np.ndarray, block: np.ndarray, group: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets of one block that are not of the same group.

    The tree is joined with itself from the top, one part of all paths at a time. A pair of nodes stands
    for all pairs of sets below them, and keeps how many members the two paths don't share. It is dropped
    when these, and those that must follow because one side has more members left, exceed what the
    largest sets below allow, or when all sets below are of one group.
    """
    sizes = np.diff(offsets)
    blocks, block = np.unique(block, return_inverse=True)
    largest = np.zeros(len(blocks), dtype=np.int64)
    np.maximum.at(largest, block, sizes)
    parts = np.maximum(1, largest // 16)[block]
    runs = cut_runs(members, offsets, parts)
    node = block.copy()  # of each set, at the current depth
    left = right = np.arange(len(blocks))
    apart = np.zeros(len(blocks), dtype=np.int64)
    found = []
    for depth in range(int(parts.max(initial=0))):
        alive = np.flatnonzero(np.isin(node, np.concatenate([left, right])) & (parts > depth))
        if not len(alive):
            break
        edge = runs.first[alive] + depth
        order = np.lexsort((runs.labels[edge], node[alive]))
        alive, edge = alive[order], edge[order]
        opens = np.ones(len(alive), dtype=bool)
        opens[1:] = (node[alive][1:] != node[alive][:-1]) | (runs.labels[edge][1:] != runs.labels[edge][:-1])
        head = np.flatnonzero(opens)
        parent = node[alive[head]]
        rest = offsets[alive + 1] - runs.bounds[edge + 1]
        low, high, top = np.minimum.reduceat(rest, head), np.maximum.reduceat(rest, head), np.maximum.reduceat(sizes[alive], head)
        first_group, last_group = np.minimum.reduceat(group[alive], head), np.maximum.reduceat(group[alive], head)
        node = np.full(len(node), -1)
        node[alive] = np.cumsum(opens) - 1

        # Children of a node stand together.
        begin, end = np.searchsorted(parent, left, "left"), np.searchsorted(parent, left, "right")
        begin_right, end_right = np.searchsorted(parent, right, "left"), np.searchsorted(parent, right, "right")
        pair, a = _expand(begin, end - begin)
        start = np.where(left[pair] == right[pair], a, begin_right[pair])
        one, b = _expand(start, end_right[pair] - start)
        pair, a = pair[one], a[one]
        left, right, apart = a, b, apart[pair]
        start, count = runs.bounds[edge[head]], runs.bounds[edge[head] + 1] - runs.bounds[edge[head]]
        bits = _shared_bits(members, start, count, block[alive[head]])
        common = np.zeros(len(left), dtype=np.int64)
        for word in range(bits.shape[1]):
            common += np.bitwise_count(bits[left, word] & bits[right, word])
        apart += np.where(left == right, 0, count[left] + count[right] - 2 * common)
        ahead = np.maximum(0, np.maximum(low[left] - high[right], low[right] - high[left]))
        one_group = (np.minimum(first_group[left], first_group[right]) == np.maximum(last_group[left], last_group[right]))
        good = (apart + ahead <= allowed_difference(top[left] + top[right], percent)) & ~one_group
        left, right, apart = left[good], right[good], apart[good]

        # Paths of a block end at the same depth, where equal sets share a node.
        ended = parts[alive[head[left]]] == depth + 1
        if ended.any():
            below = np.diff(np.append(head, len(alive)))
            pair, one = _expand(head[left[ended]], below[left[ended]])
            other, two = _expand(head[right[ended]][pair], below[right[ended]][pair])
            found.append((alive[one[other]], alive[two]))
            left, right, apart = left[~ended], right[~ended], apart[~ended]
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    left, right = np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])
    good = group[left] != group[right]
    return left[good], right[good]
