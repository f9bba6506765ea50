"""Simple-8b coding of id lists: each 64-bit word holds a 4-bit selector and as many ids as fit.

The selector says how many ids of which width the other 60 bits hold. Ids of more than 60 bits stand
in a separate list, and an escape word gives their place in it. Every block of BLOCK_IDS ids starts a
new word, and the list of these words lets a reader decode any block, or all of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 1_024
#: Ids per word and bits per id, by selector. Selector 0 is the escape.
LAYOUTS = (
    (1, 60), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
    (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
_COUNTS = np.array([count for count, _ in LAYOUTS])


@dataclass(frozen=True)
class PackedIds:
    words: np.ndarray
    #: Index of the first word of each block.
    blocks: np.ndarray
    #: Ids that need more than 60 bits.
    large: np.ndarray


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each id, the selector of the word that would start there."""
    size = len(ids)
    # Exact up to 2^53; beyond, a number may seem a bit wider, which costs an escape at most.
    widest = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)  # of the ids that a word would take
    left = (BLOCK_IDS - np.arange(size) % BLOCK_IDS).astype(np.int16)
    left[size - size % BLOCK_IDS :] = np.arange(size % BLOCK_IDS, 0, -1)
    chosen = np.zeros(size, dtype=np.uint8)
    reach = 1
    for selector in range(len(LAYOUTS) - 1, 0, -1):
        count, width = LAYOUTS[selector]
        while reach < count <= size:
            step = min(reach, count - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        chosen[(widest <= width) & (left >= count)] = selector
    return chosen


def pack(ids: np.ndarray) -> PackedIds:
    """Code unsigned 64-bit ids; each word takes as many as possible."""
    ids = ids.astype(np.uint64)
    selectors = _selectors(ids)
    starts = np.zeros(len(ids), dtype=bool)
    at = np.arange(0, len(ids), BLOCK_IDS)
    stop = np.minimum(at + BLOCK_IDS, len(ids))
    while len(at):  # one word of every block at a time
        starts[at] = True
        at = at + _COUNTS[selectors[at]]
        at, stop = at[at < stop], stop[at < stop]
    places = np.flatnonzero(starts)
    chosen = selectors[places].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen).tolist():
        count, width = LAYOUTS[selector]
        mine = np.flatnonzero(chosen == selector)
        if selector == 0:
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
        elif width:
            for k in range(count):
                words[mine] |= ids[places[mine] + k] << np.uint64(width * k)
    return PackedIds(words, np.searchsorted(places, np.arange(0, len(ids), BLOCK_IDS)).astype(np.uint32), ids[places[chosen == 0]])


def unpack(packed: PackedIds, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of all blocks, or of those from first_block to before last_block."""
    bounds = np.append(packed.blocks.astype(np.int64), len(packed.words))
    words = packed.words[bounds[first_block] : bounds[-1 if last_block is None else last_block]]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_COUNTS[selectors])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for selector in np.unique(selectors).tolist():
        count, width = LAYOUTS[selector]
        mine = np.flatnonzero(selectors == selector)
        values = words[mine] & np.uint64((1 << 60) - 1)
        if selector == 0:
            ids[ends[mine] - 1] = packed.large[values.astype(np.int64)]
        elif width:
            mask = np.uint64((1 << width) - 1)
            for k in range(count):
                ids[ends[mine] - count + k] = (values >> np.uint64(width * k)) & mask
    return ids
