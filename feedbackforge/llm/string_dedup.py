"""Remove byte strings that occur more than once, found on Burrows-Wheeler transforms.

The transform of a block is extended backwards breadth-first: the interval of all suffixes that start
with some string leads to one interval for each byte that precedes it. Borders between intervals thus
appear in order of the prefix length that the suffixes on both sides share. The search stops at the
wanted length; suffixes without a border between them share at least so many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedbackforge.llm import texts
from feedbackforge.llm.repeats import Repeats, repeated_symbols, repeated_windows
from feedbackforge.llm.suffixes import sort_suffixes
from feedbackforge.llm.tables import row_key


def prefix_borders(codes: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Truth value for each slot of the suffix order: does its suffix share fewer than `length` symbols
    with the one before?

    The order needs to be right for the first `length` symbols only.
    """
    size = len(order)
    border = np.zeros(size + 1, dtype=bool)
    border[[0, size]] = True
    transform = codes[order - 1]
    by_symbol = np.argsort(transform.astype(np.uint8 if codes.max() < 256 else np.int64), kind="stable")
    step = np.empty(size, dtype=np.int64)  # where the suffix one symbol longer stands
    step[by_symbol] = np.arange(size)

    # Equal neighbours in the transform move together, so intervals are searched run by run.
    changed = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    run_first = np.concatenate([[0], changed])
    run_last = np.concatenate([changed - 1, [size - 1]])
    run_of = np.zeros(size, dtype=np.int64)
    run_of[changed] = 1
    run_of = np.cumsum(run_of)
    same = np.argsort(transform[run_first], kind="stable")
    joined = transform[run_first[same[1:]]] == transform[run_first[same[:-1]]]
    next_run = np.full(len(run_first), len(run_first))
    next_run[same[:-1][joined]] = same[1:][joined]
    previous_run = np.full(len(run_first), -1)
    previous_run[same[1:][joined]] = same[:-1][joined]

    low, high = np.array([0]), np.array([size - 1])
    for _ in range(length):
        if not len(low):
            break
        first, last = run_of[low], run_of[high]
        runs = last - first + 1
        own = np.repeat(np.arange(len(low)), runs)
        at = np.arange(len(own)) + np.repeat(first - (np.cumsum(runs) - runs), runs)
        begins = previous_run[at] < first[own]
        ends = next_run[at] > last[own]
        # Extended intervals don't overlap, so sorting pairs their two ends.
        low = np.sort(step[np.maximum(run_first[at[begins]], low[own[begins]])])
        high = np.sort(step[np.minimum(run_last[at[ends]], high[own[ends]])])
        new = ~border[high + 1]
        low, high = low[new], high[new]
        border[high + 1] = True
    return border[:-1]


def equal_windows(symbols: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Number the windows that start at the places; equal windows get the same number."""
    codes = np.unique(symbols, return_inverse=True)[1]
    order = sort_suffixes(codes, length).order
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(prefix_borders(codes, order, length)) - 1
    return np.unique(group[places], return_inverse=True)[1]


def repeated_strings(symbols: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Truth value for each window that starts at the places: does an equal one start at another?"""
    group = equal_windows(symbols, places, length)
    return np.bincount(group)[group] > 1


def remove_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """Drop every byte that a string of `length` bytes covers which also starts anywhere else.

    All copies go, the first one included, and strings are judged on the input. documents has the
    columns doc_id and text; others are ignored. A null text is empty. Rows that are equal in both columns
    are copies of each other.

    Returns one row for each input row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the remaining bytes. A cut may fall inside a character, so kept is binary.
    """
    what = Repeats(by_word=False, length=length, gram=length // 2, matcher=repeated_strings)
    keyed = documents.select("doc_id", "text", row_key().alias("key"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            data, offsets = texts.text_bytes(batch.column("text"))
            gone = repeated_symbols(batch.column("runs"), offsets, length)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            borders = offsets[:-1][np.diff(offsets) > 0]
            opens[borders] = gone[borders]
            totals = np.concatenate([[0], np.cumsum(gone)])
            spans = np.concatenate([[0], np.cumsum(opens)])
            removed = totals[offsets[1:]] - totals[offsets[:-1]]
            kept_offsets = offsets - totals[offsets]
            kept = pa.Array.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(kept_offsets.astype(np.int64)), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans[offsets[1:]] - spans[offsets[:-1]]), kept.cast(pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = repeated_windows(keyed.select("key", "text"), what)
    return keyed.join(found, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
