"""Remove passages of words that occur more than once, by relative Lempel-Ziv parsing.

Pieces of documents that may hold the same passages are gathered in blocks, and each block is the indexed
reference for its pieces. A piece is factored greedily: the next factor is the longest string that the
reference holds at another place. A factor of the wanted length is a duplicate span. A duplicate passage can
also begin inside one factor and end in the next, so the places shortly before each factor's end are looked
up as well.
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


def factor_windows(symbols: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Truth value for each window that starts at the places: is it in a factor, or across the end of one, that
    the reference holds at another place?

    Places that follow one another are one piece of a document and are factored together.
    """
    codes = np.unique(symbols, return_inverse=True)[1]
    index = sort_suffixes(codes, length, keep_levels=True)
    slot = np.empty(len(codes), dtype=np.int64)
    slot[index.order] = np.arange(len(codes))
    sorted_places = np.argsort(slot[places])
    reference = places[sorted_places]
    shared = np.zeros(len(places) + 1, dtype=np.int64)
    opens = np.concatenate([[0], np.flatnonzero(np.diff(places) != 1) + 1])
    closes = np.append(opens[1:], len(places))
    # What follows a piece belongs to another document, so no match goes beyond the piece's last window.
    room = (np.repeat(closes, closes - opens) - np.arange(len(places)) + length - 1)[sorted_places]
    shared[1:-1] = np.minimum(index.common_prefixes(reference[:-1], reference[1:]), np.minimum(room[:-1], room[1:]))
    longest = np.empty(len(places), dtype=np.int64)
    longest[sorted_places] = np.maximum(shared[:-1], shared[1:])

    duplicate = np.zeros(len(places) + 1, dtype=np.int64)
    at, end = opens, closes
    while len(at):
        factor = np.maximum(longest[at], 1)
        # Windows inside the factor: all of them are in the reference where the factor is.
        inside = np.minimum(np.maximum(factor - length + 1, 0), end - at)
        np.add.at(duplicate, at, 1)
        np.add.at(duplicate, at + inside, -1)
        # Windows that cross the factor's end are checked one by one.
        behind = np.minimum(at + factor, end)
        crossing = behind - (at + inside)
        own = np.repeat(np.arange(len(at)), crossing)
        looked = np.arange(len(own)) + np.repeat(at + inside - (np.cumsum(crossing) - crossing), crossing)
        looked = looked[longest[looked] >= length]
        np.add.at(duplicate, looked, 1)
        np.add.at(duplicate, looked + 1, -1)
        more = behind < end
        at, end = behind[more], end[more]
    return np.cumsum(duplicate[:-1]) > 0


def remove_repeated_passages(documents: DataFrame, length: int = 35) -> DataFrame:
    """Drop every word that a passage of `length` words covers which also starts anywhere else.

    Words are runs without ASCII white space and are compared as they are. All copies go, the first one
    included, and passages are judged on the input. documents has the columns doc_id and text; others
    are ignored. A null text has no words. Rows that are equal in both columns are copies of each other.

    Returns one row for each input row: doc_id, n_words, n_removed and kept, the remaining words joined
    by single blanks.
    """
    what = Repeats(by_word=True, length=length, gram=max(1, length // 2), matcher=factor_windows)
    keyed = documents.select("doc_id", "text", row_key().alias("key"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            data, offsets = texts.text_bytes(batch.column("text"))
            starts, ends, first = texts.word_spans(data, offsets)
            gone = repeated_symbols(batch.column("runs"), first, length)
            totals = np.concatenate([[0], np.cumsum(gone)])
            kept = [
                texts.joined_words(data, starts[a:b][~gone[a:b]], ends[a:b][~gone[a:b]])
                for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(totals[first[1:]] - totals[first[:-1]]), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = repeated_windows(keyed.select("key", "text"), what)
    return keyed.join(found, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, kept string"
    )
