"""Reject documents that mostly repeat themselves, by the suffix array of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackforge.llm import texts
from feedbackforge.llm.suffixes import sort_suffixes

#: A repeated string counts from this many words.
REPEAT_WORDS = 10
#: Largest share of a document's words that repeated strings may cover.
COVERED_SHARE = 0.3
#: Largest share of a document's words that the longest repeated string may have.
LONGEST_SHARE = 0.2

_TEXT_COLUMNS = "word_chars long, n_symbols long, n_dup_lines long"
_WORD_COLUMNS = "n_words long, n_repeat_words long, n_covered long, longest_repeat long"


def longest_repeats(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest string of words that starts there and also starts
    elsewhere in the same document.

    words are hashes; document i has those from first[i] to before first[i + 1].
    """
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # An end mark follows each document; words of two documents never equal one another.
    place = np.arange(len(words)) + document
    marked = np.zeros(len(words) + len(first) - 1, dtype=np.uint64)
    marked[place] = texts.mix(words + document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ends = first[1:] + np.arange(len(first) - 1)
    codes, distinct = pd.factorize(marked)
    codes[ends] = len(distinct) + np.arange(len(ends))
    index = sort_suffixes(codes, keep_levels=True)
    shared = np.zeros(len(codes) + 1, dtype=np.int64)
    shared[1:-1] = index.common_prefixes(index.order[:-1], index.order[1:])
    longest = np.empty(len(codes), dtype=np.int64)
    longest[index.order] = np.maximum(shared[:-1], shared[1:])
    return longest[place]


def _word_measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, ends, first = texts.word_spans(data, offsets)
    if not len(starts):
        return [np.zeros(len(offsets) - 1, dtype=np.int64)] * 4
    longest = longest_repeats(texts.byte_range_hashes(data, starts, ends), first)

    def total(covered: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(covered)])
        return sums[first[1:]] - sums[first[:-1]]

    triples = np.flatnonzero(longest >= 3)
    strings = np.flatnonzero(longest >= REPEAT_WORDS)
    top = np.zeros(len(first) - 1, dtype=np.int64)
    full = np.flatnonzero(np.diff(first))
    top[full] = np.maximum.reduceat(longest, first[:-1][full])
    return [np.diff(first), total(texts.covered(triples, 3, len(longest))), total(texts.covered(strings, longest[strings], len(longest))), top]


def judge_repetition(documents: DataFrame) -> DataFrame:
    """Measure each document and say whether to keep it.

    A document fails at once if it has under 50 words, or if over half of them stand in 3-word windows
    that the text has twice. Otherwise its repeated strings of REPEAT_WORDS words or more decide: they
    may cover COVERED_SHARE of the words, and the longest may have LONGEST_SHARE of them. A null text
    has no words and fails.

    Returns document (a struct with all input columns), the measures, base_failed and kept.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(texts.WORD_PATTERN))
    measured = documents.select(
        F.struct("*").alias("document"),
        "text",
        F.char_length(F.translate(text, texts.BLANKS.decode(), "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda full: F.size(full) - F.size(F.array_distinct(full)))[0].cast("long").alias("n_dup_lines"),
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            columns = [batch.column(x) for x in ("document", "word_chars", "n_symbols", "n_dup_lines")]
            found = [pa.array(x) for x in _word_measures(*texts.text_bytes(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(columns + found, names=["document", *(x.split()[0] for x in f"{_TEXT_COLUMNS}, {_WORD_COLUMNS}".split(", "))])

    kind = measured.schema["document"].dataType.simpleString()
    words = F.col("n_words")
    return (
        measured.mapInArrow(measure, f"document {kind}, {_TEXT_COLUMNS}, {_WORD_COLUMNS}")
        .withColumn("base_failed", (words < 50) | (100 * F.col("n_repeat_words") > 50 * words))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_covered") <= COVERED_SHARE * words) & (F.col("longest_repeat") <= LONGEST_SHARE * words))
    )
