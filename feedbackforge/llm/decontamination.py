"""Find benchmark passages in training documents through a broadcast set of their word windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackforge.llm import texts
from feedbackforge.llm.tables import stored

#: Bytes of benchmark text that are indexed and sent to every executor at once. So much text makes an index of about
#: 110 MB, which takes 460 MB of memory while it is built. A larger benchmark takes several passes.
INDEX_BYTES = 8_000_000

#: ASCII letters and digits, and all other characters beyond ASCII, make words.
IS_LETTER = texts.byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = texts.text_bytes(column)
    data = texts.LOWER[data]
    return data, *texts.word_spans(data, offsets, IS_LETTER)


@dataclass
class WindowIndex:
    """Distinct windows of benchmark items by their length in words.

    For each length: sorted hashes, the place of each window's first word, the bounds of its items, and these items.
    """

    names: list[str]
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    text: bytes
    starts: np.ndarray
    ends: np.ndarray

    def matches(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in hashes, window) with equal hashes."""
        known = self.windows[length][0]
        maybe = np.flatnonzero(self.filters[length][(hashes >> np.uint64(42)).astype(np.int64)])
        low, high = np.searchsorted(known, hashes[maybe], "left"), np.searchsorted(known, hashes[maybe], "right")
        count = high - low
        return np.repeat(maybe, count), np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)

    def __post_init__(self) -> None:
        self.filters = {}
        for length, (hashes, *_) in self.windows.items():
            self.filters[length] = np.zeros(1 << 22, dtype=bool)
            self.filters[length][(hashes >> np.uint64(42)).astype(np.int64)] = True


def index_items(items: pa.Table, length: int) -> WindowIndex:
    """Index the windows of items (item_id, text); an item of fewer words is one window."""
    data, starts, ends, first = _words(items.column("text").combine_chunks())
    sizes = np.diff(first)
    text = texts.joined_words(data, starts, ends)
    closes = np.cumsum(ends - starts + 1) - 1
    opens = closes - (ends - starts)
    windows = {}
    for width in sorted({length, *sizes[(sizes > 0) & (sizes < length)].tolist()}):
        mine = np.flatnonzero(sizes >= length if width == length else sizes == width)
        count = sizes[mine] - width + 1
        item = np.repeat(mine, count)
        place = np.arange(len(item)) + np.repeat(first[mine] - (np.cumsum(count) - count), count)
        hashes = texts.range_hashes(texts.byte_range_hashes(data, starts, ends), place, place + width)
        order = np.argsort(hashes, kind="stable")
        hashes, item, place = hashes[order], item[order], place[order]
        # A phrase that many items share is kept once, with all of them.
        new = np.ones(len(hashes), dtype=bool)
        for k in (np.flatnonzero(hashes[1:] == hashes[:-1]) + 1).tolist():
            a, b = place[k - 1], place[k]
            new[k] = text[opens[a] : closes[a + width - 1]] != text[opens[b] : closes[b + width - 1]]
        kept = np.flatnonzero(new)
        windows[width] = hashes[kept], place[kept], np.append(kept, len(hashes)), item
    return WindowIndex(["" if x is None else str(x) for x in items.column("item_id").to_pylist()], windows, text, opens, closes)


def _scan(batch: pa.RecordBatch, index: WindowIndex) -> pa.RecordBatch:
    data, starts, ends, first = _words(batch.column("text"))
    document = np.repeat(np.arange(len(batch)), np.diff(first))
    words = texts.byte_range_hashes(data, starts, ends)
    hit = np.zeros(len(words) + 1, dtype=np.int64)
    earlier = batch.column("spans")
    for own, span in zip(np.repeat(np.arange(len(batch)), np.diff(np.asarray(earlier.offsets))).tolist(), earlier.flatten().to_pylist(), strict=True):
        hit[first[own] + span["start"]] += 1
        hit[first[own] + span["end"]] -= 1
    names = [set(x) for x in batch.column("items").to_pylist()]
    for width in index.windows:
        places = np.arange(max(0, len(words) - width + 1))
        if not len(places):
            continue
        places = places[document[places] == document[places + width - 1]]
        at, window = index.matches(texts.range_hashes(words, places, places + width), width)
        _, begin, bounds, item = index.windows[width]
        found = set()
        for place, k in zip(places[at].tolist(), window.tolist(), strict=True):
            low = begin[k]
            # Equal hashes are only a hint: the words themselves are compared.
            if texts.joined_words(data, starts[place : place + width], ends[place : place + width]) == index.text[index.starts[low] : index.ends[low + width - 1]]:
                hit[place] += 1
                hit[place + width] -= 1
                found.add((document[place], k))
        for own, k in found:
            names[own].update(index.names[x] for x in item[bounds[k] : bounds[k + 1]])
    covered = np.cumsum(hit)[:-1] > 0
    opens, closes = covered.copy(), covered.copy()
    inner = document[1:] == document[:-1]
    opens[1:] &= ~(covered[:-1] & inner)
    closes[:-1] &= ~(covered[1:] & inner)
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    own = document[opens]
    spans = pa.StructArray.from_arrays([pa.array((opens - first[own]).astype(np.int32)), pa.array((closes - first[own]).astype(np.int32))], names=["start", "end"])
    return pa.RecordBatch.from_arrays(
        [
            batch.column("document"),
            batch.column("text"),
            pa.array(np.diff(first)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(len(batch) + 1)).astype(np.int32)), spans),
            pa.array([sorted(x) for x in names], pa.list_(pa.string())),
        ],
        names=["document", "text", "n_words", "spans", "items"],
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = 13, words_per_hit: int = 20) -> DataFrame:
    """Mark the words of documents that stand in a window of a benchmark item.

    A window is `length` consecutive words of an item; an item of fewer words is one window. Words are
    runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case. A document is
    contaminated if such windows cover at least one in `words_per_hit` of its words. Texts that are null or without words match
    nothing. Items with the same item_id count as one, and a missing item_id as an empty one.

    Returns document (a struct with all input columns), n_words, spans (the covered words, as start and
    end), items (the item_ids found, sorted as strings), n_hit and contaminated.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + volume // INDEX_BYTES
    found = documents.select(
        F.struct("*").alias("document"), "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    schema = found.schema
    for turn in range(passes):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn)
        index = documents.sparkSession.sparkContext.broadcast(index_items(mine.toArrow(), length))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in texts.slices(batches):
                yield _scan(batch, index.value)

        found = found.mapInArrow(scan, schema)
        if turn + 1 < passes:
            found = stored(found, "benchmark-hits")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.drop("text").withColumn("n_hit", hits).withColumn("contaminated", (F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words")))
