"""Find passages that occur more than once in a collection, in shuffles that follow its size.

A window is `length` consecutive symbols (bytes or words) of one document. Within each window, the
run of `gram` symbols with the smallest hash is its anchor. Equal windows have equal anchors, so only
windows that share an anchor need comparing:

1. every run of windows with one anchor becomes a short row (anchor, hash of the run's text, place);
2. rows are counted by anchor and by text. An anchor seen once has no repeated window, so a bit table of
   the other anchors leaves out most of its rows, without a shuffle; runs with the same text repeat as a whole;
3. what is left, one run of each text, is cut from the documents and dealt by anchor to blocks, where
   a matcher compares the windows symbol by symbol;
4. anchors with very many different runs are dealt to several blocks. Each block then passes on one
   hash for every distinct window, and windows that occur in two blocks are found from these.

Counts are added up before they are shuffled, so a passage that very many documents share sends few rows.
No task gets all rows of an anchor, and no pair of documents is ever listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackforge.llm import texts
from feedbackforge.llm.tables import if_small, stored

#: Runs of one anchor that a block takes; more are split over several blocks.
BLOCK_RUNS = 4_096
#: Symbols that a matcher gets at a time, give or take one block.
BLOCK_SYMBOLS = 1_000_000
#: Most bits of the table of repeated anchors. A crowded table lets more runs through, which later steps sort out.
TABLE_BITS = 1 << 28
#: Bits of the table that one group of anchors fills.
PART_BITS = 1 << 20

#: Gets the symbols of many runs, the places where their windows start, and the windows' length.
#: Returns for each window whether an equal one starts at another of the places.
Matcher = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeated window, and how blocks are searched."""

    by_word: bool
    length: int
    gram: int
    matcher: Matcher

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashable symbols, where each document's begin, and the first and last byte of every symbol."""
        if not self.by_word:
            places = np.arange(len(data))
            return texts.byte_symbols(data), offsets, places, places + 1
        starts, ends, first = texts.word_spans(data, offsets)
        return texts.byte_range_hashes(data, starts, ends), first, starts, ends


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive keys."""
    reach = 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - (width - reach)], keys[width - reach :]) if reach < width else keys


def _anchored_runs(batch: pa.RecordBatch, what: Repeats) -> pa.RecordBatch | None:
    data, offsets = texts.text_bytes(batch.column("text"))
    symbols, first, _, _ = what.symbols(data, offsets)
    windows = len(symbols) - what.length + 1
    if windows <= 0:
        return None
    places = np.arange(len(symbols) - what.gram + 1)
    hashes = texts.range_hashes(symbols, places, places + what.gram)
    # The low half holds the place, so that the leftmost of equal hashes wins.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    anchor = (_smallest(keys, what.length - what.gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = document[:windows] == document[what.length - 1 :]
    opens = whole.copy()
    opens[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (document[1:windows] != document[: windows - 1])
    starts = np.flatnonzero(opens)
    if not len(starts):
        return None
    # A run ends where the next one opens or where its document has no further window.
    last_window = first[document[starts] + 1] - what.length
    ends = np.minimum(np.append(starts[1:] - 1, windows - 1), last_window)
    own = document[starts]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(hashes[anchor[starts]].view(np.int64)),
            pa.array(texts.range_hashes(symbols, starts, ends + what.length).view(np.int64)),
            batch.column("key").take(pa.array(own)),
            pa.array((starts - first[own]).astype(np.int32)),
            pa.array((ends - starts + 1).astype(np.int32)),
        ],
        names=["anchor", "run", "key", "start", "windows"],
    )


def _cut_runs(batch: pa.RecordBatch, what: Repeats) -> pa.RecordBatch:
    """The text of each wanted run, cut from its document."""
    data, offsets = texts.text_bytes(batch.column("text"))
    _, first, opens, closes = what.symbols(data, offsets)
    wanted = batch.column("runs")
    own = np.repeat(np.arange(len(wanted)), np.diff(np.asarray(wanted.offsets)))
    rows = wanted.flatten()
    start, count = rows.field("start"), rows.field("windows")
    begin = first[own] + np.asarray(start)
    cuts = zip(opens[begin].tolist(), closes[begin + np.asarray(count) + what.length - 2].tolist(), strict=True)
    raw = data.tobytes()
    return pa.RecordBatch.from_arrays(
        [rows.field("anchor"), rows.field("part"), rows.field("parts"), rows.field("copied"), batch.column("key").take(pa.array(own)), start, count, pa.array([raw[a:b] for a, b in cuts], pa.binary())],
        names=["anchor", "part", "parts", "copied", "key", "start", "windows", "bytes"],
    )


def _compare(rows: pa.Table, what: Repeats) -> pa.RecordBatch:
    """Repeated windows of some whole blocks, and what their other blocks must know."""
    data, offsets = texts.text_bytes(rows.column("bytes").combine_chunks())
    symbols, first, _, _ = what.symbols(data, offsets)
    count = rows.column("windows").to_numpy()
    own = np.repeat(np.arange(len(count)), count)
    inner = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
    places = first[own] + inner
    repeated = what.matcher(symbols, places, what.length) | rows.column("copied").to_numpy(zero_copy_only=False)[own]
    start = rows.column("start").to_numpy()[own] + inner
    key = rows.column("key").combine_chunks()

    opens = repeated.copy()
    opens[1:] &= ~repeated[:-1] | (own[1:] != own[:-1])
    opened = np.flatnonzero(opens)
    runs = np.bincount(np.cumsum(opens)[repeated] - 1, minlength=len(opened)) if len(opened) else np.zeros(0, np.int64)

    # Other blocks of the same anchor hear of every distinct window once.
    told = np.flatnonzero(rows.column("parts").to_numpy()[own] > 1)
    hashes, distinct = np.unique(texts.range_hashes(symbols, places[told], places[told] + what.length).view(np.int64), return_index=True)
    told = told[distinct]

    at = np.concatenate([opened, told])
    return pa.RecordBatch.from_arrays(
        [
            key.take(pa.array(own[at])),
            pa.array(start[at].astype(np.int32)),
            pa.array(np.concatenate([runs, np.ones(len(told), np.int64)]).astype(np.int32)),
            pa.array(repeated[at]),
            pa.array(np.concatenate([np.zeros(len(opened), np.int64), hashes]), mask=np.arange(len(at)) < len(opened)),
        ],
        names=["key", "start", "windows", "repeated", "window"],
    )


def _blocks(batches: Iterator[pa.RecordBatch], what: Repeats) -> Iterator[pa.RecordBatch]:
    """Gather whole blocks, which arrive one after another, until they hold enough to compare."""
    held: list[pa.RecordBatch] = []
    volume = 0
    limit = BLOCK_SYMBOLS * (6 if what.by_word else 1)
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        volume += batch.column("bytes").nbytes
        if volume < limit:
            continue
        rows = pa.Table.from_batches(held)
        blocks = np.stack([rows.column("anchor").to_numpy(), rows.column("part").to_numpy()])
        changes = np.flatnonzero((blocks[:, 1:] != blocks[:, :-1]).any(axis=0)) + 1
        if not len(changes):
            continue
        # A batch may bring far more than the limit, so its blocks are compared a few at a time.
        volumes = np.cumsum(pc.binary_length(rows.column("bytes")).to_numpy())[changes - 1] // limit
        start = 0
        for end in changes[np.append(volumes[1:] != volumes[:-1], True)].tolist():
            yield _compare(rows.slice(start, end - start), what)
            start = end
        held = rows.slice(changes[-1]).to_batches()
        volume = sum(x.column("bytes").nbytes for x in held)
    if held:
        yield _compare(pa.Table.from_batches(held), what)


def _bit_table(anchors: DataFrame) -> np.ndarray:
    """A bit for every value that the last digits of an anchor can have, set where one of these anchors has them."""
    bits = min(TABLE_BITS, 1 << max(10, (16 * anchors.count()).bit_length()))
    width = min(bits, PART_BITS)

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(width, dtype=bool)
        marks[rows["slot"].to_numpy() % width] = True
        return pd.DataFrame({"part": [int(rows["slot"].iloc[0]) // width], "marks": [np.packbits(marks).tobytes()]})

    slots = anchors.select(F.col("anchor").bitwiseAND(F.lit(bits - 1)).alias("slot"))
    table = np.zeros((bits // width, width // 8), dtype=np.uint8)
    for row in slots.groupBy(F.floor(F.col("slot") / width)).applyInPandas(fill, "part long, marks binary").collect():
        table[row["part"]] = np.frombuffer(row["marks"], dtype=np.uint8)
    return table.ravel()


def _maybe_among(runs: DataFrame, anchors: DataFrame) -> DataFrame:
    """The runs that have one of the anchors, and a few others, found without a shuffle of the runs."""
    shared = runs.sparkSession.sparkContext.broadcast(_bit_table(anchors))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            slot = batch.column("anchor").to_numpy() & (8 * len(table) - 1)
            yield batch.filter(pa.array((table[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1))

    return runs.mapInArrow(pick, runs.schema)


def repeated_windows(documents: DataFrame, what: Repeats) -> DataFrame:
    """Places of all windows that also occur elsewhere, gathered for each document.

    documents has the columns key and text. The result has one row for each key with repeated windows:
    key, and runs, a list of (start, windows): so many repeated windows start at this symbol and the
    ones after it. Runs may come in any order.
    """

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, limit=texts.SLICE_BYTES // 4):
            found = _anchored_runs(batch, what)
            if found is not None:
                yield found

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            yield _cut_runs(batch, what)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _blocks(batches, what)

    runs = stored(documents.mapInArrow(anchored, "anchor long, run long, key long, start int, windows int"), "anchored-runs")
    often = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("anchor")
    # Most anchors occur once, and their runs are left behind before anything else is shuffled.
    runs = stored(_maybe_among(runs, stored(often, "repeated-anchors")), "comparable-runs")
    # One run stands for all with its text. Its columns come from one row, as they are taken together.
    one = [F.first(x).alias(x) for x in ("key", "start", "windows")]
    kinds = stored(runs.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("copies"), *one), "distinct-runs")
    again = stored(kinds.where("copies > 1").select("anchor", "run"), "repeated-runs")
    copied = runs.join(if_small(again), ["anchor", "run"]).select("key", "start", "windows")
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    mixed = stored(mixed.select("anchor", F.ceil(F.col("kinds") / BLOCK_RUNS).cast("int").alias("parts")), "mixed-anchors")
    wanted = (
        kinds.join(if_small(mixed), "anchor")
        .select("key", F.struct("anchor", F.pmod("run", "parts").cast("int").alias("part"), "parts", (F.col("copies") > 1).alias("copied"), "start", "windows").alias("one"))
        .groupBy("key")
        .agg(F.collect_list("one").alias("runs"))
    )
    found = stored(
        documents.join(wanted, "key")
        .mapInArrow(cut, "anchor long, part int, parts int, copied boolean, key long, start int, windows int, bytes binary")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(compared, "key long, start int, windows int, repeated boolean, window long"),
        "compared-windows",
    )
    across = (
        found.where("window is not null")
        .groupBy("window")
        .agg(F.count(F.lit(1)).alias("blocks"), F.collect_list(F.when(~F.col("repeated"), F.struct("key", "start"))).alias("open"))
        .where("blocks > 1")
        .select(F.explode("open").alias("one"))
        .select("one.key", "one.start", F.lit(1).alias("windows"))
    )
    single = found.where("window is null").select("key", "start", "windows")
    return copied.unionByName(single).unionByName(across).groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def repeated_symbols(runs: pa.ListArray, first: np.ndarray, length: int) -> np.ndarray:
    """Truth value for each symbol of a batch: does a repeated window cover it?

    first says where each document's symbols begin.
    """
    own = np.repeat(np.arange(len(runs)), np.diff(np.asarray(runs.offsets)))
    rows = runs.flatten()
    start = first[own] + np.asarray(rows.field("start"))
    return texts.covered(start, np.asarray(rows.field("windows")) + length - 1, int(first[-1]))
