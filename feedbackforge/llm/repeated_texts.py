"""Find texts that occur more than once, with a sketch that clears most texts before any are grouped.

The sketch is a counting Bloom filter whose counters stop at two, kept as two rows of bits: places seen,
and places seen again. Every task makes one of its own rows, and merging them loses nothing. A text with a
place that was seen only once is unique for certain. All others may repeat, and only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackforge.llm.tables import if_small, stored

#: Places of a sketch and rows that it serves; more rows take further sketches, one after the other.
PLACES, ROWS_A_SKETCH = 1 << 28, 1 << 24
#: Tasks that merge sketches side by side before the last one does.
MERGING_TASKS = 16


def _words(batch: pa.RecordBatch) -> np.ndarray:
    """The digests' four 64-bit words: three choose places, the last one the sketch."""
    column = batch.column("digest").cast(pa.large_binary())
    start = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset] if len(column) else 0
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[start : start + 32 * len(column)].view(np.uint64).reshape(-1, 4)


def _places(words: np.ndarray, size: int) -> np.ndarray:
    return (words[:, :3] & np.uint64(size - 1)).astype(np.int64)


def _bits(places: np.ndarray, size: int) -> np.ndarray:
    marked = np.zeros(size, dtype=bool)
    marked[places] = True
    return np.packbits(marked, bitorder="little")


def _packed(planes: np.ndarray) -> pa.RecordBatch:
    """A sketch as a row; one of few texts is mostly zeros and becomes small."""
    return pa.RecordBatch.from_arrays([pa.array([pa.compress(planes.tobytes(), "zstd", asbytes=True)], pa.binary())], names=["sketch"])


def _unpacked(sketch: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(sketch, size // 4, "zstd", asbytes=True), dtype=np.uint8).reshape(2, -1)


def _merged(planes: np.ndarray | None, more: np.ndarray) -> np.ndarray:
    if planes is None:
        return more
    return np.stack([planes[0] | more[0], planes[1] | more[1] | (planes[0] & more[0])])


def _possible_repeats(rows: DataFrame, part: int, parts: int, size: int) -> DataFrame:
    """Rows of this part of all digests whose text isn't unique for certain."""

    def chosen(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        words = _words(batch)
        own = words[:, 3] % np.uint64(parts) == part
        return batch.filter(pa.array(own)), words[own]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            places, times = np.unique(_places(chosen(batch)[1], size), return_counts=True)
            planes = _merged(planes, np.stack([_bits(places, size), _bits(places[times > 1], size)]))
        if planes is not None:
            yield _packed(planes)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            for row in batch.column("sketch"):
                planes = _merged(planes, _unpacked(row.as_py(), size))
        if planes is not None:
            yield _packed(planes)

    made = rows.select("digest").mapInArrow(sketch, "sketch binary").repartition(MERGING_TASKS).mapInArrow(merge, "sketch binary")
    whole = made.repartition(1).mapInArrow(merge, "sketch binary").first()
    if whole is None:
        return rows.limit(0)
    shared = rows.sparkSession.sparkContext.broadcast(bytes(whole["sketch"]))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = np.unpackbits(_unpacked(shared.value, size)[1], bitorder="little").view(bool)
        for batch in batches:
            own, words = chosen(batch)
            yield own.filter(pa.array(again[_places(words, size)].all(axis=1)))

    return rows.mapInArrow(test, rows.schema)


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows whose text also occurs with a smaller doc_id.

    rows is a stored table with the columns doc_id and digest, the SHA-256 of each whole text as 32 bytes,
    and any others. A null doc_id is neither smaller nor larger than another.
    """
    count = rows.count()
    parts = -(-count // ROWS_A_SKETCH) or 1
    size = min(PLACES, 1 << max(10, (16 * count).bit_length()))
    possible = _possible_repeats(rows, 0, parts, size)
    for part in range(1, parts):
        possible = possible.unionByName(_possible_repeats(rows, part, parts, size))
    possible = stored(possible, "possible-repeats")
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return possible.join(if_small(stored(first.drop("copies"), "first-copies")), "digest").where("doc_id > first").drop("first")
