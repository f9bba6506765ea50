"""Encode documents with a tokenizer and keep the ids in compact files that are read back block-wise."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedbackforge.llm import texts
from feedbackforge.llm.packing import PackedIds, pack, unpack

#: Distinct words whose ids a worker remembers. When it is full, it starts anew.
REMEMBERED_WORDS = 1_500_000

_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes whole texts through their distinct words.

    This suits tokenizers that drop white space and never join what stands on both its sides, such as
    BPE vocabularies with word ends: a text's ids are then those of its words, one after another.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps the cores busy
        self.tokenizer = Tokenizer.from_str(definition)
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.rows: dict[int, int] = {}
        self.bounds = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        # Words of letters only have one token that ends a word, so many can be encoded as one text.
        plain = [k for k, word in enumerate(words) if word.isalpha()] if self.ends_word.any() else []
        lines = [" ".join([words[k] for k in plain[n : n + 100]]) for n in range(0, len(plain), 100)]
        ids, sizes = self._encode(lines)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            self._remember([hashes[k] for k in plain], ids, np.diff(ends, prepend=0))
        else:
            plain = []
        rest = np.setdiff1d(np.arange(len(words)), plain).tolist()
        self._remember([hashes[k] for k in rest], *self._encode([words[k] for k in rest]))

    def _encode(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        return np.array([i for x in found for i in x], dtype=np.uint32), np.array([len(x) for x in found], dtype=np.int64)

    def _remember(self, hashes: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        row = len(self.bounds) - 1
        self.rows.update(zip(hashes, range(row, row + len(hashes)), strict=True))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents and where each one's ids begin."""
        raw = data.tobytes()
        if b"<|" not in raw:  # may start a special token, which is not lower-cased
            data = texts.LOWER[data]
            raw = data.tobytes()
        starts, ends, first = texts.word_spans(data, offsets)
        # A final comma or full stop after an ASCII letter is always a piece of its own.
        last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
        cut = np.flatnonzero((ends - starts > 1) & ((last == 44) | (last == 46)) & (before >= 97) & (before <= 122))
        first = first + np.searchsorted(cut, first)
        starts, ends = np.insert(starts, cut + 1, ends[cut] - 1), np.insert(ends, cut, ends[cut] - 1)
        codes, distinct = pd.factorize(texts.byte_range_hashes(data, starts, ends))
        if len(self.rows) + len(distinct) > REMEMBERED_WORDS:
            self.rows, self.bounds, self.ids = {}, np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint32)
        hashes = distinct.tolist()
        new = [k for k, x in enumerate(hashes) if x not in self.rows]
        if new:
            example = np.empty(len(hashes), dtype=np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)
            self._learn([hashes[k] for k in new], [raw[a:b].decode() for a, b in spans])
        rows = np.fromiter((self.rows[x] for x in hashes), dtype=np.int64, count=len(hashes))[codes]
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(begins[-1]) + np.repeat(self.bounds[rows] - begins[:-1], sizes)
        return self.ids[at], begins[first]


def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text and write its ids, and end_id after each document, in ascending order of doc_id.

    documents has the columns doc_id and text; others are ignored. A null text is empty, so that only
    end_id stands for it. A null doc_id comes first; rows with the same doc_id are ordered by text.

    The files are Parquet, so any store that Spark writes to can hold them. A row has the ids of some
    documents that follow one another: part (files in order), first (ids of the part before this row),
    doc_ids, sizes, and the coded ids as words, blocks and large (see PackedIds).
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in texts.slices(batches, limit=texts.SLICE_BYTES // 2):
            ids, begins = encoder.encode(*texts.text_bytes(batch.column("text")))
            ids = np.insert(ids, begins[1:], end_id)
            packed = pack(ids)
            sizes = np.diff(begins) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([before], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("doc_id")),
                    pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), pa.array(sizes)),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (packed.words, packed.blocks, packed.large)),
                ],
                names=["part", "first", "doc_ids", "sizes", "words", "blocks", "large"],
            )
            before += len(ids)

    kind = documents.schema["doc_id"].dataType.simpleString()
    (
        documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie", "text")
        .select("doc_id", "text")
        .mapInArrow(encode, f"part int, first long, doc_ids array<{kind}>, sizes array<long>, words binary, blocks binary, large binary")
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it) and ids, an array of longs."""
    return _read(spark, path, "ids array<long>", lambda ids, bounds: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int64))))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start, n_tokens and ids_crc32, taken of the ids as unsigned
    32-bit little-endian numbers."""

    def checksums(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        from zlib import crc32

        raw = memoryview(ids.astype("<u4").tobytes())
        ends = (4 * bounds).tolist()
        return pa.array([crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())

    return _read(spark, path, "ids_crc32 long", checksums)


def _read(spark: SparkSession, path: str, column: str, make) -> DataFrame:
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    # One row for each part, however many documents it has.
    parts = files.groupBy("part").agg(F.max(F.col("first") + F.expr("aggregate(sizes, 0L, (a, b) -> a + b)")).alias("ids"))
    offsets = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                raw = {x: batch.column(x)[row].as_buffer() for x in ("words", "blocks", "large")}
                ids = unpack(PackedIds(*(np.frombuffer(raw[x], k) for x, k in (("words", np.uint64), ("blocks", np.uint32), ("large", np.uint64)))))
                sizes = np.asarray(batch.column("sizes")[row].values)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                start = batch.column("offset")[row].as_py() + batch.column("first")[row].as_py() + bounds[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(start), pa.array(sizes), make(ids, bounds)],
                    names=["doc_id", "start", "n_tokens", column.split()[0]],
                )

    return files.join(offsets, "part").mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, {column}")
