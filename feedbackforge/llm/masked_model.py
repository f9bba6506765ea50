"""Score texts by how well each word can be told from the words on both its sides.

A small network sees the two words before and the two after a place and gives a probability for every
class of words there. Frequent words are a class of their own; rarer words share classes of similar
frequency, and within its class a word has its share of the corpus. The product of both is the word's
conditional probability, and the sum of its logarithms over a text is the pseudo-likelihood.

All words of all documents are counted, in a table. Documents are read in blocks, and the distinct words
of each block are joined to their counts. The number of classes grows with the vocabulary; the network
first tells a group of classes and then the class in it, which costs the square root of their number.

Every document is also learned from once: documents are dealt to rounds, in each round every task
improves the current network on its own documents, and the networks are averaged by the number of words
that they saw.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackforge.llm import texts
from feedbackforge.llm.tables import if_small, row_key, stored

#: Classes for a small vocabulary; larger ones have the square root of their number of words.
LEAST_CLASSES = 64
#: Text of a block, whose distinct words are looked up together.
BLOCK_BYTES = 4 << 20
#: Words are counted in buckets, one for so many blocks.
LEAST_BUCKETS, BUCKET_BLOCKS = 32, 8
HIDDEN = 16
#: Places of the words that the network sees.
SIDES = (-2, -1, 1, 2)
ROUNDS = 4
#: Weights travel in pieces of so many, and are averaged over so many groups of tasks first.
PIECE, TASK_GROUPS = 1 << 14, 32
BATCH, STEP = 4_096, 0.08


@dataclass
class WordClasses:
    """Classes by frequency: those of single words, then shared ones, then one for words never counted."""

    #: Columns bucket, word and times, for all words, and the number of buckets.
    counts: DataFrame | None
    buckets: int
    singles: np.ndarray
    #: Of each shared class, the smallest count of a word and the sum of all.
    least: np.ndarray
    totals: np.ndarray

    def __len__(self) -> int:
        return len(self.singles) + len(self.least) + 1

    def of(self, words: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and the logarithm of its share in the class."""
        shared = np.searchsorted(-self.least, -times)
        kinds = len(self.singles) + shared
        shares = np.log(np.maximum(times, 1) / np.append(self.totals, 1)[shared])
        order = np.argsort(self.singles)
        at = np.searchsorted(self.singles, words, sorter=order)
        own = np.append(order, 0)[at]
        single = (times > 0) & (np.append(self.singles, 0)[own] == words) & (len(self.singles) > 0)
        return np.where(single, own, kinds), np.where(single, 0.0, shares)


def class_type(classes: int) -> np.dtype:
    """The smallest type of two bytes or more that holds every class number."""
    return np.result_type(np.uint16, np.min_scalar_type(classes - 1))


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts.text_bytes(column)
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, offsets)
    return texts.byte_range_hashes(data, starts, ends), first


def _numbers(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers that a column of binary values holds, one row's after the other's."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def word_blocks(documents: DataFrame) -> DataFrame:
    """Blocks of documents: their keys and sizes, the sorted distinct words with counts, and each place's word as its number."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(texts.slices(batches, limit=BLOCK_BYTES)):
            hashes, first = _word_hashes(batch.column("text"))
            codes, words = pd.factorize(hashes, sort=True)
            places = pa.compress(codes.astype(np.uint32).tobytes(), codec="zstd", asbytes=True)
            lists = [batch.column("key").to_numpy(), np.diff(first), words, np.bincount(codes, minlength=len(words))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 32) + n]), *(pa.array([x], pa.binary()) for x in (places, *(x.tobytes() for x in lists)))],
                names=["block", "places", "keys", "sizes", "words", "times"],
            )

    kind = "block long, places binary, keys binary, sizes binary, words binary, times binary"
    return stored(documents.select(row_key().alias("key"), "text").mapInArrow(read, kind), "word-blocks")


def _dealt(blocks: DataFrame, buckets: int, *columns: str) -> DataFrame:
    """Each block's words, and other columns with a number for each, cut into buckets by the words' range."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                words = _numbers(batch.column("words").slice(n, 1), np.uint64)
                bucket = (words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                ends = (8 * np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))).tolist()
                lists = [batch.column(x)[n].as_py() for x in ("words", *columns)]
                # Buckets without a word of this block get no row, so there are never more rows than words.
                spans = [(k, a, b) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([k for k, _, _ in spans], pa.int64()), pa.array([batch.column("block")[n].as_py()] * len(spans), pa.int64()),
                        *(pa.array([x[a:b] for _, a, b in spans], pa.binary()) for x in lists),
                    ],
                    names=["bucket", "of", "words", *columns],
                )

    kind = "".join(f", {x} binary" for x in ("words", *columns))
    return blocks.select("block", "words", *columns).mapInArrow(cut, f"bucket long, of long{kind}")


def count_words(blocks: DataFrame) -> WordClasses:
    """Classes from the counts of all words of all documents."""

    def add_up(rows: pa.Table) -> pa.Table:
        words, at = np.unique(_numbers(rows.column("words"), np.uint64), return_inverse=True)
        times = np.bincount(at, weights=_numbers(rows.column("times"), np.int64), minlength=len(words)).astype(np.int64)
        return pa.table({"bucket": np.full(len(words), rows.column("bucket")[0].as_py()), "word": words.view(np.int64), "times": times})

    buckets = max(LEAST_BUCKETS, blocks.count() // BUCKET_BLOCKS)
    counts = stored(_dealt(blocks, buckets, "times").groupBy("bucket").applyInArrow(add_up, "bucket long, word long, times long"), "word-counts")
    # Few counts differ: their number grows with the square root of the corpus at most.
    steps = counts.groupBy("times").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("times", ascending=False)
    classes = max(LEAST_CLASSES, math.isqrt(int(steps["words"].sum())))
    top = counts.orderBy(F.desc("times"), "word").limit(classes * 5 // 8).toPandas()
    times = steps["times"].to_numpy(dtype=np.int64)
    words = steps["words"].to_numpy(dtype=np.int64) - top["times"].value_counts().reindex(times, fill_value=0).to_numpy(dtype=np.int64)
    times, sums = times[words > 0], (times * words)[words > 0]
    # Shared classes hold about the same number of occurrences each.
    kinds = np.unique((np.cumsum(sums) - sums) * (classes - classes * 5 // 8 - 1) // max(1, sums.sum()), return_inverse=True)[1]
    last = np.flatnonzero(np.diff(kinds, append=-1))
    return WordClasses(counts, buckets, top["word"].to_numpy(dtype=np.int64).view(np.uint64), times[last], np.bincount(kinds, weights=sums))


def classify(blocks: DataFrame, classes: WordClasses) -> DataFrame:
    """For each document its key, the classes of its words, and the sum of their log shares."""
    known, kind = replace(classes, counts=None), class_type(len(classes))
    wide = kind.itemsize

    def look_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        words, counted = _numbers(rows.column("words"), np.uint64), counts.column("word").to_numpy().view(np.uint64)
        order = np.argsort(counted)
        at = np.searchsorted(counted, words, sorter=order)
        at = np.append(order, len(counted))[at]
        times = np.where(np.append(counted, 0)[at] == words, np.append(counts.column("times").to_numpy(), 0)[at], 0)
        kinds, shares = known.of(words, times)
        kinds, shares = kinds.astype(kind).tobytes(), shares.astype(np.float32).tobytes()
        ends = np.concatenate([[0], np.cumsum([len(x) // 8 for x in rows.column("words").to_pylist()])]).astype(int).tolist()
        spans = list(zip(ends[:-1], ends[1:], strict=True))
        return pa.table(
            {
                "of": rows.column("of"), "bucket": rows.column("bucket"),
                "kinds": pa.array([kinds[wide * a : wide * b] for a, b in spans], pa.binary()), "shares": pa.array([shares[4 * a : 4 * b] for a, b in spans], pa.binary()),
            }
        )

    def put_back(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("bucket")
        kinds, shares = _numbers(found.column("kinds"), kind), _numbers(found.column("shares"), np.float32)
        keys, sizes = (_numbers(block.column(x), np.int64) for x in ("keys", "sizes"))
        places = np.frombuffer(pa.decompress(block.column("places")[0].as_py(), 4 * int(sizes.sum()), codec="zstd", asbytes=True), dtype=np.uint32)
        first = np.concatenate([[0], np.cumsum(sizes)])
        totals = np.concatenate([[0], np.cumsum(shares[places], dtype=np.float64)])
        raw, ends = kinds[places].tobytes(), (wide * first).tolist()
        return pa.table({"key": keys, "kinds": pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()), "share": totals[first[1:]] - totals[first[:-1]]})

    found = _dealt(blocks, classes.buckets).groupBy("bucket").cogroup(classes.counts.groupBy("bucket"))
    found = found.applyInArrow(look_up, "of long, bucket long, kinds binary, shares binary")
    rows = blocks.select("block", "places", "keys", "sizes").groupBy("block").cogroup(found.groupBy("of"))
    return stored(rows.applyInArrow(put_back, "key long, kinds binary, share double"), "classified-documents")


def _kinds(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts.text_bytes(column)
    return data.view(kind).astype(np.int64), offsets // kind.itemsize


@dataclass
class Network:
    """Weights as one array, so that they can be averaged; parts() names its parts."""

    classes: int
    weights: np.ndarray | None = None
    #: Sum of squared slopes so far, which sets the pace of each weight.
    paces: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.width = math.isqrt(self.classes - 1) + 1
        self.groups = -(-self.classes // self.width)
        # One class more than there are stands for the space around a text, and one row more for the bias.
        self.shapes = [(len(SIDES), self.classes + 1, HIDDEN), (HIDDEN + 1, self.groups), (self.groups, HIDDEN + 1, self.width)]
        self.size = sum(math.prod(x) for x in self.shapes)
        if self.weights is None:
            self.weights = np.random.default_rng(17).normal(0, 0.3, self.size).astype(np.float32)
            _, group, inside = self.parts(self.weights)
            group[-1], inside[:, -1] = 0, 0
        self.paces = np.full(self.size, 1e-4, dtype=np.float32)

    def parts(self, of: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([math.prod(x) for x in self.shapes])
        return [x.reshape(shape) for x, shape in zip(np.split(of, ends[:-1]), self.shapes, strict=True)]

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        """The hidden values, and a one for the bias."""
        seen = self.parts(self.weights)[0]
        hidden = np.ones((around.shape[1], HIDDEN + 1), dtype=np.float32)
        hidden[:, :-1] = np.tanh(sum(seen[k][around[k]] for k in range(len(SIDES))))
        return hidden

    def _steps(self, hidden: np.ndarray, kinds: np.ndarray) -> Iterator[tuple]:
        """The choice of a group for all places, then for each group the choice of a class in it.

        Gives the number of the part, the group, the places, the log probabilities and the right choices.
        """
        _, group, inside = self.parts(self.weights)
        own, place = np.divmod(kinds, self.width)
        yield 1, slice(None), slice(None), _log_softmax(hidden @ group), own
        order = np.argsort(own, kind="stable")
        bounds = np.searchsorted(own[order], np.arange(self.groups + 1))
        for n in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[n] : bounds[n + 1]]
            # The last group may have fewer classes.
            yield 2, n, at, _log_softmax(hidden[at] @ inside[n][:, : self.classes - n * self.width]), place[at]

    def log_probabilities(self, around: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        found = np.zeros(len(kinds))
        for _, _, at, scores, right in self._steps(self._hidden(around), kinds):
            found[at] += scores[np.arange(len(right)), right]
        return found

    def learn(self, around: np.ndarray, kinds: np.ndarray) -> None:
        hidden = self._hidden(around)
        slopes, back = np.zeros(self.size, dtype=np.float32), np.zeros_like(hidden)
        own, parts = self.parts(slopes), self.parts(self.weights)
        for part, n, at, scores, right in self._steps(hidden, kinds):
            wrong = np.exp(scores)
            wrong[np.arange(len(right)), right] -= 1
            wrong /= len(kinds)
            choices = wrong.shape[1]
            own[part][n][:, :choices] = hidden[at].T @ wrong
            back[at] += wrong @ parts[part][n][:, :choices].T
        back = (back * (1 - hidden * hidden))[:, :-1]
        for k in range(len(SIDES)):
            for h in range(HIDDEN):
                own[0][k, :, h] = np.bincount(around[k], weights=back[:, h], minlength=self.classes + 1)
        self.paces += slopes * slopes
        self.weights -= STEP * slopes / np.sqrt(self.paces)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _around(kinds: np.ndarray, first: np.ndarray, beyond: int) -> np.ndarray:
    """Classes of the words at SIDES of every place; `beyond` stands outside a text's ends."""
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = np.full((len(SIDES), len(kinds)), beyond)
    for k, step in enumerate(SIDES):
        at = np.arange(len(kinds)) + step
        inside = (at >= first[document]) & (at < first[document + 1])
        found[k, inside] = kinds[at[inside]]
    return found


def _average(pieces: DataFrame) -> DataFrame:
    """Average of the tasks' weights by the words that they saw: within groups of tasks, then over the groups."""

    def average(rows: pa.Table) -> pa.Table:
        total, words = 0.0, sum(rows.column("words").to_pylist())
        for value, n in zip(rows.column("value"), rows.column("words"), strict=True):
            total = total + np.frombuffer(value.as_py(), dtype=np.float32) * (n.as_py() / words)
        return pa.table({"piece": rows.column("piece")[:1], "tasks": rows.column("tasks")[:1], "value": [total.astype(np.float32).tobytes()], "words": [words]})

    kind = "piece int, tasks int, value binary, words long"
    return pieces.groupBy("piece", "tasks").applyInArrow(average, kind).groupBy("piece").applyInArrow(average, kind)


def train(classified: DataFrame, classes: int) -> Network:
    """Learn from every document once."""
    context, network, kind = classified.sparkSession.sparkContext, Network(classes), class_type(classes)
    for turn in range(ROUNDS):
        current = context.broadcast(network.weights)

        def improve(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            own, words = Network(classes, current.value.copy()), 0
            for batch in texts.slices(batches, "kinds"):
                kinds, first = _kinds(batch.column("kinds"), kind)
                around = _around(kinds, first, classes)
                for start in range(0, len(kinds), BATCH):
                    own.learn(around[:, start : start + BATCH], kinds[start : start + BATCH])
                words += len(kinds)
            if words:
                values = [own.weights[k : k + PIECE].tobytes() for k in range(0, own.size, PIECE)]
                tasks = TaskContext.get().partitionId() % TASK_GROUPS
                lists = [np.arange(len(values), dtype=np.int32), np.full(len(values), tasks, dtype=np.int32), values, np.full(len(values), words)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in lists], names=["piece", "tasks", "value", "words"])

        mine = classified.where(F.pmod("key", F.lit(ROUNDS)) == turn).select("kinds")
        averages = _average(mine.mapInArrow(improve, "piece int, tasks int, value binary, words long")).toPandas()
        if len(averages):
            network = Network(classes, np.frombuffer(b"".join(averages.sort_values("piece")["value"]), dtype=np.float32))
    return network


def score_documents(documents: DataFrame, classified: DataFrame, network: Network) -> DataFrame:
    """Pseudo-likelihood of each document.

    Returns document (a struct with all input columns), n_words, log_likelihood (the sum over all words)
    and mean_log_likelihood, null for a text without words.
    """
    classes, shared = network.classes, documents.sparkSession.sparkContext.broadcast(network.weights)
    kind = class_type(classes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(classes, shared.value)
        for batch in texts.slices(batches, "kinds"):
            kinds, first = _kinds(batch.column("kinds"), kind)
            around, sums = _around(kinds, first, classes), np.zeros(len(kinds))
            for start in range(0, len(kinds), BATCH):
                sums[start : start + BATCH] = own.log_probabilities(around[:, start : start + BATCH], kinds[start : start + BATCH])
            totals = np.concatenate([[0], np.cumsum(sums)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(first)), pa.array(totals[first[1:]] - totals[first[:-1]] + batch.column("share").to_numpy())], names=["key", "n_words", "log_likelihood"]
            )

    # Rows that are equal as a whole share a key.
    scores = stored(classified.mapInArrow(score, "key long, n_words long, log_likelihood double").dropDuplicates(["key"]), "document-scores")
    return (
        documents.select(F.struct("*").alias("document"), row_key().alias("key"))
        .join(if_small(scores), "key")
        .select("document", "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))
    )


def score_by_neighbours(documents: DataFrame) -> DataFrame:
    """Train on all documents and score each of them; see score_documents.

    Words are runs without ASCII white space, with A to Z in lower case. A null text has no words.
    """
    blocks = word_blocks(documents)
    classes = count_words(blocks)
    classified = classify(blocks, classes)
    return score_documents(documents, classified, train(classified, len(classes)))
