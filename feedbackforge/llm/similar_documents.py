"""Find documents with nearly the same word n-grams, by joining prefix trees of their n-gram sets.

1. Every document becomes a set of n-gram hashes in one global order, with a few signatures such that
   similar sets have one in common. Equal sets count as one from here on.
2. Sets that share no signature with another are done. So are those whose short rows of bits differ too
   much from those of all sets that they share a signature with (see set_bits).
3. The others meet in blocks, where a prefix tree of the block's sets is joined with itself (see set_trie).
4. First every set meets the smallest partner that its signatures lead to. This links large groups of
   near copies without comparing all with all. Only sets that still share signatures with sets of
   other groups meet once more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedbackforge.llm import set_bits, set_trie, texts
from feedbackforge.llm.components import smallest_linked, smallest_reachable
from feedbackforge.llm.tables import if_small, row_key, stored

#: Sets and n-grams that a block takes; larger groups are split over several blocks.
BLOCK_SETS, BLOCK_MEMBERS = 1_024, 1_000_000
#: Sets with the same signature beyond which they aren't counted.
CROWD = 1_000


def ngram_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text, and where each text's begin.

    A text of fewer words has one n-gram, all its words; one without words has none.
    """
    data, offsets = texts.text_bytes(column)
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, offsets)
    words = np.diff(first)
    grams = np.maximum(words - width + 1, np.minimum(words, 1))
    own = np.repeat(np.arange(len(words)), grams)
    place = np.arange(len(own)) - np.repeat(np.cumsum(grams) - grams - first[:-1], grams)
    hashes = texts.range_hashes(texts.byte_range_hashes(data, starts, ends), place, np.minimum(place + width, first[own + 1]))
    order = np.argsort(hashes)
    order = order[np.argsort(own[order].astype(np.uint16 if len(words) < 1 << 16 else np.int64), kind="stable")]
    hashes, own = hashes[order], own[order]
    new = np.ones(len(own), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(own[new], minlength=len(words)))])


def _block_numbers(rows: pa.Table) -> np.ndarray:
    return np.unique(np.stack([rows.column(x).to_numpy() for x in ("meeting", "part")]), axis=1, return_inverse=True)[1].ravel()


def _linked_sets(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Links between the sets of some whole blocks: each set with the smallest that it is linked to."""
    members = np.frombuffer(b"".join(x.as_py() for x in rows.column("members")), dtype=np.uint64)
    offsets = np.concatenate([[0], np.cumsum(rows.column("size").to_numpy())])
    node = rows.column("node").to_numpy()
    left, right = set_trie.similar_sets(members, offsets, _block_numbers(rows), rows.column("linked").to_numpy(), percent)
    order = np.argsort(node, kind="stable")
    rank = np.empty(len(node), dtype=np.int64)
    rank[order] = np.arange(len(node))
    root = smallest_linked(len(node), rank[left], rank[right])
    moved = np.flatnonzero(root != np.arange(len(node)))
    return pa.RecordBatch.from_arrays([pa.array(node[order[moved]]), pa.array(node[order[root[moved]]])], names=["node", "other"])


def _possibly_similar_sets(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """The sets of some whole blocks whose bits allow for a similar one in their block."""
    bits = [x.as_py() for x in rows.column("members")]
    left, right = set_bits.close_pairs(bits, rows.column("size").to_numpy(), _block_numbers(rows), percent)
    node = np.unique(rows.column("node").to_numpy()[np.concatenate([left, right])])
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(node)], names=["node", "other"])


def _links(meetings: DataFrame, sets: DataFrame, percent: int, compare_blocks: Callable[[pa.Table, int], pa.RecordBatch] = _linked_sets) -> DataFrame:
    """Links between sets that meet, but not those within one group.

    meetings has the columns meeting, node, size, linked (the set's group so far) and open. Pairs without
    an open set need no comparison. A large meeting is split so that each open set still meets all others.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            if sum(x.column("members").nbytes for x in held) < 8 * BLOCK_MEMBERS:
                continue
            rows = pa.Table.from_batches(held)
            meeting, part = rows.column("meeting").to_numpy(), rows.column("part").to_numpy()
            changes = np.flatnonzero((meeting[1:] != meeting[:-1]) | (part[1:] != part[:-1])) + 1
            if len(changes):
                yield compare_blocks(rows.slice(0, changes[-1]), percent)
                held = rows.slice(changes[-1]).to_batches()
        if held:
            yield compare_blocks(pa.Table.from_batches(held), percent)

    def parts(chosen) -> F.Column:
        rows, volume = F.sum(F.when(chosen, 1).otherwise(0)), F.sum(F.when(chosen, F.col("size")).otherwise(0))
        return F.greatest(F.ceil(rows / BLOCK_SETS), F.ceil(volume / BLOCK_MEMBERS), F.lit(1)).cast("int")

    large = meetings.groupBy("meeting").agg(parts(F.lit(True)).alias("columns"), parts(F.col("open")).alias("lines")).where("columns > 1")
    column, line = F.pmod("node", "columns").cast("int"), F.pmod("node", "lines").cast("int")
    down = F.transform(F.sequence(F.lit(0), F.col("lines") - 1), lambda n: n * F.col("columns") + column)
    along = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda n: line * F.col("columns") + n)
    places = F.when(F.col("columns").isNull(), F.array(F.lit(0))).when(F.col("open"), F.array_union(down, along)).otherwise(down)
    return (
        meetings.join(if_small(stored(large, "large-meetings")), "meeting", "left")
        .select("meeting", F.explode(places).alias("part"), "node", "linked")
        .join(sets, "node")
        .repartition("meeting", "part")
        .sortWithinPartitions("meeting", "part")
        .mapInArrow(compare, "node long, other long")
    )


def _described(documents: DataFrame, width: int) -> DataFrame:
    """Key, doc_id, set, size and bits of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            members, offsets = ngram_sets(batch.column("text"), width)
            node = texts.range_hashes(members, offsets[:-1], offsets[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), batch.column("doc_id"), pa.array(node, mask=np.diff(offsets) == 0), pa.array(np.diff(offsets)),
                    pa.array(set_bits.bit_rows(members, offsets), pa.binary()),
                ],
                names=["key", "doc_id", "node", "size", "bits"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(row_key().alias("key"), "doc_id", "text").mapInArrow(describe, f"key long, doc_id {kind}, node long, size long, bits binary")


def _drop_lonely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted signatures, those that several sets have, each with the number of these sets.

    A run of sets at the edge of a task may go on in the next one. These runs and very long ones, which are
    passed on in pieces, count as CROWD everywhere.
    """
    names = ["signature", "node", "spare"]

    def emit(rows: np.ndarray, crowd: np.ndarray) -> pa.RecordBatch:
        kept = crowd > 1
        return pa.RecordBatch.from_arrays([*(pa.array(x[kept]) for x in rows), pa.array(crowd[kept])], names=[*names, "crowd"])

    held, cut = np.zeros((3, 0), dtype=np.int64), True  # the last run so far, and whether a part of it may be elsewhere
    for batch in batches:
        rows = np.concatenate([held, np.stack([batch.column(name).to_numpy() for name in names])], axis=1)
        if not rows.shape[1]:
            continue
        new = np.ones(rows.shape[1], dtype=bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        rows = rows[:, new]
        starts = np.concatenate([[0], np.flatnonzero(rows[0, 1:] != rows[0, :-1]) + 1])
        sizes = np.diff(np.append(starts, rows.shape[1]))
        crowd = np.minimum(sizes, CROWD - 1)
        if cut:
            crowd[0] = CROWD
        cut = cut and len(starts) == 1
        done = starts[-1]
        if sizes[-1] >= CROWD:
            crowd[-1], cut, done = CROWD, True, rows.shape[1] - 1
        yield emit(rows[:, :done], np.repeat(crowd, sizes)[:done])
        held = rows[:, done:]
    yield emit(held, np.full(held.shape[1], CROWD))


def _signatures(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Signature and node of all sets, without nearly all signatures that only one set has.

    There are many signatures, so they are sorted once, and those that stand alone are dropped on the spot.
    The order goes by set too, so a signature that very many sets have is spread over several tasks.
    Similar sets have several signatures in common. Each set can therefore do without some, and leaves
    those that most others have: these come from passages that many documents share.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            members, offsets = ngram_sets(batch.column("text"), width)
            own, found, step, spare = set_trie.signatures(members, offsets, percent)
            order = np.argsort(own, kind="stable")
            node = texts.range_hashes(members, offsets[:-1], offsets[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (found.view(np.int64), node[own], 2 * spare + step)], names=["signature", "node", "spare"])

    schema = "signature long, node long, spare long"
    signed = documents.select("text").mapInArrow(sign, schema).repartitionByRange("signature", "node").sortWithinPartitions("signature", "node")
    shared = signed.mapInArrow(_drop_lonely, f"{schema}, crowd long")
    place = F.row_number().over(Window.partitionBy("node", F.col("spare") % 2).orderBy(F.desc("crowd"), "signature"))
    return shared.withColumn("place", place).where(F.col("place") > F.floor(F.col("spare") / 2)).select("signature", "node")


def _sets(documents: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """The sets of the documents with these keys, each set once."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            members, offsets = ngram_sets(batch.column("text"), width)
            raw, ends = members.tobytes(), (8 * offsets).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(np.diff(offsets)), pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                names=["node", "size", "members"],
            )

    chosen = documents.select(row_key().alias("key"), "text").join(if_small(keys), "key").select("node", "text")
    # Rows that are equal as a whole share a key.
    return chosen.mapInArrow(gather, "node long, size long, members binary").groupBy("node").agg(F.first("size").alias("size"), F.first("members").alias("members"))


def _remaining_meetings(postings: DataFrame) -> DataFrame:
    """Meetings of the sets that share signatures with sets of other groups.

    Sets that signatures connect, directly or through others, meet as a whole if a block takes them all.
    Of larger crowds, those with a common signature meet.
    """
    split = postings.groupBy("signature").agg(
        F.min("linked").alias("main"), F.max("linked").alias("other"), F.min("node").alias("lowest"), *_same_company()
    )
    # Of the signatures that the same sets have, one brings them together. Near copies share very many.
    once = split.where("main != other").groupBy("rows", "all", "main", "lowest").agg(F.min("signature").alias("signature"))
    split = stored(once.select("signature", "main", "lowest"), "split-signatures")
    rest = stored(postings.join(if_small(split), "signature"), "remaining-postings")
    crowds = smallest_reachable(rest.select("node", F.col("lowest").alias("other")))
    crowded = rest.join(if_small(crowds), "node", "left").withColumn("crowd", F.coalesce("root", "node"))
    nodes = crowded.groupBy("crowd", "node").agg(F.first("size").alias("size"), F.first("linked").alias("linked"))
    sizes = stored(nodes.groupBy("crowd").agg(F.min("linked").alias("first"), (F.count(F.lit(1)) <= BLOCK_SETS).alias("whole")), "crowds")
    together = nodes.join(if_small(sizes), "crowd").where("whole").select(F.col("crowd").alias("meeting"), "node", "size", "linked", (F.col("linked") != F.col("first")).alias("open"))
    large = crowded.join(if_small(sizes), "crowd").where("not whole")
    apart = large.select(F.col("signature").alias("meeting"), "node", "size", "linked", (F.col("linked") != F.col("main")).alias("open"))
    return together.unionByName(apart)


def _same_company() -> list[F.Column]:
    """How many sets have a signature, and a hash of which; near copies share many signatures, but need to meet once only."""
    return [F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("node")).alias("all")]


def _possible_postings(signatures: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Signature, node, size and lowest node of the sets that may be similar to another one."""
    shared = signatures.groupBy("signature").agg(*_same_company()).where("rows > 1")
    once = stored(shared.groupBy("rows", "all").agg(F.min("signature").alias("signature")).select("signature"), "meeting-signatures")
    nodes = described.where("node is not null").groupBy("node").agg(F.first("size").alias("size"), F.first("bits").alias("members"))
    meetings = signatures.join(if_small(once), "signature").join(described.select("node", "size").distinct(), "node")
    meetings = stored(meetings.select(F.col("signature").alias("meeting"), "node", "size", F.col("node").alias("linked"), F.lit(True).alias("open")), "meetings")
    close = stored(_links(meetings, nodes, percent, _possibly_similar_sets).select("node").distinct(), "close-sets")
    left = stored(signatures.join(if_small(close), "node"), "left-signatures")
    lowest = left.groupBy("signature").agg(F.min("node").alias("lowest"), F.max("node").alias("highest")).where("lowest != highest").drop("highest")
    return left.join(if_small(stored(lowest, "lowest-sets")), "signature").join(described.select("node", "size").distinct(), "node")


def _components(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Key, doc_id, size and component (a number, null without words) of each document."""
    described = stored(_described(documents, width), "described-documents")
    rows = described.drop("bits")
    postings = stored(_possible_postings(stored(_signatures(documents, width, percent), "signatures"), described, percent), "postings")

    nodes = stored(postings.groupBy("node").agg(F.first("size").alias("size"), F.min("lowest").alias("meeting")), "candidates")
    keys = stored(rows.select("node", "key").join(if_small(nodes.select("node")), "node").groupBy("node").agg(F.min("key").alias("key")), "candidate-keys")
    sets = stored(_sets(documents, keys, width), "candidate-sets")

    hosts = nodes.select("meeting").distinct().select("meeting", F.col("meeting").alias("node")).join(nodes.select("node", "size"), "node")
    guests = nodes.where("node != meeting").select("meeting", "node", "size", F.lit(False).alias("open"))
    first = guests.unionByName(hosts.select("meeting", "node", "size", F.lit(True).alias("open"))).withColumn("linked", F.col("node"))
    links = stored(_links(first, sets, percent), "first-links")
    groups = smallest_reachable(links)

    linked = stored(postings.join(if_small(groups), "node", "left").select("signature", "node", "size", F.coalesce("root", "node").alias("linked")), "linked-postings")
    links = _links(_remaining_meetings(linked), sets, percent).unionByName(groups.withColumnRenamed("root", "other"))
    groups = smallest_reachable(links)
    return rows.join(if_small(groups), "node", "left").select("key", "doc_id", "size", F.coalesce("root", "node").alias("component"))


def similar_documents(documents: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents that links between similar texts connect.

    Words are runs without ASCII white space, with A to Z in lower case. A document's set has its
    distinct n-grams of `width` words, or all its words as one n-gram if it has fewer. Two documents are
    linked when their sets have at least `percent` of all their n-grams in common. Documents without
    words, null texts included, are linked with nothing. documents has the columns doc_id and text;
    others are ignored.

    Returns one row for each input row: doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to, its own included. A null doc_id is never the smallest unless all are null.
    """
    rows = stored(_components(documents, width, percent), "components")
    groups = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return rows.join(if_small(stored(groups, "groups")), "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_similar_documents(documents: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """One document of each group of similar ones, with all its columns.

    The one with the smallest doc_id stays. Documents without words all stay. Of rows that are equal in
    doc_id and text, any one stays.
    """
    rows = stored(_components(documents, width, percent), "components").where("component is not null")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    groups = stored(rows.groupBy("component").agg(F.min(place)["key"].alias("kept"), F.count(F.lit(1)).alias("rows")).where("rows > 1"), "groups")
    grouped = rows.join(if_small(groups), "component")
    kept = grouped.where("key = kept").groupBy("key").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    gone = grouped.where("key != kept").select("key").distinct()
    fate = stored(gone.select("key", F.lit("gone").alias("fate")).unionByName(kept.where("repeated").select("key", F.lit("repeated").alias("fate"))), "fates")
    columns = [F.col("document")[name].alias(name) for name in documents.columns]
    judged = documents.select(F.struct("*").alias("document"), row_key().alias("key")).join(if_small(fate), "key", "left")
    single = judged.where("fate is null").select(*columns)
    return single.unionByName(judged.where("fate = 'repeated'").groupBy("key").agg(F.first("document").alias("document")).select(*columns))
