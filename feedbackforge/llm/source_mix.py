"""Mix sources to target weights at exact word budgets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedbackforge.llm import texts
from feedbackforge.llm.tables import stored

#: Budgets of so many sources at most are sent to every executor; those of more are joined by shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(texts.WORD_PATTERN)), F.lit(0)).cast("long")


def _order_key() -> Column:
    """Random but repeatable place of a document in its source."""
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """Target of each source, from rows (source, source_size).

    Sources in code-point order, null last, take the weights in turn. Together they share the sum of all
    sizes. No target exceeds `repeats` times its source's size; the excess goes to the others by weight.
    With sources in ascending order of how soon they are full, that means one level for all from the
    first that isn't.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    return (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(x)) for x in weights)), turn.cast("int") + 1))
        .withColumn("limit", (F.col("source_size") * repeats).cast("double"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("turn", F.row_number().over(Window.orderBy("full_at", F.col("source").asc_nulls_last())))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("turn", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the same source before each row, within the sorted partition."""
    part, source, held = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not len(batch):
            continue
        names = batch.column("source").dictionary_encode()
        codes = np.asarray(names.indices.fill_null(-1))
        sizes = np.asarray(batch.column("size"))
        before = np.cumsum(sizes) - sizes
        opens = np.flatnonzero(np.diff(codes, prepend=codes[0] - 1))
        base = before[opens].copy()
        if batch.column("source")[0].as_py() == source:
            base[0] -= held
        before -= np.repeat(base, np.diff(np.append(opens, len(codes))))
        source, held = batch.column("source")[-1].as_py(), int(before[-1] + sizes[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("source"), batch.column("place"), batch.column("size"), pa.array(before), pa.array(np.full(len(codes), part, np.int32))],
            names=["source", "place", "size", "before", "part"],
        )


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """How many words of each document a mix at the given weights takes.

    Each source's documents are put in random order and taken up to the source's budget, from the start
    again where the budget exceeds the source. The document at the end of the budget is taken in part.
    The order follows from the rows alone, so that reruns agree. Rows that are equal in doc_id, text and
    source share a place; at the end of the budget, they share what is left. A null text has no words, a
    null source is a source of its own, and a null doc_id is an ordinary value.

    Returns document (a struct with all input columns), size, source_size, target and taken.
    """
    place = _order_key()
    placed = documents.select("source", place.alias("place"), word_count(F.col("text")).alias("size"))
    kind = documents.schema["source"].dataType.simpleString()
    sums = stored(
        placed.repartitionByRange(F.col("source").asc_nulls_last(), "place")
        .sortWithinPartitions(F.col("source").asc_nulls_last(), "place")
        .mapInArrow(_running_sums, f"source {kind}, place long, size long, before long, part int"),
        "source-order",
    )
    # One row for each source and partition that holds some of it.
    pieces = sums.groupBy("source", "part").agg(F.max(F.col("before") + F.col("size")).alias("words"))
    offset = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    targets = source_targets(pieces.groupBy("source").agg(F.sum("words").alias("source_size")), weights, repeats)
    budget = F.round("target").cast("long")
    budgets = targets.withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)).withColumn(
        "rest", budget - F.col("rounds") * F.col("source_size")
    )
    left, right = pieces.withColumn("offset", offset).alias("p"), budgets.alias("b")
    # The one piece of each source in which its last round ends.
    last_pieces = left.join(right, F.col("p.source").eqNullSafe(F.col("b.source"))).where("rest > offset and rest <= offset + words").select(
        "p.source", "p.part", (F.col("rest") - F.col("offset")).alias("rest_here")
    )
    rows, cuts = sums.alias("s"), last_pieces.alias("c")
    ends = (
        rows.join(F.broadcast(cuts) if last_pieces.count() <= BROADCAST_SOURCES else cuts, (F.col("s.part") == F.col("c.part")) & F.col("s.source").eqNullSafe(F.col("c.source")))
        .groupBy("s.source", "place", "rest_here")
        .agg(F.min("before").alias("before"), F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        .where("rest_here > before and rest_here <= before + words")
        .select("source", F.col("place").alias("cut"), F.floor((F.col("rest_here") - F.col("before")) / F.col("rows")).alias("cut_words"))
    )
    plan = budgets.alias("b").join(ends.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")), "left").select("b.*", "cut", "cut_words")
    plan = stored(plan, "source-budgets").withColumnRenamed("source", "planned")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    size, at = F.col("size"), F.col("place")
    last_round = F.when(at < F.col("cut"), size).when(at == F.col("cut"), F.least(size, F.col("cut_words"))).otherwise(0)
    return (
        documents.select(F.struct("*").alias("document"), place.alias("place"), word_count(F.col("text")).alias("size"))
        .join(plan, F.col("document.source").eqNullSafe(F.col("planned")))
        .select("document", "size", "source_size", "target", (F.col("rounds") * size + last_round).cast("long").alias("taken"))
    )


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of documents.

    A document that is taken in part keeps its first words as they are; the rest is cut off.
    """
    taken, size = F.col("taken"), F.col("size")
    words = F.when(F.col("copy") * size > taken, taken % size).otherwise(size)
    blanks = r"[\x20\x09-\x0D]"
    pieces = F.split("document.text", f"(?<=[^\\x20\\x09-\\x0D])(?={blanks})")
    text = F.when(words < size, F.array_join(F.slice(pieces, 1, words.cast("int")), "")).otherwise(F.col("document.text"))
    columns = [text.alias("text") if name == "text" else F.col("document").getField(name).alias(name) for name in documents.columns]
    return (
        mix_sources(documents, weights, repeats)
        .where("taken > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))))
        .select(*columns)
    )
