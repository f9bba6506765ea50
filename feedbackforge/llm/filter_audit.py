"""What each of several document filters removes, in every order in which they can be applied.

A document's failures are a number with a bit for each filter. How many documents have each number says
all there is to know about any order, so texts are read once, and the orders are worked out from at most
32 counts for each part of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedbackforge.llm.repeated_texts import later_copies
from feedbackforge.llm.tables import stored
from feedbackforge.llm.texts import WORD_PATTERN

#: The filters in the order of their bits. The last one removes texts that a smaller doc_id has too.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

# The same audit in SQL for DuckDB, over views named documents and labels.
AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         min(doc_id) OVER (PARTITION BY coalesce(text, '')) < doc_id AS repeated
  FROM documents),
failures AS (
  SELECT part, doc_id, map {
    'A': len(words) < 200,
    'B': 100 * len(list_distinct(words)) < 50 * len(words),
    'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': repeated} AS fails,
    coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
  FROM texts LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
judged AS (
  SELECT part, filter_order, step, filter_order[step] AS x, good, toxic, fails[filter_order[step]] AS failing,
         list_bool_or(list_transform(range(1, step), lambda n: fails[filter_order[n]])) IS TRUE AS gone,
         len(list_filter(map_values(fails), lambda v: v)) AS failed
  FROM failures, steps),
counted AS (
  SELECT part, filter_order, step, x, count(*) FILTER (NOT gone AND NOT failing) AS kept, count(*) FILTER (NOT gone AND failing) AS removed,
         count(*) FILTER (gone AND failing) AS redundant, count(*) FILTER (failing AND failed = 1) AS unique_fails,
         count(*) FILTER (NOT gone AND failing AND good) AS good_lost, count(*) FILTER (NOT gone AND failing AND toxic) AS toxic_lost
  FROM judged GROUP BY ALL)
SELECT part, filter_order, step::INTEGER AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, x))::BIGINT AS shapley
FROM counted
"""


def _failures(text: Column, words: Column) -> Column:
    """Bits of the filters that look at a text alone."""
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]++", ""))
    failing = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals.cast("long") > 3 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((fails.cast("int") * (1 << bit) for bit, fails in enumerate(failing)), F.lit(0))


def _orders() -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """All orders and their steps, with each step's filter as a bit, and the bits of the filters before it."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = np.array([[1 << FILTERS.index(name) for name in order] for order in orders])
    table = pd.DataFrame({"filter_order": np.repeat(orders, len(FILTERS)), "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))})
    return table, bits.ravel(), (np.cumsum(bits, axis=1) - bits).ravel()


def _audit_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    table, own, before = _orders()
    masks = np.arange(1 << len(FILTERS))[:, None]
    failing, gone = (masks & own) > 0, (masks & before) > 0
    for frame in frames:
        for part, rows in zip(frame["part"], frame["counts"], strict=True):
            documents, good, toxic = np.zeros((3, len(masks)), dtype=np.int64)
            for row in rows:
                documents[row["mask"]], good[row["mask"]], toxic[row["mask"]] = row["documents"], row["good"], row["toxic"]
            removed = documents @ (failing & ~gone)
            yield table.assign(
                part=part, kept=documents @ (~failing & ~gone), removed=removed, redundant=documents @ (failing & gone), unique_fails=documents[own],
                good_lost=good @ (failing & ~gone), toxic_lost=toxic @ (failing & ~gone),
                shapley=removed @ (own[:, None] == own),
            )[["part", *table.columns, *COUNTS]]


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that each filter removes at each step of every order, for each language.

    The filters remove texts of under 200 words (A), with under half as many distinct words as words (B),
    with over 3% capitals A to Z (C), with one of the characters # $ % & * | (D), and texts that a smaller
    doc_id has too (E), whether that document is removed or not.

    Null texts are empty, and a null language is the part ''. Repeated rows count as often as they occur,
    and are no copies of each other. documents has the columns doc_id, text and lang, and labels has doc_id,
    quality and toxic; others are ignored. A document with several labels is good or toxic if one says so.

    Returns part, filter_order, step and seven counts: documents kept after the step, removed in it,
    removed before though failing its filter, failing this filter only, removed with the labels good and
    toxic, and removed by this filter in all orders together.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"))
    judged = split.select("doc_id", "part", _failures(F.col("text"), F.col("words")).alias("mask"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(new) for name, new in (("quality", "good"), ("toxic", "toxic"))])
    rows = stored(judged.join(known, "doc_id", "left").fillna(False, ["good", "toxic"]), "judged-documents")

    # A later copy moves from its count to the one with the bit of repeated texts.
    copies = stored(later_copies(rows), "later-copies")
    changes = rows.select("part", "mask", "good", "toxic", F.lit(1).alias("n")).unionByName(
        copies.select("part", F.explode(F.array(F.struct("mask", F.lit(-1).alias("n")), F.struct((F.col("mask") + REPEATED).alias("mask"), F.lit(1).alias("n")))).alias("change"), "good", "toxic").select("part", "change.mask", "good", "toxic", "change.n")
    )
    counts = changes.groupBy("part", "mask").agg(F.sum("n").alias("documents"), *[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in ("good", "toxic")])
    # At most 32 entries for each part.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("counts"))
    return parts.mapInPandas(_audit_parts, f"part string, filter_order string, step int, {', '.join(f'{name} long' for name in COUNTS)}")
