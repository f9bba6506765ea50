"""Mergeable heavy-hitter summaries (Misra-Gries) for one-pass approximate term counts.

Each partition counts the words of its rows with Arrow's ``value_counts`` and
keeps at most ``capacity`` counters: whenever more are held, the
``capacity + 1``-th largest count is taken off every counter and the ones that
fall to zero are dropped. What was taken off (``delta``) bounds how much any
word's count was lowered in that partition. Partition summaries are summed by
a grouped aggregation, and the deltas add up to the total error bound, which
is at most W / (capacity + 1) for W words in all.

So a word's summed counter ``lower`` satisfies lower <= true <= lower + delta,
and ``lower + delta`` is an over-estimate within delta of the truth.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

SUMMARY_SCHEMA = "term string, lower bigint, delta bigint"


def capacity_for(eps: float, slack: int = 1) -> int:
    """Counters per partition so that ``slack`` deltas together stay within eps x W."""
    return int(math.ceil(slack / eps))


def _prune(counts: dict[str, int], capacity: int) -> int:
    if len(counts) <= capacity:
        return 0
    cut = sorted(counts.values(), reverse=True)[capacity]
    for term in [t for t, c in counts.items() if c <= cut]:
        del counts[term]
    for term in counts:
        counts[term] -= cut
    return cut


def _summarize_partition(capacity: int, column: str):
    def summarize(batches):
        counts: dict[str, int] = {}
        delta = 0
        for batch in batches:
            flat = pc.list_flatten(batch.column(column))
            if len(flat) == 0:
                continue
            vc = pc.value_counts(flat)
            for term, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                if term is not None:
                    counts[term] = counts.get(term, 0) + n
            if len(counts) > 2 * capacity:
                delta += _prune(counts, capacity)
        delta += _prune(counts, capacity)
        terms = list(counts.keys()) + [None]
        lowers = list(counts.values()) + [0]
        deltas = [0] * len(counts) + [delta]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array(lowers, pa.int64()), pa.array(deltas, pa.int64())],
            names=["term", "lower", "delta"],
        )

    return summarize


def heavy_hitter_summary(df: DataFrame, terms_col: str, capacity: int) -> DataFrame:
    """Summed per-partition summaries: (term, lower) rows, plus one row with null term and the total delta.

    ``terms_col`` is an array of strings per row; every element counts once.
    """
    ship_package(df.sparkSession)
    partials = df.select(terms_col).mapInArrow(_summarize_partition(capacity, terms_col), SUMMARY_SCHEMA)
    return partials.groupBy("term").agg(F.sum("lower").alias("lower"), F.sum("delta").alias("delta"))
