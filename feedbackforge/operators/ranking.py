"""Dense sequence numbers 1..N over a whole DataFrame without a single-partition window.

A window with no partition key moves every row into one task. Here each row
gets its position inside its partition, and each partition the number of rows
before it; only the per-partition counts (one number per partition) reach the
driver. The tagged rows are checkpointed first so that both passes see the same
partitioning and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sequence_numbers(df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = 1..N following the partitions of ``df`` in order and the rows within each."""
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    sizes = {r["_pid"]: r["n"] for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = running
        running += sizes[pid]
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("bigint")).drop("_pid", "_mid")
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.withColumn(name, (F.element_at(offset_map, F.col("_pid")) + pos + F.lit(1)).cast("bigint")).drop(
        "_pid", "_mid"
    )


def global_rank(df: DataFrame, ordering: list[Column], name: str = "rank") -> DataFrame:
    """Unique rank 1..N in ``ordering`` (which must be total): a range-partitioned sort plus offsets."""
    return sequence_numbers(df.orderBy(*ordering), name)
