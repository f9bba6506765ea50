"""Stable shards by jump consistent hashing, in column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts of each shard that are numbered on their own.
SHARD_PARTS = 512


def jump_shard(key: Column, shards: int) -> Column:
    """Shard from 0 to shards - 1 of a key.

    A key jumps to ever higher shards, each time by a random factor that follows from the key and the
    shard where it stands. The last jump that stays below the number of shards counts. With one more
    shard, a key therefore either stays or moves to the new one. There is no table of shards to keep.
    """

    def jump(state: Column, _: Column) -> Column:
        # A random number in (0, 1] with 31 bits.
        chance = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        following = F.floor((state["next"] + 1) / chance).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), following.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Every jump goes up by one at least, so this many always suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """All columns of documents and shard, which depends on doc_id and the number of shards only.

    A column named shard is replaced. Rows without a doc_id share one shard.
    """
    return documents.withColumn("shard", jump_shard(F.col("doc_id"), shards))


def shard_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    rows has the columns doc_id, shard and tie; others are kept, but for a column named slot, which is
    replaced. No task holds a whole shard: parts of it are numbered on their own and start after the parts
    before. Equal rows get different slots.
    """
    part = F.pmod(F.xxhash64("doc_id", "tie"), F.lit(SHARD_PARTS)).cast("int")
    parted = rows.drop("slot").select(F.struct("*").alias("row"), "doc_id", "shard", "tie", part.alias("part"))
    counts = parted.groupBy("shard", "part").count()
    offsets = counts.select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "tie")) - 1
    return parted.withColumn("inside", inside).join(offsets, ["shard", "part"]).select("row.*", (F.col("inside") + F.col("offset")).alias("slot"))
