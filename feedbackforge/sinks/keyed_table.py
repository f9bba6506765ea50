"""A keyed Parquet table that batches upsert into, keeping the latest version per key.

The table is partitioned by a hash bucket of the key. An upsert reads only the
buckets the batch touches (a semi-join against at most ``buckets`` bucket ids,
which Spark turns into partition pruning), keeps the latest version per key
over old and new rows, and overwrites just those buckets with dynamic
partition overwrite. Because keeping the latest version is idempotent, a batch
applied twice, or re-applied after a failure half-way through the overwrite,
leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import is_committed, mark_committed
from ..sources.feed import VERSION_ORDER, latest_versions

BUCKET_COLUMN = "_bucket"
DEFAULT_BUCKETS = 64


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a first complete write of the table (or change set) has finished."""
    return is_committed(spark, path)


def read_keyed_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """The table's rows; ``like`` has its columns, for a table that may have no rows yet."""
    if like is None:
        return spark.read.parquet(path).drop(BUCKET_COLUMN)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def upsert_latest(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    key: str = "review_id",
    order: tuple[str, ...] = VERSION_ORDER,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge ``batch`` into the table at ``table_path``; a row replaces the stored one only if newer."""
    columns = batch.columns
    incoming = latest_versions(batch, key, order).withColumn(BUCKET_COLUMN, _bucket(key, buckets))
    if table_exists(spark, table_path):
        touched = incoming.select(BUCKET_COLUMN).distinct()
        stored = spark.read.schema(incoming.schema).parquet(table_path).join(F.broadcast(touched), BUCKET_COLUMN, "left_semi")
        merged = latest_versions(stored.select(*columns).unionByName(incoming.drop(BUCKET_COLUMN)), key, order)
        merged = merged.withColumn(BUCKET_COLUMN, _bucket(key, buckets))
        # Reliable checkpoint: cuts the plan's dependence on table_path, which
        # the write below overwrites, and survives the loss of an executor.
        merged = merged.checkpoint(eager=True)
    else:
        merged = incoming
    # No repartition: rows stay hash-partitioned by key and each task writes
    # its share of every bucket, so no single task owns a whole bucket.
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COLUMN)
        .parquet(table_path)
    )
    mark_committed(spark, table_path)


def upsert_with_changes(
    spark: SparkSession,
    table_path: str,
    changes_path: str,
    batch: DataFrame,
    key: str = "review_id",
    order: tuple[str, ...] = VERSION_ORDER,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert ``batch`` and return the rows it changed: (key, old, new) with old null for a new key.

    The changes are committed to ``changes_path`` before the table is touched.
    If that folder is already committed (a replay after a failure), the stored
    changes are reused and only the idempotent upsert is redone, so consumers
    of the changes see each batch exactly once.
    """
    if not table_exists(spark, changes_path):
        columns = batch.columns
        incoming = latest_versions(batch, key, order)
        if table_exists(spark, table_path):
            touched = incoming.select(_bucket(key, buckets).alias(BUCKET_COLUMN)).distinct()
            stored = (
                spark.read.schema(incoming.withColumn(BUCKET_COLUMN, _bucket(key, buckets)).schema).parquet(table_path)
                .join(F.broadcast(touched), BUCKET_COLUMN, "left_semi")
                .select(*columns)
                .join(incoming.select(key), key, "left_semi")
            )
        else:
            stored = spark.createDataFrame([], batch.schema).select(*columns)
        winners = latest_versions(stored.unionByName(incoming), key, order)
        old = stored.select(key, F.struct(*columns).alias("old"))
        new = winners.select(key, F.struct(*columns).alias("new"))
        changes = new.join(old, key, "left").where(~F.col("new").eqNullSafe(F.col("old")))
        changes.write.mode("overwrite").parquet(changes_path)
        mark_committed(spark, changes_path)
    changes = spark.read.parquet(changes_path)
    upsert_latest(spark, table_path, changes.select("new.*"), key, order, buckets)
    return changes
