"""Reading tables and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackforge.session import ship_package, work_path
from feedbackforge.sources.tables import read_table

__all__ = ["documents", "if_small", "read_table", "row_key", "stored"]

#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table, with this package made importable on the executors."""
    ship_package(spark)
    return read_table(spark, folder, "documents")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared work folder and read them back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def if_small(rows: DataFrame) -> DataFrame:
    """Rows of a stored table, marked for broadcast if they are few enough; more are joined by shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def row_key() -> Column:
    """64-bit key of a document's content: its id and text, nulls included.

    Rows that are equal in both share a key, and then all that is found for one holds for the other.
    """
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")), F.col("doc_id").isNull())
