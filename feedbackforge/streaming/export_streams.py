"""Streaming load of partner CSV files into the review table, exactly once.

Each micro-batch of landed files is parsed by the batch parser; its rows and
its rejected files go to folders named by the batch id, overwritten on replay,
so a restart from saved progress neither loses nor duplicates a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists
from ..sources.exports import EXPORT_ROW_COLUMNS, parse_export_rows, quarantine_export_files
from .feed_streams import run_until_caught_up


def stream_ingest_exports(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Load landed files as they arrive; return the review rows loaded so far."""
    rows_path, quarantine_path = f"{root}/rows", f"{root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()
        quarantine_export_files(files).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        parse_export_rows(files).write.mode("overwrite").parquet(f"{rows_path}/batch={batch_id}")
        files.unpersist()

    run_until_caught_up(stream, handle, f"{root}/progress")
    if not path_exists(spark, rows_path):  # nothing landed yet
        return spark.createDataFrame(
            [], "export_id bigint, record_no bigint, review_id bigint, review_text string, rating double, created_at timestamp_ntz"
        )
    return spark.read.parquet(rows_path).select(*EXPORT_ROW_COLUMNS)
