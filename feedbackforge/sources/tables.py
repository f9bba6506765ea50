"""Reading the feed and its small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

REVIEW_COLUMNS = (
    "review_id", "product_id", "source", "lang", "app_version", "country",
    "rating", "review_text", "created_at", "updated_at", "ingested_at",
)

# Dimension tables we turn into literal expressions (lexicon, hints, stop words)
# are read to the driver only below this many rows; above it, the operators take
# their join-based path instead.
DIMENSION_ROW_LIMIT = 20_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bounded_rows(df: DataFrame, limit: int = DIMENSION_ROW_LIMIT) -> list[Row] | None:
    """The rows of a small table, or None when it holds more than ``limit`` rows.

    Only ``limit + 1`` rows ever reach the driver, so the check itself is bounded.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return rows


def topic_stop_words(stop_words: DataFrame) -> DataFrame:
    return stop_words.where("list_name = 'topic'").select("word").distinct()


def cloud_stop_words(stop_words: DataFrame) -> DataFrame:
    return stop_words.where("list_name = 'cloud'").select("word").distinct()


def theme_hints(theme_keywords: DataFrame, variant: str = "batch") -> DataFrame:
    """Hint keywords of one variant: (keyword, theme, priority), each pair once."""
    return (
        theme_keywords.where(theme_keywords.variant == variant)
        .select("keyword", "theme", "priority")
        .distinct()
    )
