"""The raw review feed: latest versions, redeliveries and rows without a key.

The feed holds one row per delivered version of a review. The current table
keeps, per ``review_id``, the version with the greatest ``updated_at`` and then
the greatest ``ingested_at``. Choosing a version this way is associative and
idempotent, so merging the feed in batches, in any order, gives the same table
as one pass over the whole feed.

The single shuffle of the whole pipeline happens here, on ``review_id``. Every
per-review operator downstream keeps that hash partitioning, so later
per-review aggregations need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import REVIEW_COLUMNS

VERSION_ORDER = ("updated_at", "ingested_at")
QUARANTINE_NULL_KEY = "null review_id"

# Reference SQL (DuckDB dialect, over the feed registered as the view ``reviews``)
# stating what the feed jobs return; the tests compare the jobs with it.
DISTINCT_DELIVERIES_SQL = """
SELECT review_id, product_id, source, lang, app_version, country, rating, review_text,
       created_at, updated_at, ingested_at, count(*) AS copies
FROM reviews GROUP BY ALL
"""

LATEST_VERSIONS_SQL = """
SELECT review_id, product_id, source, lang, app_version, country, rating, review_text,
       created_at, updated_at, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, product_id DESC NULLS LAST,
             source DESC NULLS LAST, lang DESC NULLS LAST, app_version DESC NULLS LAST,
             country DESC NULLS LAST, rating DESC NULLS LAST, review_text DESC NULLS LAST,
             created_at DESC NULLS LAST) AS version_rank
  FROM reviews WHERE review_id IS NOT NULL)
WHERE version_rank = 1
"""


def latest_versions(feed: DataFrame, key: str = "review_id", order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order`` columns.

    Exact repeats tie and are interchangeable. Rows that tie on the order
    columns but differ elsewhere are broken by the remaining columns (greater
    wins, null below any value), so the choice is deterministic across runs and
    partitionings.

    This is a ``max`` aggregate rather than a ranking window: partial
    aggregation keeps one candidate per key and map partition before the
    shuffle, so a key with a huge number of versions or redeliveries never
    lands whole in one task. The compared struct is the whole row, so each row
    is sorted and shuffled once, without a second copy beside it.
    """
    columns = feed.columns
    rest = [c for c in columns if c != key and c not in order]
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (
        feed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(ordering).alias("_latest"))
        .select(key, "_latest.*")
        .select(*columns)
    )


def current_reviews(feed: DataFrame) -> DataFrame:
    """The current version of every review with a key, all feed columns unchanged."""
    return latest_versions(feed.select(*REVIEW_COLUMNS))


def keyless_rows(feed: DataFrame, key: str = "review_id") -> DataFrame:
    """Rows that cannot be merged because their key is null, with the reason."""
    return feed.where(F.col(key).isNull()).withColumn("reason", F.lit(QUARANTINE_NULL_KEY))


def drop_redeliveries(feed: DataFrame) -> DataFrame:
    """Each distinct row once, with how many times it was delivered.

    Grouping treats nulls as equal and NaN ratings as equal, which is what a
    redelivery check needs. Partial aggregation collapses copies before the shuffle.
    """
    return feed.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
