"""Typed review columns, as the batch loader gives them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import NULL_LIKE_STRINGS, nan_to_null, null_if_null_like, parse_iso_timestamp
from ..sources.feed import LATEST_VERSIONS_SQL
from .profile import ISO_DATE_SQL

NORMALIZED_COLUMNS = ("review_id", "product_id", "created_at", "rating", "review_text")


# Reference SQL (DuckDB dialect, over the feed registered as the view ``reviews``)
# stating what normalize_reviews returns; the tests compare the job with it.
NORMALIZED_REVIEWS_SQL = f"""
WITH current AS ({LATEST_VERSIONS_SQL})
SELECT review_id, product_id, {ISO_DATE_SQL} AS created_at,
       CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
       CASE WHEN review_text IN ({", ".join("'" + v + "'" for v in NULL_LIKE_STRINGS)}) THEN NULL
            ELSE review_text END AS review_text
FROM current
"""


class MissingReviewTextError(ValueError):
    """The input has no ``review_text`` column, so there is nothing to analyse."""


def require_review_text(df: DataFrame) -> None:
    if "review_text" not in df.columns:
        raise MissingReviewTextError("input must contain a 'review_text' column; found: " + ", ".join(df.columns))


def typed_reviews(current: DataFrame) -> DataFrame:
    """All columns kept, with created_at parsed, NaN ratings null and null-like text null.

    Fails with :class:`MissingReviewTextError` when ``review_text`` is absent.
    """
    require_review_text(current)
    typed = {"review_text": null_if_null_like(F.col("review_text"))}
    if "created_at" in current.columns:
        typed["created_at"] = parse_iso_timestamp(F.col("created_at"))
    if "rating" in current.columns:
        typed["rating"] = nan_to_null(F.col("rating"))
    return current.withColumns(typed)


def normalize_reviews(current: DataFrame) -> DataFrame:
    """Parsed created_at, NaN-free rating and null-like text as null, one row per review."""
    return typed_reviews(current).select(*NORMALIZED_COLUMNS)
