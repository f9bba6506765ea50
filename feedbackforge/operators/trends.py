"""Breakdowns of scored reviews: by month, product, version, channel and rating band.

Each is a grouped aggregation. Partial aggregation collapses every key on the
map side before the shuffle, so the one product holding a large share of the
feed costs a single small row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import version_key
from .ranking import global_rank


def _share(label: str) -> Column:
    return F.avg((F.col("sentiment_label") == label).cast("double"))


def _month(col: str) -> Column:
    return F.trunc(F.col(col), "month")


def monthly_sentiment_trend(scored: DataFrame) -> DataFrame:
    """Per month of created_at: reviews, label shares, mean score and mean rating."""
    return (
        scored.where(F.col("created_at").isNotNull())
        .groupBy(_month("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            _share("positive").alias("pos_share"),
            _share("negative").alias("neg_share"),
            F.avg("sent_compound").alias("avg_compound"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def monthly_theme_trend(themed: DataFrame) -> DataFrame:
    """Per theme and month: reviews, negative share and the theme's share of the month."""
    per_theme = (
        themed.where(F.col("created_at").isNotNull())
        .groupBy("theme", _month("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), _share("negative").alias("neg_share"))
    )
    # The aggregate holds one row per (theme, month); the month totals come from it.
    month_total = F.sum("reviews").over(Window.partitionBy("month"))
    return per_theme.withColumn("share_of_month", F.col("reviews") / month_total)


def product_sentiment(scored: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Products with at least ``min_reviews`` reviews, ranked by negative share."""
    per_product = scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        _share("negative").alias("neg_share"),
        _share("positive").alias("pos_share"),
        F.avg("rating").alias("avg_rating"),
        F.avg("sent_compound").alias("avg_compound"),
    ).where(F.col("reviews") >= min_reviews)
    # The number of products grows with the feed, so the rank is a distributed sort plus
    # partition offsets rather than a window over one partition.
    ranked = global_rank(per_product, [F.desc("neg_share"), F.desc("reviews"), F.asc("product_id")])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def sentiment_by_app_version(scored: DataFrame) -> DataFrame:
    """Negative share per app version and its change from the next lower version present."""
    per_version = (
        scored.where(F.col("app_version").isNotNull())
        .groupBy("app_version")
        .agg(F.count(F.lit(1)).alias("reviews"), _share("negative").alias("neg_share"))
        .withColumn("_key", version_key(F.col("app_version")))
    )
    # Versions are ranked by a distributed sort, and each one meets the next lower
    # version by an equi-join on rank - 1, so no step gathers all versions in one task.
    ranked = global_rank(per_version, [F.col("_key"), F.col("app_version")], "_rank")
    previous = ranked.select(
        (F.col("_rank") + 1).alias("_rank"),
        F.col("app_version").alias("prev_version"),
        F.col("neg_share").alias("_prev_share"),
    )
    return ranked.join(previous, "_rank", "left").select(
        "app_version", "reviews", "neg_share", "prev_version", (F.col("neg_share") - F.col("_prev_share")).alias("delta")
    )


def sentiment_by_source(scored: DataFrame) -> DataFrame:
    return scored.groupBy("source", "country").agg(
        F.count(F.lit(1)).alias("reviews"),
        _share("positive").alias("pos_share"),
        _share("negative").alias("neg_share"),
        F.avg("rating").alias("avg_rating"),
    )


def rating_band(rating: Column) -> Column:
    return (
        F.when(rating.isNull(), "none")
        .when(rating >= 4, "high")
        .when(rating <= 2, "low")
        .otherwise("middle")
    )


def rating_sentiment_agreement(scored: DataFrame) -> DataFrame:
    """Reviews per (rating band, sentiment label), with the pair's share of its band."""
    pairs = scored.groupBy(rating_band(F.col("rating")).alias("rating_band"), "sentiment_label").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    band_total = F.sum("reviews").over(Window.partitionBy("rating_band"))
    return pairs.withColumn("share_of_band", F.col("reviews") / band_total)


def approx_sentiment_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and median of the score per product from mergeable quantile sketches.

    Rank error is at most 1/accuracy of the product's reviews; each value is an
    actual score.
    """
    q = F.percentile_approx("sent_compound", [0.25, 0.5, 0.75], accuracy)
    return scored.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q")).select(
        "product_id", "reviews", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def approx_distinct_reviews(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Feed rows and an HyperLogLog++ estimate of distinct review ids per product and month."""
    return feed.groupBy("product_id", _month("updated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("review_id", rsd).alias("est_reviews"),
    )
