"""Theme figures as past month-end reports would have shown them.

A review counts in a month with the version that was current at its end. Only the months in which a review's
current version changes are looked at: each change adds the new version to its theme's totals and takes the
old one away, and running sums over the changes give every month's figures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.feed import VERSION_ORDER
from ..sources.tables import REVIEW_COLUMNS

SUMS = ("reviews", "stars", "rated", "negative", "positive", "revised")


def report_history(feed: DataFrame, with_themes: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Theme KPIs and ranks at the end of each month in which rows arrived.

    ``with_themes`` adds theme, sentiment_label and the typed rating to review versions. revised counts
    the reviews whose theme or label is another one today.
    """
    month = F.trunc(F.col("ingested_at").cast("date"), "month")
    arrivals = feed.where(F.col("ingested_at").isNotNull()).select(*REVIEW_COLUMNS, month.alias("month"))
    months = sorted(x["month"] for x in arrivals.select("month").distinct().collect())

    # The greatest struct is the current version: it starts with the two times, and the other columns break ties.
    rest = [x for x in REVIEW_COLUMNS if x != "review_id" and x not in VERSION_ORDER]
    latest = arrivals.where(F.col("review_id").isNotNull()).groupBy("review_id", "month").agg(F.max(F.struct(*VERSION_ORDER, *rest)).alias("version"))
    # One row per review and month is left, however often a review was delivered.
    by_month = Window.partitionBy("review_id").orderBy("month")
    current = latest.withColumn("version", F.max("version").over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
    current = current.withColumn("before", F.lag("version").over(by_month)).where(~F.col("version").eqNullSafe(F.col("before")))
    themed = with_themes(current.select("review_id", "month", "version.*")).select("review_id", "month", "theme", "sentiment_label", "rating")
    today = F.last(F.struct("theme", "sentiment_label")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    spans = themed.withColumn("revised", today != F.struct("theme", "sentiment_label")).withColumn("until", F.lead("month").over(by_month))

    changes = F.array(F.struct(F.col("month").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    signed = spans.select("theme", "sentiment_label", "rating", "revised", F.explode(changes).alias("change")).where(F.col("change.at").isNotNull())
    sign = F.col("change.sign")
    totals = signed.groupBy("theme", F.col("change.at").alias("at")).agg(
        F.sum(sign).alias("reviews"), F.sum(F.coalesce("rating", F.lit(0.0)) * sign).alias("stars"),
        F.sum(F.when(F.col("rating").isNotNull(), sign).otherwise(0)).alias("rated"),
        *(F.sum(F.when(F.col("sentiment_label") == x, sign).otherwise(0)).alias(x) for x in ("negative", "positive")),
        F.sum(F.when(F.col("revised"), sign).otherwise(0)).alias("revised"),
    )
    # From here on there is at most one row per theme and month.
    by_theme = Window.partitionBy("theme").orderBy("at")
    running = totals.select("theme", "at", F.lead("at").over(by_theme).alias("until"), *(F.sum(x).over(by_theme).alias(x) for x in SUMS))
    all_months = F.array(*map(F.lit, months)).cast("array<date>")
    valid = F.filter(all_months, lambda m: (m >= F.col("at")) & (F.col("until").isNull() | (m < F.col("until"))))
    order = Window.partitionBy("month").orderBy(F.desc("neg_share"), F.desc("count"), "theme")
    figures = running.where(F.col("reviews") > 0).select(
        F.explode(valid).alias("month"), "theme", F.col("reviews").alias("count"), F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_rating"),
        (F.col("negative") / F.col("reviews")).alias("neg_share"), (F.col("positive") / F.col("reviews")).alias("pos_share"), "revised",
    )
    return figures.select("month", "theme", "count", "avg_rating", "neg_share", "pos_share", F.row_number().over(order).alias("rank"), "revised")
