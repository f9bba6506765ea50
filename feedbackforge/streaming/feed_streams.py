"""Streaming jobs over the review feed.

Every job reads the feed as a file stream and handles each micro-batch in
``foreachBatch``. Progress lives in the query's checkpoint folder, so a stopped
query resumes where it stopped. Each micro-batch writes only to folders named
by its batch id, overwritten if the batch is replayed, so nothing is applied
twice:

* the current-version table is upserted (an idempotent merge), after the
  batch's changes -- each touched review's old row and new winner -- are
  committed;
* aggregates are kept as per-batch deltas derived from those changes (+1 for
  the new winner's group, -1 for the superseded row's group); a result is the
  sum of the deltas per group, so late and out-of-order versions move a review
  between groups instead of counting it twice.

State grows with the number of reviews, not with time, and lives in Parquet
tables partitioned by key bucket rather than in executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import clean_text
from ..operators.normalize import typed_reviews
from ..operators.sentiment import enrich_reviews
from ..operators.themes import with_keyword_theme
from ..session import path_exists
from ..sinks.keyed_table import read_keyed_table, upsert_with_changes
from ..sources.feed import QUARANTINE_NULL_KEY
from ..sources.tables import REVIEW_COLUMNS


@dataclass
class StreamPaths:
    """Folders of one streaming job: progress, state, outputs and side tables."""

    root: str

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def current(self) -> str:
        return f"{self.root}/current"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def too_late(self) -> str:
        return f"{self.root}/too_late"

    def changes(self, batch_id: int) -> str:
        return f"{self.root}/changes/batch={batch_id}"

    def deltas(self, batch_id: int) -> str:
        return f"{self.root}/deltas/batch={batch_id}"

    @property
    def all_deltas(self) -> str:
        return f"{self.root}/deltas"

    def alerts(self, batch_id: int) -> str:
        return f"{self.root}/alerts/batch={batch_id}"


def feed_stream(spark: SparkSession, folder: str, table: str = "reviews", files_per_batch: int | None = None) -> DataFrame:
    """The table ``<table>.parquet`` as a stream, one file or a folder of part files, oldest first."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a plain path for a folder; a pattern may also match a single file.
    return reader.parquet(path.removesuffix("t") + "[t]")


def run_until_caught_up(stream: DataFrame, handler, progress: str) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", progress).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    return query


def _split_batch(batch: DataFrame, paths: StreamPaths, batch_id: int, max_lateness_days: int | None) -> DataFrame:
    """Quarantine keyless rows and side-table too-late rows; return the rows to merge."""
    batch = batch.select(*REVIEW_COLUMNS)
    batch.where(F.col("review_id").isNull()).withColumn("reason", F.lit(QUARANTINE_NULL_KEY)).write.mode(
        "overwrite"
    ).parquet(f"{paths.quarantine}/batch={batch_id}")
    keyed = batch.where(F.col("review_id").isNotNull())
    if max_lateness_days is None:
        return keyed
    late = F.col("ingested_at") > F.col("updated_at") + F.make_interval(days=F.lit(max_lateness_days))
    keyed.where(late).write.mode("overwrite").parquet(f"{paths.too_late}/batch={batch_id}")
    return keyed.where(~late)


def _late_hours(hours: int) -> Column:
    return F.col("ingested_at") > F.col("updated_at") + F.make_interval(hours=F.lit(hours))


def current_reviews_handler(paths: StreamPaths, max_lateness_days: int | None = None, late_hours: int | None = None):
    """foreachBatch handler keeping the current-version table; returns the batch's changes."""

    def handle(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        keyed = _split_batch(batch, paths, batch_id, max_lateness_days)
        if late_hours is not None:
            keyed = keyed.where(~_late_hours(late_hours))
        return upsert_with_changes(spark, paths.current, paths.changes(batch_id), keyed)

    return handle


def stream_current_reviews(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep the current-version table up to date from the feed stream; return the table."""
    paths = StreamPaths(root)
    handle = current_reviews_handler(paths)
    run_until_caught_up(stream, lambda b, i: handle(b, i), paths.progress)
    return read_keyed_table(spark, paths.current, like=stream)


def _scored(rows: DataFrame, lexicon: DataFrame, theme_keywords: DataFrame | None = None) -> DataFrame:
    scored = enrich_reviews(typed_reviews(rows), lexicon, cleaner=clean_text)
    if theme_keywords is not None:
        scored = with_keyword_theme(scored, theme_keywords, "batch")
    return scored


def _signed(changes: DataFrame, measures, keys: tuple[str, ...], lexicon: DataFrame, theme_keywords: DataFrame | None) -> DataFrame:
    """One delta row per group: each change's new row counts +1 and its old row (if any) -1."""
    new = _scored(changes.select("new.*"), lexicon, theme_keywords).withColumn("_sign", F.lit(1))
    old = _scored(changes.where(F.col("old").isNotNull()).select("old.*"), lexicon, theme_keywords).withColumn(
        "_sign", F.lit(-1)
    )
    rows = measures(new.unionByName(old))
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def _delta_handler(paths: StreamPaths, measures, keys: tuple[str, ...], lexicon: DataFrame, theme_keywords: DataFrame | None,
                   max_lateness_days: int | None = None, late_hours: int | None = None, after=None):
    merge = current_reviews_handler(paths, max_lateness_days, late_hours)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = merge(batch, batch_id)
        _signed(changes, measures, keys, lexicon, theme_keywords).write.mode("overwrite").parquet(paths.deltas(batch_id))
        if after is not None:
            after(batch.sparkSession, batch_id)

    return handle


def _read_deltas(spark: SparkSession, paths: StreamPaths, schema: str) -> DataFrame:
    if not path_exists(spark, paths.all_deltas):  # no batch has arrived yet
        return spark.createDataFrame([], schema)
    return spark.read.parquet(paths.all_deltas).drop("batch")


def _label_count(label: str) -> Column:
    return F.when(F.col("sentiment_label") == label, F.col("_sign")).otherwise(F.lit(0))


DAILY_DELTA_SCHEMA = "product_id string, day date, reviews bigint, negative bigint, positive bigint"


def stream_sentiment_daily(spark: SparkSession, stream: DataFrame, root: str, lexicon: DataFrame,
                           max_lateness_days: int = 30) -> DataFrame:
    """Daily review counts by label per product over current versions; too-late rows set aside."""
    paths = StreamPaths(root)

    def measures(rows: DataFrame) -> DataFrame:
        return rows.select(
            "product_id",
            F.to_date("updated_at").alias("day"),
            F.col("_sign").alias("reviews"),
            _label_count("negative").alias("negative"),
            _label_count("positive").alias("positive"),
        )

    handle = _delta_handler(paths, measures, ("product_id", "day"), lexicon, None, max_lateness_days=max_lateness_days)
    run_until_caught_up(stream, handle, paths.progress)
    deltas = _read_deltas(spark, paths, DAILY_DELTA_SCHEMA)
    return (
        deltas.groupBy("product_id", "day")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("reviews", "negative", "positive")])
        .where(F.col("reviews") > 0)
    )


KPI_DELTA_SCHEMA = "theme string, n bigint, keyed bigint, rating_sum double, rating_n bigint, negative bigint, positive bigint"


def stream_theme_kpis(spark: SparkSession, stream: DataFrame, root: str, lexicon: DataFrame,
                      theme_keywords: DataFrame) -> DataFrame:
    """Batch theme KPIs over the current versions, kept up to date as the feed streams in."""
    paths = StreamPaths(root)

    def measures(rows: DataFrame) -> DataFrame:
        sign = F.col("_sign")
        return rows.select(
            "theme",
            sign.alias("n"),
            F.when(F.col("review_id").isNotNull(), sign).otherwise(0).alias("keyed"),
            F.when(F.col("rating").isNotNull(), F.col("rating") * sign).otherwise(0.0).alias("rating_sum"),
            F.when(F.col("rating").isNotNull(), sign).otherwise(0).alias("rating_n"),
            _label_count("negative").alias("negative"),
            _label_count("positive").alias("positive"),
        )

    handle = _delta_handler(paths, measures, ("theme",), lexicon, theme_keywords)
    run_until_caught_up(stream, handle, paths.progress)
    totals = _read_deltas(spark, paths, KPI_DELTA_SCHEMA).groupBy("theme").agg(
        *[F.sum(c).alias(c) for c in ("n", "keyed", "rating_sum", "rating_n", "negative", "positive")]
    ).where(F.col("n") > 0)
    return totals.select(
        "theme",
        F.col("keyed").cast("bigint").alias("count"),
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("avg_rating"),
        (F.col("negative") / F.col("n")).alias("neg_share"),
        (F.col("positive") / F.col("n")).alias("pos_share"),
    )


ALERT_DELTA_SCHEMA = "theme string, hour timestamp_ntz, reviews bigint, negative bigint"


def _hourly_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("theme", "hour").agg(
        F.sum("reviews").cast("bigint").alias("reviews"), F.sum("negative").cast("bigint").alias("negative")
    ).withColumn("neg_share", F.col("negative") / F.col("reviews"))


def stream_theme_alerts(spark: SparkSession, stream: DataFrame, root: str, lexicon: DataFrame,
                        theme_keywords: DataFrame, min_reviews: int = 20, min_share: float = 0.5,
                        late_hours: int = 48) -> DataFrame:
    """Hourly theme windows whose negative share reaches the alert thresholds.

    After each batch the windows it touched are re-evaluated and written to the
    alert log for that batch; the result is the windows alerting at the end.
    """
    paths = StreamPaths(root)

    def measures(rows: DataFrame) -> DataFrame:
        return rows.select(
            "theme",
            F.date_trunc("hour", F.col("updated_at")).cast("timestamp_ntz").alias("hour"),
            F.col("_sign").alias("reviews"),
            _label_count("negative").alias("negative"),
        )

    def emit(spark_: SparkSession, batch_id: int) -> None:
        touched = spark_.read.parquet(paths.deltas(batch_id)).select("theme", "hour").distinct()
        all_deltas = spark_.read.parquet(paths.all_deltas).drop("batch")
        window_totals = _hourly_totals(all_deltas.join(touched, ["theme", "hour"], "left_semi"))
        window_totals.withColumn(
            "alerting", (F.col("reviews") >= min_reviews) & (F.col("neg_share") >= min_share)
        ).write.mode("overwrite").parquet(paths.alerts(batch_id))

    handle = _delta_handler(paths, measures, ("theme", "hour"), lexicon, theme_keywords, late_hours=late_hours, after=emit)
    run_until_caught_up(stream, handle, paths.progress)
    totals = _hourly_totals(_read_deltas(spark, paths, ALERT_DELTA_SCHEMA))
    return totals.where((F.col("reviews") >= min_reviews) & (F.col("neg_share") >= min_share))
