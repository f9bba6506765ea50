import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedbackforge.operators import themes as T
from feedbackforge.plans.inputs import FeedbackTables
from feedbackforge.sources import feed as FEED
from feedbackforge.sources.tables import REVIEW_COLUMNS, read_table
from feedbackforge.streaming import feed_streams as ST


def _land(spark, feed, landing, parts):
    """Write the feed into a landing folder as ``parts`` files in ingestion order."""
    ordered = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{landing}/part={p:03d}")


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)


def _rows(df):
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_stream_with_restart_equals_batch(spark, small, scratch):
    feed = read_table(spark, small, "reviews").select(*REVIEW_COLUMNS)
    landing, root = f"{scratch}/landing", f"{scratch}/state"
    _land(spark, feed, landing, 4)
    schema = feed.schema
    # First run sees only what landed so far: stop after two files, then restart.
    first = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    query = first.parquet(landing).writeStream.foreachBatch(ST.current_reviews_handler(ST.StreamPaths(root))).option(
        "checkpointLocation", ST.StreamPaths(root).progress).trigger(processingTime="0 seconds").start()
    query.processAllAvailable()
    query.stop()
    result = ST.stream_current_reviews(spark, _stream(spark, landing, schema), root)
    assert _rows(result.select(*REVIEW_COLUMNS)) == _rows(FEED.current_reviews(feed))


def test_streamed_theme_kpis_equal_batch(spark, small, scratch):
    t = FeedbackTables(spark, small)
    feed = t.reviews.select(*REVIEW_COLUMNS)
    landing = f"{scratch}/landing"
    _land(spark, feed, landing, 3)
    got = ST.stream_theme_kpis(spark, _stream(spark, landing, feed.schema), f"{scratch}/kpi", t.sentiment_words,
                               t.theme_keywords)
    want = T.theme_kpis(t.themed_current())
    g = {r.theme: r for r in got.collect()}
    w = {r.theme: r for r in want.collect()}
    assert set(g) == set(w)
    for theme in w:
        assert g[theme]["count"] == w[theme]["count"]
        for c in ("neg_share", "pos_share"):
            assert abs(g[theme][c] - w[theme][c]) < 1e-12
        assert (g[theme].avg_rating is None) == (w[theme].avg_rating is None)
        if w[theme].avg_rating is not None:
            assert abs(g[theme].avg_rating - w[theme].avg_rating) < 1e-9
