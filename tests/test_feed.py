import math

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from feedbackforge.sinks.keyed_table import read_keyed_table, upsert_latest
from feedbackforge.sources import feed as FEED
from feedbackforge.sources.tables import REVIEW_COLUMNS, read_table


def _key_rows(df):
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_batched_upserts_equal_one_merge(spark, odd, scratch):
    feed = read_table(spark, odd, "reviews").select(*REVIEW_COLUMNS)
    whole = FEED.current_reviews(feed)
    # Ingestion order, cut into uneven batches; the last batch is applied twice.
    ordered = feed.withColumn("_b", F.ntile(4).over(Window.orderBy("ingested_at")))
    table = f"{scratch}/current"
    for b in (1, 2, 3, 4, 4):
        upsert_latest(spark, table, ordered.where(F.col("_b") == b).drop("_b").where("review_id is not null"), buckets=8)
    merged = read_keyed_table(spark, table).select(*REVIEW_COLUMNS)
    assert merged.count() == whole.count()
    assert _key_rows(merged) == _key_rows(whole)


def test_current_matches_pandas(spark, odd):
    feed = read_table(spark, odd, "reviews")
    pdf = feed.toPandas()
    pdf = pdf[pdf.review_id.notna()].sort_values(["review_id", "updated_at", "ingested_at"])
    expected = pdf.groupby("review_id").tail(1)[["review_id", "updated_at", "ingested_at"]]
    got = FEED.current_reviews(feed).select("review_id", "updated_at", "ingested_at").toPandas()
    a = expected.sort_values("review_id").reset_index(drop=True)
    b = got.sort_values("review_id").reset_index(drop=True)
    assert len(a) == len(b)
    assert (a.review_id.values == b.review_id.values).all()
    assert (a.updated_at.values == b.updated_at.values).all()
    assert (a.ingested_at.values == b.ingested_at.values).all()
