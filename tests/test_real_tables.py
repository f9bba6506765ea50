"""Jobs over tables as they come: folders of part files, odd CSV fields, repeated and missing ids."""

import csv
import io
import math

import pytest
from pyspark.sql import functions as F

from feedbackforge.operators import stop_words
from feedbackforge.operators.sentiment import enrich_reviews
from feedbackforge.plans import jobs
from feedbackforge.sources import exports
from feedbackforge.sources.tables import read_table


def rows_of(df, *columns):
    clean = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else round(v, 9) if isinstance(v, float) else v for v in row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(clean, key=repr)


@pytest.fixture(scope="module")
def folder_of_parts(spark, small, tmp_path_factory):
    """The small tables, with the feed and the exports as folders of several files."""
    target = str(tmp_path_factory.mktemp("tables"))
    for name in ("reviews", "review_exports"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{target}/{name}.parquet")
    for name in ("sentiment_words", "stop_words", "theme_keywords", "theme_actions"):
        read_table(spark, small, name).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", ["stream_current_reviews", "stream_sentiment_daily", "stream_theme_kpis", "stream_theme_alerts", "stream_ingest_exports"])
def test_streams_read_one_file_or_many(spark, small, folder_of_parts, job):
    whole, parts = getattr(jobs, job)(spark, small), getattr(jobs, job)(spark, folder_of_parts)
    found = rows_of(whole)
    assert found == rows_of(parts)
    if job == "stream_theme_kpis":
        assert found == rows_of(jobs.theme_kpis(spark, small), *whole.columns)
    if job == "stream_ingest_exports":
        assert found == rows_of(jobs.ingest_partner_exports(spark, small))


def test_export_fields_as_other_readers_see_them(spark, small):
    # Made-up file with empty first, middle and last fields and quotes of all kinds.
    body = 'rating,review_text,note,created_at\r\n,"said ""fine"", twice",,\r\n3,,"",2024-01-02\r\n,,,\r\n5,"two\nlines",x,\r\n'
    made_up = spark.createDataFrame([(0, body)], "export_id long, csv_text string")
    given = read_table(spark, small, "review_exports").select("export_id", "csv_text")
    parsed = exports.with_structure(made_up.unionByName(given)).select("csv_text", F.transform("records", exports._fields).alias("fields"))
    for row in parsed.collect():
        assert row.fields == [x for x in csv.reader(io.StringIO(row.csv_text, newline="")) if x][1:]


def test_scores_do_not_depend_on_the_lexicon_size(spark, small):
    lexicon = read_table(spark, small, "sentiment_words")
    filler = spark.range(3_000).select(F.concat(F.lit("unseenword"), "id").alias("term"), F.lit(1.0).alias("valence"), F.lit("word").alias("kind"))
    reviews = spark.createDataFrame([(1, "A great app"), (1, "An awful, awful app"), (None, "not good"), (None, None), (2, "")], "review_id long, review_text string")
    short = enrich_reviews(reviews, lexicon)
    assert rows_of(short) == rows_of(enrich_reviews(reviews, lexicon.unionByName(filler)))
    assert len({row.sent_compound for row in short.collect()}) > 2


def test_long_stop_lists_drop_the_same_words(spark, small):
    texts = spark.createDataFrame([("the app is the best",), ("",), (None,), ("of the",)], "text string")
    words = read_table(spark, small, "stop_words")
    tokens = F.split("text", " ")
    assert rows_of(stop_words.blank_stop_words(texts, tokens, words, "kept").where("text is not null")) == rows_of(
        stop_words.blank_stop_words(texts, tokens, words, "kept", limit=1).where("text is not null")
    )
