"""The audit of filters against the same audit in SQL, and the sketch of repeated texts."""

import duckdb
import pytest
from pyspark.sql import functions as F

from feedbackforge.llm import filter_audit, repeated_texts


@pytest.fixture(scope="module")
def table(document_table):
    """Texts with all failures, and copies with smaller and larger numbers in other languages."""
    lang = F.expr("CASE WHEN doc_id % 4 = 0 THEN 'de' WHEN doc_id % 9 = 0 THEN NULL ELSE 'en' END")
    rows = document_table.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("lang", lang).withColumn("mask", F.lit("x")).withColumn("good", F.lit(1))
    shouted = rows.where("doc_id < 12").select((F.col("doc_id") + 200).alias("doc_id"), F.upper(F.repeat("text", 9)).alias("text"), *[name for name in rows.columns if name not in ("doc_id", "text")])
    copies = rows.where("doc_id % 3 = 0").withColumn("doc_id", F.explode(F.array(F.col("doc_id") + 100, F.col("doc_id") - 100, F.col("doc_id") + 300)))
    return rows.unionByName(shouted).unionByName(copies.withColumn("lang", F.lit("fr")))


def test_same_as_sql(spark, table):
    labels = spark.createDataFrame([(n, n % 2 if n % 5 else None, int(n % 7 == 0)) for n in range(-100, 340, 3)], "doc_id long, quality int, toxic int")
    with duckdb.connect() as db:
        db.register("documents", table.toPandas())
        db.register("labels", labels.toPandas())
        expected = db.execute(filter_audit.AUDIT_SQL).fetchall()
    found = filter_audit.audit_filters(table, labels)
    assert found.columns == ["part", "filter_order", "step", *filter_audit.COUNTS]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) == 600 * table.select("lang").distinct().count()
    assert filter_audit.audit_filters(table.limit(0), labels).count() == 0


@pytest.mark.parametrize(("rows_a_sketch", "places"), [(1 << 24, 1 << 28), (20, 1 << 10), (1000, 8)])
def test_later_copies(spark, table, rows_a_sketch, places, monkeypatch, tmp_path):
    """One sketch, several, and one too full to clear any text find the same copies."""
    monkeypatch.setattr(repeated_texts, "ROWS_A_SKETCH", rows_a_sketch)
    monkeypatch.setattr(repeated_texts, "PLACES", places)
    texts = table.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")).write.parquet(str(tmp_path / "rows"))
    first = {}
    for row in texts.collect():
        first[row.text] = min(row.doc_id, first.get(row.text, row.doc_id))
    found = [row.doc_id for row in repeated_texts.later_copies(spark.read.parquet(str(tmp_path / "rows"))).collect()]
    assert sorted(found) == sorted(row.doc_id for row in texts.collect() if first[row.text] < row.doc_id)
