"""The report on sources against the same report in SQL."""

import duckdb
import pytest
from pyspark.sql import functions as F

from feedbackforge.llm import source_divergence


def compared(spark, table):
    documents = table.toPandas()
    with duckdb.connect() as db:
        db.register("documents", documents)
        expected = db.execute(source_divergence.DIVERGENCE_SQL).fetchall()
    found = source_divergence.source_divergence(table)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    return expected


@pytest.mark.parametrize("pairs", [5, 2_000_000])
def test_same_as_sql(spark, document_table, pairs, monkeypatch):
    """Copies in several sources and languages, null texts, languages and sources, and clashing columns."""
    monkeypatch.setattr(source_divergence, "PAIRS", pairs)
    lang = F.expr("CASE WHEN doc_id % 4 = 0 THEN 'de' WHEN doc_id % 9 = 0 THEN NULL ELSE 'en' END")
    table = document_table.withColumn("lang", lang).withColumn("term", F.lit("x")).withColumn("copies", F.lit(1))
    more = table.where("doc_id < 6").withColumn("source", F.explode(F.array(*map(F.lit, ["s1", "s4", "s4", "é"]))))
    expected = compared(spark, table.unionByName(more).withColumn("source", F.when(F.col("doc_id") != 11, F.col("source"))))
    assert {row[2] for row in expected} == {"pair", "term"}


def test_no_term_is_frequent_enough(spark, document_table):
    few = document_table.where("doc_id < 5").withColumn("lang", F.lit("en"))
    assert {row[4] for row in compared(spark, few)} == {0}
    assert source_divergence.source_divergence(few.limit(0)).count() == 0
