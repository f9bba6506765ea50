from pyspark.sql import Window
from pyspark.sql import functions as F

from feedbackforge.operators.ranking import global_rank, sequence_numbers


def test_global_rank_equals_single_partition_window(spark):
    rows = [(f"p{i % 97}", i % 7, float(i % 5) if i % 11 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, n int, share double").repartition(13)
    ordering = [F.desc_nulls_last("share"), F.desc("n"), F.asc("key")]
    distinct = df.dropDuplicates()
    got = global_rank(distinct, ordering)
    want = distinct.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_sequence_numbers_are_dense_and_handle_empty_input(spark):
    df = spark.range(0, 1234, numPartitions=9)
    ids = sorted(r["seq"] for r in sequence_numbers(df, "seq").select("seq").collect())
    assert ids == list(range(1, 1235))
    empty = spark.range(0).where("id > 0")
    assert sequence_numbers(empty, "seq").count() == 0
