"""Sets of words that recur together in sentences, each at its fullest.

A set is closed if no further word stands in all of its sentences. Every closed set grows from a smaller one
by one word and the words that always come with it. Following only growth that adds no word before
the new one reaches each closed set once, so no set has to be compared with the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closed_word_sets(sentences: DataFrame, least: int) -> DataFrame:
    """Closed sets of two or more words in at least ``least`` sentences.

    Takes (review_id, tokens), one row per sentence, and returns words (joined by blanks), sentences and reviews.
    """
    # Each of these words stands in ``least`` sentences, so with a share of all sentences as the bound they are few.
    often = sentences.select(F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").count().where(F.col("count") >= least)
    frequent = [x["word"] for x in often.collect()]
    known = F.array_sort(F.array_intersect("tokens", F.lit(frequent) if frequent else F.array().cast("array<string>")))
    holders = sentences.select("review_id", known.alias("words")).where(F.size("words") > 1).groupBy("words", "review_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sets = holders.groupBy("words").agg(F.sum("n").alias("n"))

    level = sets.select(F.array().cast("array<string>").alias("closed"), F.lit("").alias("last"), "words", "n")
    found = level.select("closed", "words").limit(0)
    while True:
        later = F.filter(F.array_except("words", "closed"), lambda w: w > F.col("last"))
        grown = level.select("closed", F.explode(later).alias("last"), "words", "n")
        counts = grown.groupBy("closed", "last").agg(F.sum("n").alias("total")).where(F.col("total") >= least)
        grown = grown.join(counts, ["closed", "last"])
        always = grown.select("closed", "last", "total", F.explode("words").alias("word"), "n").groupBy("closed", "last", "total", "word").agg(F.sum("n").alias("n"))
        fullest = always.where("n = total").groupBy("closed", "last").agg(F.array_sort(F.collect_list("word")).alias("full"))
        first_reached = ~F.exists(F.array_except("full", "closed"), lambda w: w < F.col("last"))
        level = grown.join(fullest.where(first_reached), ["closed", "last"]).select(F.col("full").alias("closed"), "last", "words", "n").checkpoint()
        if level.isEmpty():
            break
        found = found.unionByName(level.where(F.size("closed") > 1).select("closed", "words"))
    return found.join(holders, "words").groupBy(F.array_join("closed", " ").alias("words")).agg(F.sum("n").alias("sentences"), F.count_distinct("review_id").alias("reviews"))
