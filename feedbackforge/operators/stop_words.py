"""Leave the words of a stop list out of token arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import DIMENSION_ROW_LIMIT, bounded_rows


def blank_stop_words(df: DataFrame, tokens: Column, stop_words: DataFrame, out: str, limit: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Adds ``out``: the tokens with null in place of each word of ``stop_words``.

    A list of up to ``limit`` words becomes part of the expression; a longer one is joined.
    """
    words = stop_words.select("word").where("word is not null").distinct()
    rows = bounded_rows(words, limit)
    if rows is not None:
        stops = [r["word"] for r in rows]
        return df.withColumn(out, F.transform(tokens, lambda t: F.when(~t.isin(stops), t)) if stops else tokens)
    keyed = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = keyed.select("_row", F.posexplode(tokens).alias("place", "word")).join(words.withColumn("stop", F.lit(True)), "word", "left")
    kept = F.struct("place", F.when(F.col("stop").isNull(), F.col("word")).alias("word"))
    arrays = placed.groupBy("_row").agg(F.transform(F.array_sort(F.collect_list(kept)), lambda x: x["word"]).alias(out))
    return keyed.join(arrays, "_row", "left").withColumn(out, F.coalesce(out, F.array().cast("array<string>"))).drop("_row")
