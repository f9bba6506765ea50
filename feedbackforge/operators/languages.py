"""Which script and language reviews are written in, told from their letters and common words.

The share of each script and language in a feed shows which feeds an English lexicon can't score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import DIMENSION_ROW_LIMIT, bounded_rows

# Names of Unicode scripts; an earlier one wins a tie.
SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Thai", "Hangul", "Han", "Hiragana", "Katakana")
OTHER_SCRIPT = "Other"
NO_SCRIPT = "None"
UNKNOWN_LANGUAGE = "unknown"


def with_script(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Adds ``script``: the one with most letters in the text, 'None' for a text without letters.

    Each script's letters are taken out in turn and the text gets shorter, so a text in one script is
    read about twice, however many scripts there are.
    """
    out = df.withColumn("_left0", F.regexp_replace(F.coalesce(text_col, F.lit("")), r"\P{L}++", ""))
    for i, script in enumerate(SCRIPTS, start=1):
        out = out.withColumn(f"_left{i}", F.regexp_replace(f"_left{i - 1}", rf"\p{{Is{script}}}++", ""))
    lengths = [F.char_length(f"_left{i}") for i in range(len(SCRIPTS) + 1)]
    letters = [*(before - after for before, after in zip(lengths, lengths[1:])), lengths[-1]]
    ranked = [F.struct(n.alias("n"), F.lit(-i).alias("place"), F.lit(name).alias("script")) for i, (n, name) in enumerate(zip(letters, (*SCRIPTS, OTHER_SCRIPT)))]
    script = F.when(lengths[0] > 0, F.greatest(*ranked)["script"]).otherwise(NO_SCRIPT)
    return out.withColumn("script", script).drop(*[f"_left{i}" for i in range(len(SCRIPTS) + 1)])


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0)


def with_language(df: DataFrame, language_words: DataFrame, key: str, text_col: str = "review_text", limit: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """(key, other columns but the text, language): the language with most common words in the text.

    Every occurrence of a word counts for each language that lists it; ties go to the first by name, and a
    text without any such word is 'unknown'. ``key`` must be unique. A word list of up to ``limit`` rows is
    broadcast. Rows that arrive partitioned by the key are counted where they are.
    """
    keep = [name for name in df.columns if name != text_col]
    listed = language_words.select(F.lower("word").alias("_word"), F.col("lang").alias("_lang")).distinct()
    if bounded_rows(listed, limit) is not None:
        listed = F.broadcast(listed)
    # One row without a word keeps the texts that have none.
    words = df.select(*keep, F.explode(F.array_append(_words(F.col(text_col)), F.lit(None))).alias("_word"))
    votes = words.join(listed, "_word", "left").where("_word is null or _lang is not null").groupBy(*keep, "_lang").agg(F.count("_lang").alias("_votes"))
    # By most votes, then by name; the row without a language has no votes.
    best = F.min_by("_lang", F.struct(-F.col("_votes"), "_lang"))
    return votes.groupBy(*keep).agg(best.alias("language")).fillna(UNKNOWN_LANGUAGE, ["language"])


def language_mix(feeds: list[DataFrame], language_words: DataFrame) -> DataFrame:
    """Reviews and share of each script and language in each feed.

    Every table has review_id, unique within it, feed and review_text. Equal names in several tables are one
    feed, and so are nulls.
    """
    counts = None
    for table in feeds:
        told = with_language(with_script(table.select("review_id", "feed", "review_text")), language_words, "review_id")
        counted = told.groupBy("feed", "script", "language").agg(F.count(F.lit(1)).alias("reviews"))
        counts = counted if counts is None else counts.unionByName(counted)
    mix = counts.groupBy("feed", "script", "language").agg(F.sum("reviews").alias("reviews"))
    # One row for each script and language of a feed.
    return mix.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy("feed")))
