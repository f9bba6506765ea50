"""Rule-based sentiment over a lexicon table, and sentiment labels.

Scoring works on the cleaned text, split on spaces. Each token with kind
``word`` carries its valence. Up to three tokens before it, nearest first, may
modify it: a booster adds 0.293 x (1, 0.95, 0.9) to its magnitude, a dampener
takes the same away, and a negator multiplies it by -0.74. When the text has a
contrast token, valences before its first occurrence are halved and those after
it multiplied by 1.5. With s the sum, compound = s / sqrt(s^2 + 15), rounded to
four places, and 0 when no token carries a valence.

A small lexicon goes to every task, which looks up and sums the words of a whole
Arrow batch of texts at once, with no shuffle. A larger lexicon is joined: each
text is reduced to its lexicon hits, an array of ``(pos, kind, valence)`` sorted by
position, which one pass scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.text import clean_text, space_tokens
from ..session import ship_package
from ..sources.tables import bounded_rows

BOOST = 0.293
NEGATION = -0.74
# Scale of a booster or dampener by distance 1, 2 and 3 before the word.
DISTANCE_FACTORS = (1.0, 0.95, 0.9)
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
ALPHA = 15.0

# Lexicons up to this size go to every task; larger ones are joined.
INLINE_LEXICON_LIMIT = 1_000

HIT_TYPE = "array<struct<pos:int,kind:string,valence:double>>"


def _valence_sums(rows: list[Row]) -> Callable[[pa.Array], pa.Array]:
    """Function from cleaned texts to the sums of their words' valences, for a lexicon of these rows."""
    terms = [r["term"] for r in rows]
    if None in terms or len(set(terms)) < len(terms):
        raise ValueError("a lexicon needs a term in every row, and each term once")
    # A last entry stands for every token that the lexicon lacks.
    kinds = np.array([*(str(r["kind"]) for r in rows), ""], dtype=object)
    is_word = np.array([*(r["kind"] == "word" and r["valence"] is not None for r in rows), False])
    valences = np.array([*(float(r["valence"]) if r["valence"] is not None else 0.0 for r in rows), 0.0])
    scales = np.where(kinds == "negator", NEGATION, 1.0)
    boosts = np.where(kinds == "booster", BOOST, np.where(kinds == "dampener", -BOOST, 0.0))
    contrasts = kinds == "contrast"

    def sums(texts: pa.Array) -> pa.Array:
        tokens = pc.split_pattern(texts, " ")
        sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        found = pc.index_in(pc.list_flatten(tokens), value_set=pa.array(terms, texts.type))
        entry = pc.fill_null(found, len(terms)).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        place = np.flatnonzero(is_word[entry])
        text = np.searchsorted(ends, place, side="right")
        value = valences[entry[place]]
        for distance, factor in enumerate(DISTANCE_FACTORS, start=1):
            before = np.where(place - distance >= (ends - sizes)[text], entry[np.maximum(place - distance, 0)], len(terms))
            value = value * scales[before] + np.sign(value) * boosts[before] * factor
        contrast = np.flatnonzero(contrasts[entry])
        first = np.full(len(sizes), len(entry))
        np.minimum.at(first, np.searchsorted(ends, contrast, side="right"), contrast)
        after = place > first[text]
        early = np.bincount(text, weights=np.where(after, 0.0, value), minlength=len(sizes))
        late = np.bincount(text, weights=np.where(after, value, 0.0), minlength=len(sizes))
        total = np.where(first < len(entry), early * BEFORE_CONTRAST + late * AFTER_CONTRAST, early)
        return pa.array(total, pa.float64(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return sums


def _compound(total: Column) -> Column:
    return F.round(total / F.sqrt(total * total + F.lit(ALPHA)), 4)


def _modified(valence: Column, kind: Column, factor: float) -> Column:
    """One modifier step: v * m + sign(v) * a, with m and a set by the modifier's kind."""
    scale = F.when(kind == "negator", F.lit(NEGATION)).otherwise(F.lit(1.0))
    shift = (
        F.when(kind == "booster", F.lit(BOOST * factor))
        .when(kind == "dampener", F.lit(-BOOST * factor))
        .otherwise(F.lit(0.0))
    )
    return valence * scale + F.signum(valence) * shift


def compound_from_hits(hits: Column) -> Column:
    """Compound score of a review from its lexicon hits, sorted by position.

    One left-to-right pass: the accumulator carries the last three hits (the
    only ones that can sit within three tokens of the current one), the
    valence sums before and after the first contrast token, and whether a
    contrast token has been seen.
    """
    init = F.struct(
        F.lit(-10).alias("p1"), F.lit(None).cast("string").alias("k1"),
        F.lit(-10).alias("p2"), F.lit(None).cast("string").alias("k2"),
        F.lit(-10).alias("p3"), F.lit(None).cast("string").alias("k3"),
        F.lit(0.0).alias("before"), F.lit(0.0).alias("after"),
        F.lit(False).alias("seen"), F.lit(0).alias("words"),
    )

    def merge(acc: Column, h: Column) -> Column:
        def kind_at(d: int) -> Column:
            target = h["pos"] - d
            return (
                F.when(acc["p1"] == target, acc["k1"])
                .when(acc["p2"] == target, acc["k2"])
                .when(acc["p3"] == target, acc["k3"])
            )

        is_word = (h["kind"] == "word") & h["valence"].isNotNull()
        v = h["valence"]
        for d, factor in enumerate(DISTANCE_FACTORS, start=1):
            v = _modified(v, kind_at(d), factor)
        value = F.when(is_word, v).otherwise(F.lit(0.0))
        return F.struct(
            h["pos"].alias("p1"), h["kind"].alias("k1"),
            acc["p1"].alias("p2"), acc["k1"].alias("k2"),
            acc["p2"].alias("p3"), acc["k2"].alias("k3"),
            (acc["before"] + F.when(acc["seen"], F.lit(0.0)).otherwise(value)).alias("before"),
            (acc["after"] + F.when(acc["seen"], value).otherwise(F.lit(0.0))).alias("after"),
            (acc["seen"] | F.coalesce(h["kind"] == "contrast", F.lit(False))).alias("seen"),
            (acc["words"] + is_word.cast("int")).alias("words"),
        )

    def finish(acc: Column) -> Column:
        s = F.when(
            acc["seen"], acc["before"] * F.lit(BEFORE_CONTRAST) + acc["after"] * F.lit(AFTER_CONTRAST)
        ).otherwise(acc["before"])
        return F.when(acc["words"] == 0, F.lit(0.0)).otherwise(_compound(s))

    return F.aggregate(hits, init, merge, finish)


def _hits_by_join(df: DataFrame, key: str, tokens_col: str, lexicon: DataFrame) -> DataFrame:
    """Hits per review through a shuffle join, for a lexicon too large to inline."""
    exploded = df.select(key, F.posexplode(tokens_col).alias("pos", "term"))
    lex = lexicon.select("term", "kind", F.col("valence").cast("double").alias("valence"))
    hits = (
        exploded.join(lex, "term")
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct("pos", "kind", "valence"))).alias("_hits"))
    )
    return df.join(hits, key, "left").withColumn(
        "_hits", F.coalesce(F.col("_hits"), F.array().cast(HIT_TYPE))
    )


def with_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "text_clean", out_col: str = "sent_compound") -> DataFrame:
    """Add the compound score of ``text_col`` (a cleaned text) to every row."""
    rows = bounded_rows(lexicon.select("term", "kind", "valence"), INLINE_LEXICON_LIMIT)
    if rows is not None:
        ship_package(df.sparkSession)
        sums = F.arrow_udf(_valence_sums(rows), "double")
        return df.withColumn("_sum", sums(F.col(text_col))).withColumn(out_col, _compound(F.col("_sum"))).drop("_sum")
    # Ids may repeat or be missing, so each row gets a key of its own, fixed by the checkpoint.
    keyed = df.withColumn("_tokens", space_tokens(F.col(text_col))).withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    scored = _hits_by_join(keyed, "_row", "_tokens", lexicon).drop("_row")
    return scored.withColumn(out_col, compound_from_hits(F.col("_hits"))).drop("_tokens", "_hits")


def label_column(score: Column, pos: float = 0.2, neg: float = -0.2) -> Column:
    """'positive' at or above ``pos``, else 'negative' at or below ``neg``, else 'neutral'."""
    return F.when(score >= pos, "positive").when(score <= neg, "negative").otherwise("neutral")


def score_sentiment(cleaned: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(review_id, sent_compound) from (review_id, text_clean)."""
    return with_sentiment(cleaned.select("review_id", "text_clean"), lexicon).select("review_id", "sent_compound")


def label_sentiment(scores: DataFrame, pos: float = 0.2, neg: float = -0.2) -> DataFrame:
    return scores.select("review_id", "sent_compound", label_column(F.col("sent_compound"), pos, neg).alias("sentiment_label"))


def enrich_reviews(normalized: DataFrame, lexicon: DataFrame, cleaner=clean_text,
                   pos: float = 0.2, neg: float = -0.2) -> DataFrame:
    """All input columns plus text_clean, sent_compound and sentiment_label.

    A null text is cleaned as 'nan' and scored like any other text.
    """
    cleaned = normalized.withColumn("text_clean", cleaner(F.col("review_text")))
    scored = with_sentiment(cleaned, lexicon)
    return scored.withColumn("sentiment_label", label_column(F.col("sent_compound"), pos, neg))
