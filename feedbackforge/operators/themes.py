"""Themes from hint keywords, and the per-theme KPIs, quotes and rankings.

A theme's score for a text is the number of its distinct keywords found as
substrings of the text; the highest score wins, ties going to the theme with the
lower priority number, and a text with no hit is 'Other'. With a hint table of
bounded size each task looks for one keyword at a time in a whole Arrow batch of texts (no join, no
shuffle); with a larger one, every substring of a text whose length is a keyword length is equi-joined to the keywords, so no
side is broadcast and the work is spread over the cluster.

Every per-theme aggregate is a grouped aggregation with partial aggregation, so
each map task sends at most one small row per theme, however skewed the themes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import DIMENSION_ROW_LIMIT, bounded_rows, theme_hints

OTHER = "Other"
DEFAULT_ACTION = "Address the main complaints under this theme."


def _themes_in_order(rows) -> list[tuple[str, int, list[str]]]:
    keywords: dict[str, set[str]] = defaultdict(set)
    priority: dict[str, int] = {}
    for r in rows:
        keywords[r["theme"]].add(r["keyword"])
        priority[r["theme"]] = min(priority.get(r["theme"], r["priority"]), r["priority"])
    return sorted(((t, priority[t], sorted(keywords[t])) for t in keywords), key=lambda x: (x[1], x[0]))


def _best_themes(rows: list[Row]) -> Callable[[pa.Array], pa.Array]:
    """Function from texts to the winning theme and its hits under the given hint rows."""
    # The theme that wins a tie comes first: the lower priority number, then the later name.
    themes = sorted(sorted(_themes_in_order(rows), reverse=True), key=lambda x: x[1])
    names = pa.array([*(theme for theme, _, _ in themes), OTHER], pa.string())

    def best(texts: pa.Array) -> pa.Array:
        hits, place = np.zeros(len(texts), np.int32), np.full(len(texts), len(themes))
        for i, (_, _, keywords) in enumerate(themes):
            found = np.zeros(len(texts), np.int32)
            for keyword in keywords:
                found += pc.fill_null(pc.match_substring(texts, keyword), False).to_numpy(zero_copy_only=False)
            place[found > hits] = i
            hits = np.maximum(hits, found)
        return pa.StructArray.from_arrays([names.take(pa.array(place)), pa.array(hits, pa.int32())], names=["theme", "hits"])

    return best


def substrings(text: Column, hints: DataFrame) -> Column:
    """Distinct substrings of a text that are as long as some keyword of the hints."""
    lengths = sorted(r["n"] for r in hints.select(F.length("keyword").alias("n")).distinct().collect() if r["n"])
    text = F.coalesce(text, F.lit(""))

    def pieces_of(n: int) -> Column:
        every_start = F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n))
        return F.when(F.length(text) >= n, every_start).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.array(*map(pieces_of, lengths)))) if lengths else F.array().cast("array<string>")


def _joined_themes(df: DataFrame, text_col: str, hints: DataFrame) -> DataFrame:
    """Keyword themes for a hint table of any size, as a distributed substring join.

    Each text yields its substrings of every length some keyword has (the set of
    lengths is bounded by the longest keyword); an equi-join on the substring
    finds the keywords it contains. Hits are distinct keywords per theme, and the
    winner is picked by the same (hits, -priority, theme) order as the other paths.
    """
    keyed = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    pieces = substrings(F.col(text_col), hints)
    priorities = hints.groupBy("theme").agg(F.min("priority").alias("priority"))
    found = (
        keyed.select("_row", F.explode(pieces).alias("keyword"))
        .join(hints.select("keyword", "theme").distinct(), "keyword")
        .groupBy("_row", "theme")
        .agg(F.count_distinct("keyword").cast("int").alias("hits"))
        .join(priorities, "theme")
    )
    best = found.groupBy("_row").agg(
        F.max(F.struct("hits", (-F.col("priority")).alias("neg_priority"), "theme")).alias("_best")
    )
    return (
        keyed.join(best, "_row", "left")
        .withColumn("theme", F.coalesce(F.col("_best.theme"), F.lit(OTHER)))
        .withColumn("hits", F.coalesce(F.col("_best.hits"), F.lit(0)).cast("int"))
        .drop("_row", "_best")
    )


def with_keyword_theme(df: DataFrame, theme_keywords: DataFrame, variant: str = "batch",
                       text_col: str = "text_clean", inline_limit: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Add ``theme`` and ``hits`` from the hint keywords of ``variant`` found in ``text_col``."""
    hints = theme_hints(theme_keywords, variant)
    rows = bounded_rows(hints, inline_limit)
    if rows is None:
        return _joined_themes(df, text_col, hints)
    ship_package(df.sparkSession)
    best = F.arrow_udf(_best_themes(rows), "theme string, hits int")
    return df.withColumn("_best", best(F.col(text_col))).withColumns({"theme": F.col("_best.theme"), "hits": F.col("_best.hits")}).drop("_best")


def keyword_theme_reviews(cleaned: DataFrame, theme_keywords: DataFrame, variant: str = "batch") -> DataFrame:
    return with_keyword_theme(cleaned.select("review_id", "text_clean"), theme_keywords, variant).select(
        "review_id", "theme", "hits"
    )


def _share(label: str) -> Column:
    return F.avg((F.col("sentiment_label") == label).cast("double"))


def _batch_kpis() -> list[Column]:
    return [
        F.count("review_id").alias("count"),
        F.avg("rating").alias("avg_rating"),
        _share("negative").alias("neg_share"),
        _share("positive").alias("pos_share"),
    ]


def theme_kpis(themed: DataFrame, by: tuple[str, ...] = ("theme",)) -> DataFrame:
    """Batch KPIs: keyed reviews, mean rating, negative and positive shares of all rows."""
    return themed.groupBy(*by).agg(*_batch_kpis())


def theme_kpis_interactive(themed: DataFrame) -> DataFrame:
    """Interactive KPIs: reviews with text, and shares of all rows."""
    return themed.groupBy("theme").agg(
        F.count("review_text").alias("count"),
        _share("negative").alias("neg_share"),
        _share("positive").alias("pos_share"),
    )


def _example() -> Column:
    return F.expr("min_by(review_text, struct(sent_compound, review_id)) FILTER (WHERE review_text IS NOT NULL)")


def theme_examples(themed: DataFrame) -> DataFrame:
    """Raw text of the lowest-scoring review with text per theme, ties by lower review_id."""
    return themed.groupBy("theme").agg(_example().alias("example"))


def worst_quotes(themed: DataFrame) -> DataFrame:
    """Text and score of the single lowest-scoring review per theme, null text kept."""
    worst = themed.groupBy("theme").agg(
        F.min_by(F.struct("review_text", "sent_compound"), F.struct("sent_compound", "review_id")).alias("w")
    )
    return worst.select("theme", F.col("w.review_text").alias("review_text"), F.col("w.sent_compound").alias("score"))


def theme_summary(themed: DataFrame) -> DataFrame:
    """Batch KPIs joined with each theme's example, in theme order."""
    return themed.groupBy("theme").agg(*_batch_kpis(), _example().alias("example")).orderBy("theme")


def rank_themes(summary: DataFrame) -> DataFrame:
    """Themes from most to least troubled: negative share, then count, then name.

    The summary holds one row per theme, so the global window sorts a handful of rows.
    """
    w = Window.orderBy(F.desc("neg_share"), F.desc("count"), F.asc("theme"))
    return summary.withColumn("rank", F.row_number().over(w).cast("int"))


def top_issues(ranked: DataFrame, n: int = 3) -> DataFrame:
    return ranked.where(F.col("rank") <= n).select("rank", "theme", "neg_share", "example").orderBy("rank")


def quick_wins(ranked: DataFrame, min_share: float = 0.40, min_count: int = 2, n: int = 3) -> DataFrame:
    qualifying = ranked.where((F.col("neg_share") >= min_share) & (F.col("count") >= min_count))
    return qualifying.orderBy("rank").limit(n).select("rank", "theme", "count", "neg_share")


def recommend_actions(summary: DataFrame, theme_actions: DataFrame, default_action: str = DEFAULT_ACTION) -> DataFrame:
    actions = theme_actions.select("theme", "action")
    return (
        summary.select("theme")
        .join(actions, "theme", "left")
        .select("theme", F.coalesce(F.col("action"), F.lit(default_action)).alias("action"))
    )
