"""The tables of one feed folder and the derived frames most jobs start from.

``scored_current`` is the backbone: the raw feed reduced to current versions
(one shuffle on review_id), typed, cleaned and scored. Everything after the
reduction is a projection, so the frame stays hash-partitioned by review_id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import clean_text
from ..operators.normalize import typed_reviews
from ..operators.sentiment import enrich_reviews
from ..operators.themes import with_keyword_theme
from ..sources.feed import current_reviews
from ..sources.tables import read_table


@dataclass
class FeedbackTables:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def review_exports(self) -> DataFrame:
        return self.table("review_exports")

    @property
    def sentiment_words(self) -> DataFrame:
        return self.table("sentiment_words")

    @property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    @property
    def theme_keywords(self) -> DataFrame:
        return self.table("theme_keywords")

    @property
    def theme_actions(self) -> DataFrame:
        return self.table("theme_actions")

    def current(self) -> DataFrame:
        return current_reviews(self.reviews)

    def typed_current(self) -> DataFrame:
        return typed_reviews(self.current())

    def cleaned_current(self, cleaner=clean_text) -> DataFrame:
        from pyspark.sql import functions as F

        return self.typed_current().withColumn("text_clean", cleaner(F.col("review_text")))

    def scored_current(self) -> DataFrame:
        """Current reviews with every feed column, text_clean, sent_compound and sentiment_label."""
        return enrich_reviews(self.typed_current(), self.sentiment_words)

    def themed_current(self, variant: str = "batch") -> DataFrame:
        """Scored current reviews with the keyword theme of ``variant``."""
        return with_keyword_theme(self.scored_current(), self.theme_keywords, variant)
