"""Saving a fitted topic model, and giving topics to new reviews from the saved files alone.

A model is a folder of three small tables: ``vocabulary`` (at most ``MAX_TERMS`` terms with their
inverse document frequency), ``topics`` (each topic's theme and its weight for every term) and
``stop_words``. New reviews get the weights that rebuild their TF-IDF vector best from the saved topics.
Nothing is fitted again and nothing depends on the other new reviews, so a review gets the same
topic alone, in a batch or in a stream.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import nmf
from ..operators import topics as TP
from ..operators import vocabulary as VOC
from .topic_model import FittedTopics, TopicInputs

TOPICS_SCHEMA = "topic_id int, theme string, weights array<double>"


def save_topic_model(inputs: TopicInputs, fitted: FittedTopics, stop_words: DataFrame, path: str) -> None:
    """Write the model to a new folder."""
    spark = inputs.matrix.sparkSession
    themes = {r["topic_id"]: r["theme"] for r in fitted.labels.select("topic_id", "theme").collect()}
    rows = [(i, themes.get(i, TP.OTHER), weights.tolist()) for i, weights in enumerate(fitted.fit.h)]
    inputs.vocabulary.select("term_id", "term", "idf").write.parquet(f"{path}/vocabulary")
    stop_words.select("word", "list_name").write.parquet(f"{path}/stop_words")
    spark.createDataFrame(rows, TOPICS_SCHEMA).write.parquet(f"{path}/topics")


def assign_topics(cleaned: DataFrame, path: str) -> DataFrame:
    """(review_id, topic_id, theme) of reviews with ``text_clean``, by the model saved at ``path``.

    A review without saved terms gets topic 0 and its theme; a model without topics gives 'Other'.
    """
    spark = cleaned.sparkSession
    vocabulary = spark.read.schema("term_id int, term string, idf double").parquet(f"{path}/vocabulary")
    stop_words = spark.read.schema("word string, list_name string").parquet(f"{path}/stop_words")
    topics = spark.read.schema(TOPICS_SCHEMA).parquet(f"{path}/topics")
    # One row for each topic, with a number for each term of the vocabulary.
    h = np.array([r["weights"] for r in topics.orderBy("topic_id").collect()])
    matrix = VOC.topic_matrix(VOC.with_topic_tokens(cleaned, stop_words), VOC.token_weigher(vocabulary))
    return TP.attach_themes(nmf.dominant_topics(matrix, h), topics)
