"""The topic-model plan: tokens -> vocabulary -> TF-IDF matrix -> NMF -> labelled topics.

The tokens are written once (lineage cut, survives executor loss). The matrix is made from
them where it is read: packed into cached blocks for the many model passes, and once more
to give each review its topic. The driver holds only the vocabulary (at most
``max_terms`` strings) and the model (k x V doubles).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import nmf
from ..operators import topics as TP
from ..operators import vocabulary as VOC
from ..session import save_once, ship_package


@dataclass
class TopicInputs:
    vocabulary: DataFrame
    weigher: VOC.Weigher
    matrix: DataFrame
    term_list: list[str]
    reviews: int

    @property
    def vocab_size(self) -> int:
        return len(self.term_list)

    def topic_count(self, k: int) -> int:
        """Topics that a model asked for k can have."""
        return min(k, self.vocab_size, self.reviews)

    def release(self) -> None:
        """Free what is cached for the model passes."""
        self.matrix.unpersist()


def review_terms(cleaned: DataFrame, stop_words: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(review_id, keep..., tokens, terms) for every review."""
    tokens = VOC.with_topic_tokens(cleaned.select("review_id", *keep, "text_clean"), stop_words)
    return VOC.with_terms(tokens).drop("text_clean")


def saved_tokens(cleaned: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(review_id, tokens), written once for the vocabulary and the matrix: the feed is reduced and split only once."""
    return save_once(VOC.with_topic_tokens(cleaned.select("review_id", "text_clean"), stop_words).select("review_id", "tokens"), "review_tokens")


def prepare(cleaned: DataFrame, stop_words: DataFrame, max_terms: int = VOC.MAX_TERMS) -> TopicInputs:
    return prepare_tokens(saved_tokens(cleaned, stop_words), max_terms)


def prepare_tokens(tokens: DataFrame, max_terms: int = VOC.MAX_TERMS) -> TopicInputs:
    """The same from saved (review_id, tokens)."""
    reviews = tokens.count()
    vocabulary = VOC.most_frequent_terms(VOC.term_totals(tokens), reviews, max_terms).checkpoint(eager=True)
    # Bounded by max_terms: the term list is what the model's columns mean.
    term_list = [r["term"] for r in vocabulary.orderBy("term_id").select("term").collect()]
    weigher = VOC.token_weigher(vocabulary)
    return TopicInputs(vocabulary, weigher, VOC.topic_matrix(tokens, weigher), term_list, reviews)


@dataclass
class FittedTopics:
    fit: nmf.TopicFit
    weights: DataFrame
    terms: DataFrame
    labels: DataFrame
    assignments: DataFrame


def fit_and_label(inputs: TopicInputs, theme_keywords: DataFrame, k: int = 6, variant: str = "batch",
                  max_iter: int = 400, tol: float = 1e-4) -> FittedTopics:
    """Fit k topics, name them by the hint keywords of ``variant``, and give each review its topic.

    Without any term there are no topics: every review gets number 0 and the theme 'Other'.
    """
    fit = nmf.fit_topics(inputs.matrix, inputs.vocab_size, inputs.topic_count(k), max_iter=max_iter, tol=tol)
    return label_fit(inputs, fit, theme_keywords, variant)


def label_fit(inputs: TopicInputs, fit: nmf.TopicFit, theme_keywords: DataFrame, variant: str = "batch") -> FittedTopics:
    """Name the topics of a fitted model and give each review its topic."""
    spark = inputs.matrix.sparkSession
    weights = TP.topic_weights(spark, fit.h, inputs.term_list)
    terms = TP.topic_terms(weights)
    labels = TP.label_topics(terms, theme_keywords, variant)
    assignments = TP.attach_themes(nmf.dominant_topics(inputs.matrix, fit.h), labels)
    return FittedTopics(fit, weights, terms, labels, assignments)


def with_topics(tokenized: DataFrame, inputs: TopicInputs, fitted: FittedTopics, tokens: str = "_tokens") -> DataFrame:
    """Adds each row's topic_id and theme, found from its tokens alone, so that no rows are shuffled or joined by key."""
    ship_package(tokenized.sparkSession)
    h, weigher = fitted.fit.h, inputs.weigher

    def dominant(lists: pa.Array) -> pa.Array:
        return pa.array(nmf.largest_weights(h, nmf.SparseRows(*weigher(lists))), pa.int32())

    placed = tokenized.withColumn("topic_id", F.arrow_udf(dominant, "int")(F.col(tokens)))
    # One row for each topic.
    themed = placed.join(F.broadcast(fitted.labels.select("topic_id", "theme")), "topic_id", "left")
    return themed.withColumn("theme", F.coalesce("theme", F.lit(TP.OTHER)))


def fit_topic_counts(inputs: TopicInputs, counts: list[int], seed: int = 42) -> list[nmf.TopicFit]:
    """A model for each number of topics, fitted side by side from the first rows of one shared seed."""
    with nmf.packed(inputs.matrix) as blocks:
        largest = nmf.seed_topics(blocks, inputs.vocab_size, inputs.topic_count(max(counts)), seed, with_initial_loss=False)
        starts = [nmf.Seed(largest.h[:k], largest.singular_values[:k], largest.mean, largest.norm_x2, largest.rows) for k in counts]
        return nmf.fit_side_by_side(blocks, inputs.vocab_size, starts)


def relative_loss(fit: nmf.TopicFit) -> float:
    half_norm = 0.5 * fit.norm_x2
    return float(np.clip(fit.loss / half_norm, 0.0, 1.0)) if half_norm > 0 else 0.0


def themes_of_fits(inputs: TopicInputs, fits: list[nmf.TopicFit], theme_keywords: DataFrame, variant: str) -> list[tuple[int, str]]:
    """For each model the number of themes that its topics get, and the theme of most reviews (ties by name).

    All reviews get their topics in one pass. Without topics every review is 'Other'.
    """
    spark = inputs.matrix.sparkSession
    topics = nmf.topics_by_model(inputs.matrix, [fit.h for fit in fits])
    counted = topics.select(F.posexplode("topics").alias("model", "topic_id")).groupBy("model", "topic_id").agg(F.count(F.lit(1)).alias("n"))
    # One row for each topic of each model.
    reviews = {(r["model"], r["topic_id"]): r["n"] for r in counted.collect()}
    terms = [TP.topic_terms(TP.topic_weights(spark, fit.h, inputs.term_list)).withColumn("model", F.lit(i)) for i, fit in enumerate(fits)]
    every = terms[0]
    for more in terms[1:]:
        every = every.unionByName(more)
    labels = {(r["model"], r["topic_id"]): r["theme"] for r in TP.label_topics(every, theme_keywords, variant).collect()}
    found = []
    for i, fit in enumerate(fits):
        named = [labels.get((i, topic), TP.OTHER) for topic in range(max(len(fit.h), 1))]
        size: dict[str, int] = {}
        for topic, theme in enumerate(named):
            size[theme] = size.get(theme, 0) + reviews.get((i, topic), 0)
        found.append((len(size), min(size, key=lambda theme: (-size[theme], theme))))
    return found


def agreement_of_seeds(inputs: TopicInputs, k: int, seeds: list[int]) -> list[tuple[int, int, int, float]]:
    """(seed, later seed, reviews, adjusted Rand index) of the reviews' topics, for reviews that have a term."""
    with nmf.packed(inputs.matrix) as blocks:
        starts = nmf.random_starts(blocks, inputs.vocab_size, inputs.topic_count(k), seeds)
        fits = nmf.fit_side_by_side(blocks, inputs.vocab_size, starts)
    topics = nmf.topics_by_model(inputs.matrix.where(F.size("term_ids") > 0), [fit.h for fit in fits])
    pairs = [(a, b) for b in range(len(seeds)) for a in range(b)]
    both = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col("topics")[a].alias("x"), F.col("topics")[b].alias("y")) for a, b in pairs])
    tables = {pair: np.zeros((k, k), dtype=np.int64) for pair in pairs}
    # At most k x k cells for each pair of seeds.
    for r in topics.select(F.explode(both).alias("p")).groupBy("p.a", "p.b", "p.x", "p.y").agg(F.count(F.lit(1)).alias("n")).collect():
        tables[r["a"], r["b"]][r["x"], r["y"]] = r["n"]
    return [(seeds[a], seeds[b], int(tables[a, b].sum()), float(TP.adjusted_rand(tables[a, b]))) for a, b in sorted(pairs)]
