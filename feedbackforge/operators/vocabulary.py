"""Topic-model inputs: content tokens, n-grams, the vocabulary and the TF-IDF matrix.

Every frame has one row per review. Counting a review's terms, weighting them and
normalising its vector happen inside that row, so these steps need no grouping,
and no task holds a row for each term of each review. The only shuffle is the
vocabulary count by term, with partial aggregation. The vocabulary itself (at most
``max_terms`` rows, a parameter) goes to every task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import alnum_runs, unigrams_and_bigrams
from ..session import ship_package
from ..sources.tables import topic_stop_words
from .stop_words import blank_stop_words

MAX_TERMS = 5000
COUNT_TYPE = "array<struct<term:string,n:bigint>>"
ENTRY_TYPE = "array<struct<term_id:int,term:string,weight:double>>"


def with_topic_tokens(df: DataFrame, stop_words: DataFrame, text_col: str = "text_clean", out: str = "tokens") -> DataFrame:
    """Adds ``out``: runs of two or more a-z/0-9 characters minus the topic stop list."""
    blanked = blank_stop_words(df, alnum_runs(F.col(text_col)), topic_stop_words(stop_words), out)
    return blanked.withColumn(out, F.array_compact(out))


def with_terms(df: DataFrame) -> DataFrame:
    """Adds ``terms``: the tokens followed by their adjacent pairs."""
    return df.withColumn("terms", unigrams_and_bigrams(F.col("tokens")))


def _occurrences(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of many reviews' tokens, and the review and the term's place for each occurrence."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    found = pc.list_flatten(lists).dictionary_encode()
    words, word, row = found.dictionary, found.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)
    # Each distinct pair of neighbours becomes a string only once.
    first = np.flatnonzero(row[1:] == row[:-1])
    pairs, pair = np.unique(word[first] * len(words) + word[first + 1], return_inverse=True)
    left, right = np.divmod(pairs, max(len(words), 1))
    bigrams = pc.binary_join_element_wise(words.take(pa.array(left)), words.take(pa.array(right)), " ")
    return pa.concat_arrays([words, bigrams]), np.concatenate([row, row[first]]), np.concatenate([word, len(words) + pair])


def review_term_counts(tokenized: DataFrame, key: str = "review_id") -> DataFrame:
    """(key, counts) per review: the distinct terms of its ``tokens`` in ascending order, each with its number n there."""

    def count(batches):
        for batch in batches:
            terms, row, term = _occurrences(batch.column("tokens"))
            order = pc.sort_indices(terms).to_numpy()
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            # One number for each review and term.
            cells, n = np.unique(row * max(len(order), 1) + rank[term], return_counts=True)
            row, term = np.divmod(cells, max(len(order), 1))
            counted = pa.StructArray.from_arrays([terms.take(pa.array(order[term])), pa.array(n, pa.int64())], names=["term", "n"])
            yield pa.RecordBatch.from_arrays([batch.column(key), _lists(row, len(batch), counted)], names=[key, "counts"])

    ship_package(tokenized.sparkSession)
    return tokenized.select(key, "tokens").mapInArrow(count, f"{key} {tokenized.schema[key].dataType.simpleString()}, counts {COUNT_TYPE}")


def term_totals(tokenized: DataFrame) -> DataFrame:
    """(term, n, reviews): occurrences of a term in ``tokens`` and reviews with it, in one row for each Arrow batch that has it."""

    def count(batches):
        for batch in batches:
            terms, row, term = _occurrences(batch.column("tokens"))
            once = np.unique(row * max(len(terms), 1) + term) % max(len(terms), 1)
            totals = [pa.array(np.bincount(places, minlength=len(terms)), pa.int64()) for places in (term, once)]
            yield pa.RecordBatch.from_arrays([terms, *totals], names=["term", "n", "reviews"])

    ship_package(tokenized.sparkSession)
    return tokenized.select("tokens").mapInArrow(count, "term string, n long, reviews long")


def _lists(row: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """The values of each row as a list; ``row`` says in ascending order whose each value is."""
    ends = np.cumsum(np.bincount(row, minlength=rows))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), values)


def smoothed_idf(df: Column, reviews: int) -> Column:
    """Inverse document frequency of a term that ``df`` of all ``reviews`` contain."""
    return F.log(F.lit(1.0 + reviews) / (F.lit(1.0) + df)) + F.lit(1.0)


def build_vocabulary(counts: DataFrame, reviews: int, max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``max_terms`` terms of highest total count (ties by term), with df and smoothed idf.

    ``reviews`` is N, the number of reviews, counting those without terms.
    """
    # The outer form, since the other one first counts every review's terms to see if there are any.
    each = counts.select(F.inline_outer("counts")).where(F.col("term").isNotNull())
    return most_frequent_terms(each.withColumn("reviews", F.lit(1)), reviews, max_terms)


def most_frequent_terms(totals: DataFrame, reviews: int, max_terms: int = MAX_TERMS) -> DataFrame:
    """``build_vocabulary`` from rows of (term, n, reviews), of which a term may have several."""
    per_term = totals.groupBy("term").agg(F.sum("n").alias("tf"), F.sum("reviews").alias("df"))
    kept = per_term.orderBy(F.desc("tf"), F.asc("term")).limit(max_terms)
    # At most max_terms rows reach this window.
    w = Window.orderBy("term")
    return kept.select(
        (F.row_number().over(w) - 1).cast("int").alias("term_id"),
        "term",
        F.col("tf").cast("bigint").alias("tf"),
        F.col("df").cast("bigint").alias("df"),
        smoothed_idf(F.col("df"), reviews).alias("idf"),
    )


def tfidf_rows(counts: DataFrame, vocabulary: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per review: its L2-normalised TF-IDF entries (term_id, term, weight), maybe empty."""
    spark = counts.sparkSession
    # Bounded by the vocabulary's max_terms.
    known = vocabulary.select("term_id", "term", "idf").orderBy("term").collect()
    shared = spark.sparkContext.broadcast(([r["term"] for r in known], [r["term_id"] for r in known], [r["idf"] for r in known]))

    def weigh(batches):
        terms, ids, idf = pa.array(shared.value[0], pa.string()), np.array(shared.value[1], np.int32), np.array(shared.value[2], np.float64)
        for batch in batches:
            lists = batch.column("counts")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            found = pc.list_flatten(lists)
            place = pc.fill_null(pc.index_in(found.field("term"), value_set=terms), -1).to_numpy(zero_copy_only=False)
            kept = np.flatnonzero(place >= 0)
            place, row = place[kept], np.repeat(np.arange(len(sizes)), sizes)[kept]
            w = found.field("n").to_numpy(zero_copy_only=False)[kept] * idf[place]
            norms = np.sqrt(np.bincount(row, weights=w * w, minlength=len(sizes)))
            entries = pa.StructArray.from_arrays([pa.array(ids[place]), terms.take(pa.array(place)), pa.array(w / norms[row])], names=["term_id", "term", "weight"])
            yield pa.RecordBatch.from_arrays([batch.column(key), _lists(row, len(sizes), entries)], names=[key, "entries"])

    ship_package(spark)
    return counts.select(key, "counts").mapInArrow(weigh, f"{key} {counts.schema[key].dataType.simpleString()}, entries {ENTRY_TYPE}")


#: From many reviews' tokens to the number of reviews, and review, term_id and weight of every matrix entry.
Weigher = Callable[[pa.ListArray], tuple[int, np.ndarray, np.ndarray, np.ndarray]]


def token_weigher(vocabulary: DataFrame) -> Weigher:
    """Function that gives the L2-normalised TF-IDF rows of tokens, in order of review and term_id.

    The vocabulary has term_id (0 and up, without gaps), term and idf.
    """
    # Bounded by the vocabulary's max_terms.
    known = vocabulary.select("term_id", "term", "idf").orderBy("term_id").collect()
    idf = np.array([r["idf"] for r in known], np.float64)
    parts = [r["term"].split(" ") for r in known]
    words = sorted({word for part in parts for word in part})
    # A term's code has its words as digits, so pairs of tokens are found without joining them to strings.
    place, base = {word: n for n, word in enumerate(words, 1)}, len(words) + 1
    codes = np.array([place[part[0]] * base + place[part[1]] if len(part) > 1 else place[part[0]] for part in parts], np.int64)
    by_code = np.argsort(codes)
    codes = codes[by_code]

    def weigh(lists):
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        if not len(codes):
            return len(sizes), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        found = pc.list_flatten(lists).dictionary_encode()
        digits = pc.fill_null(pc.index_in(found.dictionary, value_set=pa.array(words, found.dictionary.type)), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        word, row = digits[found.indices.to_numpy()], np.repeat(np.arange(len(sizes)), sizes)
        first = np.flatnonzero((row[1:] == row[:-1]) & (word[1:] > 0) & (word[:-1] > 0))
        code, row = np.concatenate([word, word[first] * base + word[first + 1]]), np.concatenate([row, row[first]])
        slot = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        kept = codes[slot] == code
        cells, n = np.unique(row[kept] * len(codes) + by_code[slot[kept]], return_counts=True)
        row, term = np.divmod(cells, len(codes))
        w = n * idf[term]
        return len(sizes), row, term, w / np.sqrt(np.bincount(row, weights=w * w, minlength=len(sizes)))[row]

    return weigh


def topic_matrix(tokenized: DataFrame, weigher: Weigher, key: str = "review_id") -> DataFrame:
    """(key, term_ids, weights): the entries of ``tfidf_rows`` as numbers, straight from each review's ``tokens``."""

    def weigh(batches):
        for batch in batches:
            n, row, term, w = weigher(batch.column("tokens"))
            lists = [_lists(row, n, pa.array(term, pa.int32())), _lists(row, n, pa.array(w))]
            yield pa.RecordBatch.from_arrays([batch.column(key), *lists], names=[key, "term_ids", "weights"])

    ship_package(tokenized.sparkSession)
    return tokenized.select(key, "tokens").mapInArrow(weigh, f"{key} {tokenized.schema[key].dataType.simpleString()}, term_ids array<int>, weights array<double>")


def tfidf_vectors(rows: DataFrame, key: str = "review_id") -> DataFrame:
    """Long form: (key, term, weight); a review without vocabulary terms has one null row."""
    return rows.select(key, F.explode_outer("entries").alias("e")).select(
        key, F.col("e.term").alias("term"), F.col("e.weight").alias("weight")
    )
