"""How the sources of each language differ in their words.

Copies would be counted as often as they occur, but need to be read only once:

1. Texts that are equal within a language become one, with the number of copies in each source.
2. Each of them is split into terms once. Its counts are multiplied by its copies, and summed for each source.
3. Two sources are compared by the terms that occur in them. All terms that occur in neither of them, or
   in one, add the same value for the same count, so these are added by count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedbackforge.llm import texts
from feedbackforge.llm.tables import if_small, stored

#: Letters a to z, and all bytes of characters beyond ASCII. Upper case is gone before this is used.
IS_LETTER = texts.byte_class(bytes(range(97, 123)) + bytes(range(128, 256)))
#: Pairs of sources that one step of a comparison holds.
PAIRS = 2_000_000

# The same report in SQL for DuckDB, over a view named documents, with terms in at least 10 documents.
DIVERGENCE_SQL = """
WITH texts AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS terms
  FROM documents),
kept AS (
  SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM texts) GROUP BY ALL HAVING count(*) >= 10),
occurring AS (
  SELECT lang, source, term, count(*) AS n FROM (SELECT lang, source, unnest(terms) AS term FROM texts) SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM texts),
cells AS (
  SELECT s.lang, s.source, k.term, coalesce(o.n, 0)::HUGEINT AS n
  FROM sources s JOIN kept k USING (lang) LEFT JOIN occurring o USING (lang, source, term)),
shares AS (
  SELECT *, 1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang, source) + 2 * count(*) OVER (PARTITION BY lang, source)) AS p,
         sum(n) OVER (PARTITION BY lang, term) AS lang_n, sum(n) OVER (PARTITION BY lang) AS lang_words FROM cells),
whole AS (SELECT *, 1 + 1000000000 * (lang_n + 2) // (lang_words + 2 * count(DISTINCT term) OVER (PARTITION BY lang)) AS q FROM shares),
pairs AS (
  SELECT a.lang, a.source, b.source AS item,
         coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source),
items AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM whole WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows lang, source, term, count and documents from texts with their copies in each source."""
    for batch in texts.slices(batches):
        data, offsets = texts.text_bytes(batch.column("text"))
        data = texts.LOWER[data]
        starts, ends, first = texts.word_spans(data, offsets, IS_LETTER)
        _, example, term = np.unique(texts.byte_range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        terms = max(len(example), 1)
        own = np.repeat(np.arange(len(batch)), np.diff(first))
        entry, times = np.unique(own * terms + term, return_counts=True)
        own, term = np.divmod(entry, terms)

        # Each text's entries go to each source that has it.
        copies = batch.column("copies")
        sources, groups = copies.flatten().field("source").dictionary_encode(), np.repeat(np.arange(len(copies)), pc.list_value_length(copies).to_numpy())
        number = copies.flatten().field("n").to_numpy()
        langs = batch.column("lang").dictionary_encode()
        group = langs.indices.to_numpy()[groups].astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        begin, end = np.searchsorted(own, groups, "left"), np.searchsorted(own, groups, "right")
        copy = np.repeat(np.arange(len(groups)), end - begin)
        at = np.arange(len(copy)) - np.repeat(np.cumsum(end - begin) - end, end - begin)
        keys, row = np.unique(group[copy] * terms + term[at], return_inverse=True)
        count, documents = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        np.add.at(count, row, times[at] * number[copy])
        np.add.at(documents, row, number[copy])

        group, term = np.divmod(keys, terms)
        lang, source = np.divmod(group, max(len(sources.dictionary), 1))
        raw = data.tobytes()
        names = pa.array([raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), names.take(pa.array(term)), pa.array(count), pa.array(documents)],
            names=["lang", "source", "term", "count", "documents"],
        )


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of each term in each source of each language, and documents that have it."""
    rows = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")]).withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    # One entry for each source that has the text, however many copies there are.
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    once = rows.where("text != ''").groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])
    counted = once.select("lang", "text", "copies").mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _distance(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def _share(count: str, words: str) -> str:
    """A count's share of all words, in parts of 10^9, with two added to each count; exact at any size."""
    return f"1 + 1000000000BD * ({count} + 2) div ({words} + 2 * terms)"


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each pair of sources adds for terms that both have, beyond what either adds alone."""

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // (p + q)

    for batch in batches:
        column = batch.column("sources")
        row, found = np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy()), column.flatten()
        names, langs = found.field("source").dictionary_encode(), batch.column("lang").dictionary_encode()
        name, lang, size = names.indices.to_numpy().astype(np.int64), langs.indices.to_numpy()[row].astype(np.int64), len(names.dictionary)
        p, least = found.field("p").to_numpy(), found.field("least").to_numpy()
        partners = np.searchsorted(row, row, "right") - np.arange(len(row)) - 1
        cuts = np.searchsorted(np.cumsum(partners), np.arange(PAIRS, partners.sum() + PAIRS, PAIRS)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts, strict=True):
            a = np.repeat(np.arange(start, min(end, len(row))), partners[start:end])
            b = a + 1 + np.arange(len(a)) - np.searchsorted(a, a)
            value = distance(p[a], p[b]) - distance(p[a], least[b]) - distance(least[a], p[b]) + distance(least[a], least[b])
            keys, at = np.unique((lang[a] * size + name[a]) * size + name[b], return_inverse=True)
            total = np.zeros(len(keys), dtype=np.int64)
            np.add.at(total, at, value)
            rest, right = np.divmod(keys, max(size, 1))
            own, left = np.divmod(rest, max(size, 1))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(own)), names.dictionary.take(pa.array(left)), names.dictionary.take(pa.array(right)), pa.array(total)],
                names=["lang", "left", "right", "value"],
            )


def _pair_values(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Value of every ordered pair of sources of a language."""
    other = groups.select("lang", F.col("source").alias("other"), F.col("least").alias("other_least"))
    pairs = groups.join(other, "lang").where("source < other")
    nowhere = pairs.select("lang", F.col("source").alias("left"), F.col("other").alias("right"), F.expr(f"coalesce(terms * ({_distance('least', 'other_least')}), 0)").alias("value"))
    # A source has far fewer different counts than terms.
    counts = shares.groupBy("lang", "source", "p", "least").agg(F.count(F.lit(1)).alias("n")).join(other, "lang").where("source != other")
    added = F.expr(f"n * ({_distance('p', 'other_least')} - {_distance('least', 'other_least')})")
    alone = counts.select("lang", F.least("source", "other").alias("left"), F.greatest("source", "other").alias("right"), added.alias("value"))
    # One entry for each source that has the term.
    meeting = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "least"))).alias("sources")).where(F.size("sources") > 1)
    both = meeting.select("lang", "sources").mapInArrow(_shared_terms, "lang string, left string, right string, value long")
    values = nowhere.unionByName(alone).unionByName(both).groupBy("lang", "left", "right").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct(F.col("left").alias("source"), F.col("right").alias("item")), F.struct(F.col("right").alias("source"), F.col("left").alias("item")))
    return values.select("lang", F.explode(ways).alias("way"), "value").select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """For each source of a language, how far the others are from it, and which terms set it apart.

    Terms are runs of letters, A to Z in lower case, and of characters beyond ASCII. A language keeps those
    that occur in at least `least_documents` of its documents. Null texts, languages and sources are empty.
    Repeated rows count as often as they occur. documents has the columns text, lang and source; others are
    ignored.

    Returns lang, source, part, item, value and rank. In part `pair` the item is another source; a language
    without terms has the value 0. In part `term` the items are the `top` terms that the source uses more
    than its language does. Ties are ranked by item.
    """
    counts = stored(term_counts(documents), "term-counts")
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
    vocabulary = stored(vocabulary.where(F.col("documents") >= least_documents).drop("documents"), "vocabulary")
    kept = stored(counts.drop("documents").join(if_small(vocabulary), ["lang", "term"]), "kept-terms")
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_words"))
    words = kept.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
    groups = groups.join(langs, "lang", "left").join(words, ["lang", "source"], "left").fillna(0, ["terms", "words", "lang_words"])
    groups = stored(groups.withColumn("least", F.when(F.col("terms") > 0, F.expr(_share("0", "words")))), "sources")

    shares = kept.join(if_small(groups), ["lang", "source"]).withColumn("p", F.expr(_share("count", "words"))).withColumn("q", F.expr(_share("lang_count", "lang_words")))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return _pair_values(groups, shares).select("*", place).unionByName(terms.select("*", place).where(F.col("rank") <= top))
