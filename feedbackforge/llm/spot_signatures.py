"""Fingerprints of documents from spot signatures: short chains of content words that follow common words.

Common words ("the", "and") stand everywhere in running text, but hardly in menus, tables or lists. What
follows them says what a text is about, and edits elsewhere leave it alone. A fingerprint is the set of
these chains, each as a hash. Sets of very different sizes can't be alike, so they are told apart by the
partition of their size before their members are looked at.

Everything is a Spark expression or join; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent English, German, French and Spanish words of up to four letters; what follows them is a spot.
COMMON_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "he", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with", "you",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "es", "im", "ist", "mit", "sich", "sie", "und", "von", "zu",
    "au", "aux", "ce", "dans", "de", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "ne", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "al", "con", "del", "el", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)
#: Content words in a chain; the last chains of a text may be shorter.
CHAIN = 2

_MARK = "\u0001"


def _any_of(words: tuple[str, ...]) -> str:
    """Pattern of these words that looks at each first letter once."""
    letters = sorted({word[0] for word in words})
    return "|".join(f"{letter}(?:{'|'.join(word[1:] for word in words if word[0] == letter)})" for letter in letters)


def with_spot_signatures(rows: DataFrame, text: str, name: str, common: tuple[str, ...] = COMMON_WORDS, chain: int = CHAIN) -> DataFrame:
    """Add column `name`: the sorted set of hashes of the chains in the column `text`.

    Words are runs of letters, marks and digits in lower case. The start of the text counts as a common
    word, so that short texts have a chain too. A text without content words has one hash, of all its
    characters; null and empty texts have none.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]++", " ")), F.lit(" "))
    marked = F.concat(F.lit(_MARK), F.ltrim(F.regexp_replace(words, f" (?:(?:{_any_of(common)}) )++", f" {_MARK}")))
    chains = F.regexp_extract_all(marked, F.lit(f"{_MARK}++(?=((?:[^ ]++ ){{1,{chain}}}+))"), 1)
    # A chain may run over further common words, whose marks go.
    hashes = F.array_sort(F.array_distinct(F.transform(chains, lambda spot: F.hash(F.replace(spot, F.lit(_MARK), F.lit(""))))))
    found = rows.withColumn(name, hashes)
    whole = F.when(F.col(text) != "", F.array(F.hash(text))).otherwise(F.array().cast("array<int>"))
    return found.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(whole))


def fingerprint(signatures: Column) -> Column:
    """The set as a string: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def size_partition(signatures: Column, percent: int) -> Column:
    """Partition of a set's size: sets that are alike by `percent` or more are in the same one or neighbours."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1)).cast("double")) / F.lit(math.log(100 / percent)) + F.lit(1e-9)).cast("int")


def likeness(left: Column, right: Column, percent: int = 1) -> Column:
    """Share of the hashes of both sets that they have in common, from 0 to 1.

    Two empty sets are alike. Sets whose size partitions rule out a likeness of `percent` get 0 without
    being compared.
    """
    shared = F.size(F.array_intersect(left, right))
    apart = F.abs(size_partition(left, percent) - size_partition(right, percent)) > 1
    jaccard = shared / (F.size(left) + F.size(right) - shared)
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).when((F.size(left) == 0) | (F.size(right) == 0) | apart, 0.0).otherwise(jaccard)


def similar_to(queries: DataFrame, documents: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that are like the query texts: query_id, doc_id and likeness, which is at least `percent`.

    Both tables have the columns doc_id and text. Sets are alike only if they agree in one of their first
    hashes, so the rows meet by size partition and hash, and each pair is compared once. A query also finds
    itself. Empty texts are like nothing here. Rows that are repeated give repeated pairs once.
    """

    def signed(rows: DataFrame, name: str) -> DataFrame:
        sets = with_spot_signatures(rows.select(F.col("doc_id").alias(name), "text"), "text", f"{name}_set").drop("text")
        return sets.where(F.size(f"{name}_set") > 0)

    def heads(rows: DataFrame, name: str) -> DataFrame:
        own = F.col(f"{name}_set")
        first = F.slice(own, 1, (F.size(own) - F.ceil(F.size(own) * F.lit(percent / 100) - F.lit(1e-9)) + 1).cast("int"))
        return rows.withColumn("partition", size_partition(own, percent)).select(name, f"{name}_set", "partition", F.explode(first).alias("head"))

    asked = heads(signed(queries, "query_id"), "query_id").withColumn("partition", F.explode(F.array(*[F.col("partition") + step for step in (-1, 0, 1)])))
    pairs = asked.join(heads(signed(documents, "doc_id"), "doc_id"), ["partition", "head"])
    # Only the first hash that both sets start with makes the pair.
    same = F.array_min(F.array_intersect("query_id_set", "doc_id_set")) == F.col("head")
    alike = pairs.where(same).withColumn("likeness", likeness(F.col("query_id_set"), F.col("doc_id_set"), percent))
    return alike.where(F.col("likeness") >= F.lit(percent / 100)).select("query_id", "doc_id", "likeness").distinct()
