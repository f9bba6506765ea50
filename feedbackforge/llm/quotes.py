"""Rebuild conversations from messages that quote one another, in column expressions only.

Lines that start with one or more ">" are quoted; their number says how many writers ago the line was
written. A quoted paragraph leads to the last message before that wrote it, whatever line breaks, case and
punctuation the mail programs on the way have changed. Paragraphs of a few words, like "Yes, please.", are
told apart by what they answer: the quote one level below them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedbackforge.llm.tables import stored

_MARKS = r"^(?:[ \t]*>)+"
#: A line like "On Monday, Ann wrote:" belongs to the quote below it.
_INTRODUCTION = r"(?i)\b(wrote|writes|schrieb|escribió|a écrit)\s?:\s*$"


def _lines(text: Column) -> Column:
    """The text's lines as structs of level (0 if not quoted) and body."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        level = F.char_length(marks) - F.char_length(F.replace(marks, F.lit(">"), F.lit("")))
        return F.struct(level.alias("level"), F.substring(line, F.char_length(marks) + 1, F.char_length(line)).alias("body"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n", -1), parse)


def _written(lines: Column, level: Column) -> Column:
    """What the writer at this level wrote; lines of other levels leave a blank line."""

    def keep(line: Column, place: Column) -> Column:
        following = F.get(lines, place + 1)["level"]
        introduces = line["body"].rlike(_INTRODUCTION) & (F.coalesce(following, F.lit(0)) > level)
        return F.when((line["level"] == level) & ~introduces, line["body"]).otherwise("")

    return F.array_join(F.transform(lines, keep), "\n")


def _paragraphs(text: Column) -> Column:
    """The words of each paragraph, in lower case and with single blanks between them."""
    normal = F.transform(F.split(text, r"\n\s*\n", -1), lambda x: F.trim(F.regexp_replace(F.lower(x), r"[^\p{L}\p{M}\p{N}]+", " ")))
    return F.filter(normal, lambda x: x != "")


def _passages(own: Column, answered: Column, least_words: int) -> Column:
    """Hash and number of words of each paragraph, and whether it tells its writer only if there is a single one.

    own and answered are the paragraphs of one level and of the level below. A short paragraph counts twice:
    together with the first paragraph that it answers, and alone.
    """

    def known(alone: Column) -> Column:
        def describe(x: Column) -> Column:
            text = F.when(alone, x).otherwise(F.concat(x, F.lit("\n"), F.get(answered, F.lit(0))))
            words = F.size(F.split(x, " "))
            return F.struct(F.md5(text.cast("binary")).alias("hash"), words.alias("words"), (alone & (words < least_words)).alias("single"))

        return F.transform(own, describe)

    in_context = F.filter(known(F.lit(False)), lambda x: (x["words"] < least_words) & x["hash"].isNotNull())
    return F.array_distinct(F.concat(known(F.lit(True)), in_context))


def _with_writers(passages: DataFrame) -> DataFrame:
    """Quoted passages, each with the last earlier message that wrote it; single ones only if no other did.

    A passage that very many messages write is searched in parts. Where a part has no earlier writer, the
    last one of the parts before counts.
    """
    writer = F.when(F.col("level") == 0, F.struct("sent_at", "message_id"))
    parted = stored(passages.repartitionByRange("hash", "sent_at", "message_id").withColumn("part", F.spark_partition_id()), "passage-parts")
    # A message's own words come after what it quotes, so that it never quotes itself.
    inside = Window.partitionBy("hash", "part").orderBy("sent_at", "message_id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = parted.groupBy("hash", "part").agg(F.min(writer).alias("first"), F.max(writer).alias("last"))
    # Only a passage that crosses the border of two parts is left: one row for each part at most.
    carried = ends.select("hash", "part", F.min("first").over(before).alias("carried_first"), F.max("last").over(before).alias("carried")).where("carried is not null")
    return (
        parted.withColumn("near_first", F.first(writer, ignorenulls=True).over(inside))
        .withColumn("near", F.last(writer, ignorenulls=True).over(inside))
        .where("level > 0")
        .join(F.broadcast(carried), ["hash", "part"], "left")
        .withColumn("writer", F.coalesce("near", "carried"))
        .where("writer is not null")
        .where(~F.col("single") | (F.coalesce("carried_first", "near_first") == F.col("writer")))
    )


def find_parents(messages: DataFrame, least_words: int = 4) -> DataFrame:
    """The message that each message replies to, for those that quote an earlier one.

    A paragraph belongs to the last message before that wrote it, by sent_at and message_id; of rows that
    share a message_id, the first sent_at counts. One of fewer than `least_words` words belongs to the last
    message that wrote it in answer to the same paragraph, or to the only message that wrote it at all. The
    parent is the one with the most quoted words at the outermost level that leads to an earlier message.
    """
    named = messages.where("message_id is not null")
    parsed = named.select("message_id", _lines(F.col("text")).alias("lines"))
    levels = F.array_distinct(F.transform("lines", lambda line: line["level"]))
    own, answered = (_paragraphs(_written(F.col("lines"), F.col("level") + below)) for below in (0, 1))
    passages = (
        parsed.select("message_id", "lines", F.explode(levels).alias("level"))
        .select("message_id", "level", own.alias("own"), answered.alias("answered"))
        .select("message_id", "level", F.explode(_passages(F.col("own"), F.col("answered"), least_words)).alias("passage"))
        .select("message_id", "level", "passage.*")
        .join(named.groupBy("message_id").agg(F.min("sent_at").alias("sent_at")), "message_id")
    )
    quoted = _with_writers(stored(passages, "passages"))
    votes = quoted.groupBy("message_id", "level", "writer").agg(F.sum("words").alias("words"))
    best = F.max(F.struct((-F.col("level")).alias("outermost"), "words", "writer"))
    return votes.groupBy("message_id").agg(best["writer"]["message_id"].alias("parent_id"))


def find_roots(parents: DataFrame) -> DataFrame:
    """First message of each reply's conversation, and the number of replies on the way from it.

    Every round doubles the distance that is covered, so long threads take few rounds. Replies that have
    found their first message take no part in later rounds.
    """
    open_replies = stored(parents.select("message_id", "parent_id", F.col("parent_id").alias("root_id"), F.lit(1).alias("depth")), "roots")
    done = open_replies.limit(0)
    while True:
        above = open_replies.unionByName(done).select(F.col("message_id").alias("root_id"), F.col("root_id").alias("next_id"), F.col("depth").alias("more"))
        found = stored(
            open_replies.join(above, "root_id", "left").select(
                "message_id", "parent_id", F.coalesce("next_id", "root_id").alias("root_id"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next_id").isNotNull().alias("moved"),
            ),
            "roots",
        )
        done = done.unionByName(found.where("not moved").drop("moved"))
        open_replies = found.where("moved").drop("moved")
        if open_replies.isEmpty():
            return done


def link_quotes(messages: DataFrame, least_words: int = 4) -> DataFrame:
    """Conversations in reply order, without the quotes.

    messages has the columns message_id, sent_at and text; others are ignored. A message without a known
    quote starts a conversation. Quoted paragraphs of fewer than `least_words` words tell their writer by what
    they answer; see find_parents. Rows that share a message_id have the same parent; a missing message_id
    has no parent and no replies. A null text is empty.

    Returns one row for each input row: conversation_id (its first message), position (from 0, replies
    after what they reply to), message_id, parent_id, depth and text, what the message itself says.
    """
    trees = find_roots(find_parents(messages, least_words))
    lines = _lines(F.col("text"))
    own = F.trim(F.regexp_replace(_written(lines, F.lit(0)), r"\n\s*\n\s*", "\n\n"), F.lit(" \t\n"))
    rows = (
        messages.select("message_id", "sent_at", own.alias("text"))
        .join(trees, "message_id", "left")
        .select(F.coalesce("root_id", "message_id").alias("conversation_id"), "message_id", "sent_at", "parent_id", F.coalesce("depth", F.lit(0)).alias("depth"), "text")
    )
    # A large conversation is numbered in parts, which start after the parts before.
    order = ["sent_at", "message_id", "depth", "text"]
    parted = stored(rows.repartitionByRange("conversation_id", *order).withColumn("part", F.spark_partition_id()), "conversation-parts")
    counts = parted.groupBy("conversation_id", "part").count()
    offset = F.sum("count").over(Window.partitionBy("conversation_id").orderBy("part")) - F.col("count")
    offsets = counts.select(F.col("conversation_id").alias("numbered"), F.col("part").alias("of_part"), offset.alias("offset"))
    inside = F.row_number().over(Window.partitionBy("conversation_id", "part").orderBy(*order)) - 1
    return (
        parted.withColumn("inside", inside)
        .join(offsets, F.col("conversation_id").eqNullSafe(F.col("numbered")) & (F.col("part") == F.col("of_part")))
        .select("conversation_id", (F.col("inside") + F.col("offset")).alias("position"), "message_id", "parent_id", "depth", "text")
    )
