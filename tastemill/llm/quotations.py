"""Rebuild conversations from messages that quote each other, as mail and forum posts do.

A message's lines are grouped by their level of ">" marks and cut into sentences, which are
normalized and hashed. Each quoted sentence is joined to the latest earlier message that wrote it.
The sentences then vote for the message that is being answered, and the replies are chained into
conversations from which all quotes are gone.

The messages are read once, and quoted text is never shuffled: only its hashes are. Everything here
uses only built-in functions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    greatest,
    inline,
    length,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tastemill.llm.frames import let, or_empty
from tastemill.operators.joins import lookup_join
from tastemill.operators.ranking import number_rows
from tastemill.partitioning import repartition_if_small
from tastemill.sources.scratch import materialize

_QUOTE_PREFIX = r"^[ \t>]*+"
_QUOTED_LINE = r"(?md)^[ \t]*+>.*+\n?"
_PASSAGE_END = r"[.!?…]\s++|\n[ \t\r]*+\n"

# How mail programs introduce a quote in English, German, French and Spanish.
_ATTRIBUTION = r"(?md)^(?=.{1,200}+(?<=:|:\r)\n\s*+>).*\b(?:wrote|writes|schrieb|a écrit|escribió)(?!\pL).*+"


def strip_quoted_text(text: Column | str) -> Column:
    """What a message says itself: its text without quoted lines and their attributions, trimmed."""
    unquoted = regexp_replace(_without_attributions(text), _QUOTED_LINE, "")
    return btrim(unquoted, lit(" \t\r\n"))


def passages(text: Column | str) -> Column:
    """A message's distinct sentences, as structs of quote `level`, `passage` hash and `length`.

    Level 0 is the message's own text. Only letters and digits count, in lower case, so a quote may
    be wrapped and punctuated anew.
    """

    def parsed(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX, 0), lit(">"))
        return struct(
            level.alias("level"), regexp_replace(line, _QUOTE_PREFIX, "").alias("body")
        )

    def of_all_levels(lines: Column) -> Column:
        def of_level(level: Column) -> Column:
            def hashed(normal: Column) -> Column:
                passage = xxhash64(normal).alias("passage")
                return struct(
                    level.alias("level"), passage, length(normal).alias("length")
                )

            bodies = transform(
                lines, lambda line: when(line["level"] == level, line["body"])
            )
            sentences = split(array_join(bodies, "\n", ""), _PASSAGE_END)
            normal = transform(sentences, _letters_and_digits)
            return transform(array_distinct(array_remove(normal, "")), hashed)

        return flatten(transform(array_distinct(lines["level"]), of_level))

    all_lines = split(lower(_without_attributions(text)), "\n")
    return let(transform(all_lines, parsed), of_all_levels)


def link_messages(
    messages: DataFrame,
    *,
    least_share: float = 0.25,
    key: str = "message_id",
    sent: str = "sent_at",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Find the message that each message answers, and its place in the tree of replies.

    Each message gets `key`, `role`, its own `text`, its `number` in order of sending, and its
    `turn`, which is 0 for one that answers nothing. `parent`, `conversation` and `branch` are the
    numbers of the message it answers, of the root, and of the first message of its chain. The first
    reply to a message continues that message's chain, and later replies start their own.

    The parent must have written `least_share` of what is quoted at one level, with a sentence that
    many messages wrote counting less. The lowest such level is `quote_level`; it is above 1 if the
    answered message is missing and an earlier one of the thread stands in.

    Rows equal in the four columns count once, and other columns are ignored. Null times come first,
    and equal times are ordered by id. A null text is empty, and null ids and roles are kept.
    """
    given = messages.select(key, sent, role, or_empty(text)).toDF(
        "id", "sent", "role", "text"
    )
    header = struct("sent", "id", "role", xxhash64("text").alias("version")).alias(
        "header"
    )
    parts = strip_quoted_text("text").alias("text"), passages("text").alias("passages")
    parsed = materialize(
        repartition_if_small(given, "id", "sent").select(header, *parts)
    )
    numbers = number_rows(
        parsed.select("header").distinct(), ["header.sent", "header"], "number"
    )
    distinct = parsed.dropDuplicates(["header"])

    # No step has to look at more than a square root of the messages that share a sentence.
    period = floor(col("number") / (math.isqrt(parsed.count()) + 1)).alias("period")
    numbered = distinct.join(numbers.hint("merge"), "header")
    sentences = materialize(numbered.select("number", period, inline("passages")))
    parents = materialize(_parents(_with_origins(sentences), least_share))

    places = _places(numbers.select("number"), parents)
    placed = numbers.join(places, "number").join(parents, "number", "left")
    return distinct.join(placed.hint("merge"), "header").select(
        col("header.id").alias(key),
        *("number", "parent", "quote_level", "conversation", "branch", "turn"),
        *("header.role", "text"),
    )


def chats(linked: DataFrame, most_turns: int = 64) -> DataFrame:
    """Format each chain of linked messages as JSON `messages` of role and content, in reply order.

    A row has its `conversation` and `branch`, the `first_turn`, the number of the message that this
    turn answers as `reply_to`, and `n_messages`. Every message is in one row. A long chain goes on
    in a new row after every `most_turns` turns.
    """
    fields = struct("turn", "parent", "role", col("text").alias("content"))
    part = floor(col("turn") / most_turns)
    chains = linked.groupBy("conversation", "branch", part)
    turns = col("turns")
    spoken = transform(turns, lambda turn: turn.dropFields("turn", "parent"))
    return chains.agg(sort_array(collect_list(fields)).alias("turns")).select(
        "conversation",
        "branch",
        turns[0]["turn"].alias("first_turn"),
        turns[0]["parent"].alias("reply_to"),
        size(turns).alias("n_messages"),
        to_json(spoken, {"ignoreNullFields": "false"}).alias("messages"),
    )


def _without_attributions(text: Column | str) -> Column:
    return regexp_replace(or_empty(text), _ATTRIBUTION, "")


def _letters_and_digits(text: Column) -> Column:
    # Spaces are most of what goes, and a plain replacement is much cheaper than a match for each.
    return regexp_replace(replace(text, lit(" ")), r"[^\pL\pN]++", "")


def _with_origins(sentences: DataFrame) -> DataFrame:
    """Give each quoted sentence its latest earlier writer as `origin`, and its count of `writers`.

    One summary row per sentence and period carries the last writer over into later periods. So a
    sentence that is everywhere is never gathered in one task, nor paired with all its writers.
    """
    writer = when(col("level") == 0, col("number"))
    periods = sentences.groupBy("passage", "period").agg(
        F.max(writer).alias("last"),
        count(writer).alias("count"),
        F.max("level").alias("deepest"),
    )
    ever = Window.partitionBy("passage")
    earlier_periods = ever.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select(
        *("passage", "period", "deepest", lit(0).alias("level")),
        F.max("last").over(earlier_periods).alias("number"),
        F.sum("count").over(ever).alias("writers"),
    ).where(col("deepest") > 0)

    in_period = Window.partitionBy("passage", "period").orderBy("number")
    earlier = in_period.rangeBetween(Window.unboundedPreceding, -1)
    found = {
        "origin": F.max(writer).over(earlier),
        "writers": F.max("writers").over(earlier),
    }
    events = sentences.unionByName(carried.drop("deepest"), allowMissingColumns=True)
    return events.withColumns(found).where(col("level") > 0)


def _parents(quotes: DataFrame, least_share: float) -> DataFrame:
    weight = F.sum(
        floor(1000 * col("length").cast("bigint") / greatest("writers", lit(1)))
    )
    votes = quotes.groupBy("number", "level", "origin").agg(weight.alias("weight"))
    quoted = F.sum("weight").over(Window.partitionBy("number", "level"))
    is_enough = col("origin").isNotNull() & (
        col("weight") >= least_share * col("quoted")
    )
    best = max_by("origin", struct(-col("level"), "weight", "origin"))
    candidates = (
        votes.repartition("number").withColumn("quoted", quoted).where(is_enough)
    )
    lowest_level = F.min("level").alias("quote_level")
    return candidates.groupBy("number").agg(best.alias("parent"), lowest_level)


def _places(numbers: DataFrame, parents: DataFrame) -> DataFrame:
    """Follow the parents to the roots, doubling the distance in each pass."""
    first_replies = parents.groupBy("parent").agg(F.min("number").alias("number"))
    continuing = first_replies.select("number", lit(True).alias("continues"))
    known = numbers.join(parents, "number", "left").join(continuing, "number", "left")
    # Until a message is rooted, `conversation` is its furthest known ancestor, `turn` steps away.
    latest = needed = materialize(
        known.select(
            "number",
            coalesce("parent", "number").alias("conversation"),
            when(col("continues").isNull(), col("number")).alias("branch"),
            col("parent").isNotNull().cast("bigint").alias("turn"),
            col("parent").isNull().alias("is_rooted"),
        )
    )
    rooted = latest.where("is_rooted")
    while not (unrooted := latest.where(~col("is_rooted"))).isEmpty():
        # A message that nothing points at now is never pointed at again, so the passes shrink.
        pointers = unrooted.groupBy(col("conversation").alias("number")).count()
        pointed_at = materialize(needed.join(pointers, "number"))
        ups = pointed_at.select("number", "count", struct("*").alias("up"))
        ups = ups.withColumnRenamed("number", "conversation")
        further = lookup_join(unrooted, ups, "conversation", counts=ups).select(
            "number",
            "up.conversation",
            coalesce("branch", "up.branch"),
            col("turn") + col("up.turn"),
            "up.is_rooted",
        )
        latest = materialize(further.toDF(*latest.columns))
        needed = latest.union(pointed_at.where("is_rooted").drop("count"))
        rooted = rooted.union(latest.where("is_rooted"))
    return rooted.drop("is_rooted")
