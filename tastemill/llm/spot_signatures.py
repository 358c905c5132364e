"""Fingerprint documents by spot signatures, and match the fingerprints.

A spot signature is a very common word, the anchor, with a chain of the content words that follow
it. Such words crowd in running prose and are rare in menus and advertisements, so the set of
signatures describes what a page says. See Theobald, Siddharth and Paepcke, "SpotSigs" (2008).

Everything here uses only built-in functions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    lower,
    md5,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tastemill.llm import prefix_index
from tastemill.llm.frames import let, or_empty, with_fields, words
from tastemill.llm.runs import Runs, id_sort_key
from tastemill.llm.stop_words import STOP_WORDS
from tastemill.partitioning import repartition_by_key
from tastemill.sources.scratch import materialize

RUN_BYTES = 1 << 18


@dataclass(frozen=True)
class Spots:
    """A signature is an anchor and `chain` content words, each `distance` such words further on.

    Two sets of signatures match at a Jaccard similarity of `percent` or more.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain: int = 2
    distance: int = 1
    percent: int = 80

    def __post_init__(self) -> None:
        prefix_index.validate_similarity_percent(self.percent)
        if self.chain < 1 or self.distance < 1:
            raise ValueError("chain and distance must be positive")


def signatures(text: Column | str, spots: Spots = Spots()) -> Column:
    """The sorted, distinct 64-bit hashes of a whole text's signatures.

    Case and punctuation are ignored, unless the text has neither letters nor digits. Chains at the
    end are shorter. If a text has no anchor, each word acts as one. So only null, empty and blank
    texts have no signature.
    """

    def of_words(tokens: Column) -> Column:
        def chains(content: Column) -> Column:
            def chain(anchor: Column, first: Column) -> Column:
                steps = range(
                    spots.distance - 1, spots.chain * spots.distance, spots.distance
                )
                return xxhash64(anchor, *(get(content, first + step) for step in steps))

            places = transform(
                tokens, lambda word, at: when(word.isin(*spots.anchors), at)
            )
            # Before the n-th anchor lie n anchors, and all other words before it are content.
            spotted = transform(
                array_compact(places), lambda at, n: chain(tokens[at], at - n)
            )
            unanchored = transform(content, lambda word, at: chain(word, at + 1))
            return when(F.size(content) < F.size(tokens), spotted).otherwise(unanchored)

        return let(F.filter(tokens, lambda word: ~word.isin(*spots.anchors)), chains)

    plain = regexp_extract_all(lower(or_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    tokens = let(
        plain, lambda found: when(F.size(found) > 0, found).otherwise(words(text))
    )
    return sort_array(array_distinct(let(tokens, of_words)))


def fingerprint(signature_set: Column) -> Column:
    """A set of signatures as text: their hexadecimal hashes, separated by spaces."""
    return array_join(transform(signature_set, lambda signature: F.hex(signature)), " ")


def likeness(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two sets of signatures; 1 if both are empty."""

    def share(common: Column) -> Column:
        return coalesce(
            try_divide(common, F.size(left) + F.size(right) - common), lit(1.0)
        )

    return let(F.size(array_intersect(left, right)), share)


def length_partition(size: Column, percent: int) -> Column:
    """A number that is equal, or one apart, for any two sets that match."""
    growth = math.log(100 / percent) + 1e-6
    return floor(log(greatest(size, lit(1))) / growth)


def is_match(left: Column, right: Column, percent: int) -> Column:
    """Whether two sets match. They are intersected only if their lengths leave that possible."""
    sizes = F.size(left).cast("bigint"), F.size(right).cast("bigint")
    is_near = (
        F.abs(length_partition(sizes[0], percent) - length_partition(sizes[1], percent))
        <= 1
    )

    def suffices(common: Column) -> Column:
        return common.cast("bigint") * (100 + percent) >= percent * (
            sizes[0] + sizes[1]
        )

    return (
        is_near
        & suffices(least(*sizes))
        & suffices(F.size(array_intersect(left, right)))
    )


def with_fingerprints(
    docs: DataFrame, spots: Spots = Spots(), *, text: str = "text"
) -> DataFrame:
    """Add `signatures` and `fingerprint`, which depend on the text alone, without a shuffle."""

    def both(found: Column) -> Column:
        return struct(
            found.alias("signatures"), fingerprint(found).alias("fingerprint")
        )

    return with_fields(docs, let(signatures(text, spots), both))


def match_fingerprints(
    fingerprinted: DataFrame, spots: Spots = Spots(), *, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Find all matches among rows with `signatures`. Returns membership and links.

    Membership gives each row's id a `class_id`, a hash that equal sets share. Links are the pairs
    of `class_id` < `other_class_id` that match, with their `likeness`. Ids may be null or repeated.
    Sets meet only if they share a rare signature and lie in the same or adjacent length partitions.
    """
    rows = fingerprinted.select(key, md5(fingerprint(col("signatures"))), "signatures")
    rows = materialize(rows.toDF("key", "id", "tokens"))
    classes = materialize(rows.groupBy("id").agg(F.first("tokens").alias("tokens")))
    members = prefix_index.block_members(classes, spots.percent)

    own = length_partition(col("size"), spots.percent)
    visiting = members.withColumn("lengths", explode(array(own - 1, own)))
    split = visiting.withColumns(
        {"block": xxhash64("block", "lengths"), "group": col("id")}
    )
    tiles = prefix_index.complete_tiles(split).withColumn(
        "is_home", col("lengths") == own
    )
    tiles = tiles.select("block", "tile", "id", "size", "tokens", "is_home")
    others = tiles.toDF(
        "block", "tile", "other", "other_size", "other_tokens", "is_other_home"
    )
    # Two visitors from the same length partition are compared there.
    is_due = (col("id") < col("other")) & (col("is_home") | col("is_other_home"))

    total = col("size") + col("other_size")
    needed = spots.percent * total / (100 + spots.percent)
    may_match = least(F.size("tokens"), F.size("other_tokens")) >= needed
    common = F.size(array_intersect("tokens", "other_tokens"))
    met = tiles.join(others.hint("merge"), ["block", "tile"]).where(is_due)
    matching = met.where(may_match & (common >= needed))
    links = matching.select("id", "other", common / (total - common))
    membership = rows.select("key", "id").toDF(key, "class_id")
    return membership, links.distinct().toDF("class_id", "other_class_id", "likeness")


def measure_edit_sensitivity(
    docs: DataFrame, spots: Spots = Spots(), *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Show how each fingerprint reacts to a known edit, to choose settings for a corpus.

    The edit replaces the text's last half, rounded down, by as many code points from the start of
    the next document by integer id; the first document follows the last. Each row gets `n_chars`,
    `edited_text`, `fingerprint`, `edited_fingerprint`, its likeness to the edited and to the next
    text as `near_edited` and `near_next`, and `matches_edited` and `matches_next`.

    Null ids come first, and rows with the same id are ordered by text. Other columns are ignored.
    The texts are shuffled once, into runs of ids, and each run borrows the first row of the next.
    """
    runs = Runs(docs, key, text, RUN_BYTES)
    rows = docs.select(key, id_sort_key(key), runs.number(key), or_empty(text))
    home, own = col("home"), col("own")
    lent_to = when(col("order") == runs.first_id(home), pmod(home - 1, lit(runs.count)))
    visits = posexplode(array_compact(array(home, lent_to))).alias("is_borrowed", "run")
    in_order = ["is_borrowed", "order", "text"]
    visiting = rows.toDF("id", "order", "home", "text").select(
        "id", "order", "text", visits
    )
    signed = repartition_by_key(visiting, "run").sortWithinPartitions("run", *in_order)
    signed = signed.withColumn("own", signatures("text", spots))
    following = lead(struct("text", "own")).over(
        Window.partitionBy("run").orderBy(*in_order)
    )
    paired = signed.withColumn("next", following).where(col("is_borrowed") == 0)

    length = F.length("text")
    half = floor(length / 2).cast("int")
    edited_text = concat(F.left("text", length - half), F.left("next.text", half))
    edited = paired.withColumn("edited_text", edited_text)
    edited = edited.withColumn("edited", signatures("edited_text", spots))
    others = {"edited": col("edited"), "next": col("next.own")}
    return edited.select(
        col("id").alias(key),
        length.cast("bigint").alias("n_chars"),
        "edited_text",
        fingerprint(own).alias("fingerprint"),
        fingerprint(others["edited"]).alias("edited_fingerprint"),
        *(likeness(own, other).alias(f"near_{name}") for name, other in others.items()),
        *(
            is_match(own, others[name], spots.percent).alias(f"matches_{name}")
            for name in others
        ),
    )
