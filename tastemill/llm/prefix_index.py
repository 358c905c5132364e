"""Bring together the sets that could be similar, in tiles of bounded size, and lose no pair.

With all tokens ordered rarest first, two sets of high Jaccard similarity share a token among the
first few of each (Chaudhuri, Ganti and Kaushik, 2006). Every token names a block: the lowest id
that holds it. A set joins the blocks of its first tokens, which for a near copy are only a few.
Boilerplate is frequent and so comes last, and sets that share nothing else never meet.

All of this uses only built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemill.operators.joins import lookup_join
from tastemill.partitioning import shuffle_partitions
from tastemill.sources.scratch import materialize

# A block is cut into pieces of up to this many tokens, and a tile holds two pieces. Each set counts
# as some tokens more, which also bounds the sets of a piece.
PIECE_TOKENS = 250_000
_LEAST_PIECE_TOKENS = 4_000
_SET_TOKENS = 128


def validate_similarity_percent(percent: int) -> None:
    """Refuse a similarity threshold that isn't a whole percentage above 0."""
    if percent not in range(1, 101):
        raise ValueError(f"percent must be a whole number from 1 to 100, not {percent}")


def min_overlap(size: Column, percent: int) -> Column:
    """The tokens that a set of this size shares with any set of `percent` similarity."""
    return ceil(size.cast("bigint") * percent / 100)


def block_members(sets: DataFrame, percent: int) -> DataFrame:
    """Turn stored rows of `id` and distinct `tokens` into a row per set and `block` that it joins.

    The rows have the set's full `size`, but only those `tokens` that another set holds too.
    """
    size = F.size("tokens").cast("bigint").alias("size")
    held = sets.select("id", size, explode("tokens").alias("token"))
    holders = held.groupBy("token").agg(
        count("*").alias("count"), F.min("id").alias("block")
    )
    shared = materialize(holders.where(col("count") > 1))

    rarest_first = sort_array(collect_set(struct("count", "block", "token")))
    by_set = lookup_join(held, shared, "token", counts=shared).groupBy("id", "size")
    # The set's unshared tokens are the rarest of all, and use up part of its prefix.
    prefix = (F.size("shared") - min_overlap(col("size"), percent) + 1).cast("int")
    blocks = array_distinct(F.slice("shared.block", 1, prefix))
    ranked = by_set.agg(rarest_first.alias("shared")).where(prefix > 0)
    tokens = col("shared.token").alias("tokens")
    index = materialize(ranked.select("id", "size", tokens, blocks.alias("blocks")))
    return index.withColumn("block", explode("blocks")).drop("blocks")


def large_blocks(members: DataFrame) -> DataFrame:
    """Give the blocks that are too much for one task their `count` of sets and of `pieces`."""
    blocks = members.groupBy("block").agg(count("*"), F.sum(_set_cost()))
    blocks = materialize(blocks.toDF("block", "count", "weight"))
    pieces = ceil(col("weight") / _target_piece_size(blocks)).alias("pieces")
    return blocks.select("block", "count", pieces).where(col("pieces") > 2)


def ring_tiles(members: DataFrame, large: DataFrame) -> DataFrame:
    """Add `tile`. A small block is one tile; in a large one, each piece meets only the next."""
    piece = xxhash64("id", "block")
    pieces = col("pieces")
    both = array(pmod(piece, pieces), (pmod(piece, pieces) + 1) % pieces)
    tiles = when(pieces.isNull(), array(lit(0))).otherwise(both)
    sized = lookup_join(
        members, large.select("block", pieces), "block", "left", counts=large
    )
    return sized.select(*members.columns, explode(tiles).alias("tile"))


def complete_tiles(members: DataFrame) -> DataFrame:
    """Add `piece` and `tile`, so that any two sets of a block meet unless their `group` is equal.

    The pieces of a block's largest group meet only the other sets' pieces, not each other. So the
    work for a huge group with a few strays grows only in proportion to its size.
    """
    groups = members.groupBy("block", "group").agg(count("*"), F.sum(_set_cost()))
    blocks = (
        groups.toDF("block", "group", "count", "weight")
        .groupBy("block")
        .agg(
            F.sum("count").alias("count"),
            F.sum("weight").alias("weight"),
            F.max("weight").alias("main_weight"),
            max_by("group", "weight").alias("main"),
        )
    )
    total = col("weight")
    main_weight = col("main_weight")
    blocks = materialize(blocks.where(total > main_weight))

    # Smaller pieces occupy more tasks, but each piece of strays costs a copy of the whole block.
    fair = lit(float(_target_piece_size(blocks)))
    stray_weight = total - main_weight
    piece_weight = least(sqrt(fair * greatest(stray_weight, fair)), lit(PIECE_TOKENS))
    is_large = total > 2 * piece_weight
    blocks = blocks.select(
        *("block", "count", when(is_large, col("main")).alias("main")),
        when(is_large, ceil(main_weight / piece_weight))
        .otherwise(0)
        .alias("main_pieces"),
        when(is_large, ceil(stray_weight / piece_weight))
        .otherwise(1)
        .alias("stray_pieces"),
    )

    draw = xxhash64("id", "block")
    is_main = col("group") == col("main")
    strays = col("stray_pieces")
    mains = col("main_pieces")
    own = col("piece")
    piece = when(is_main, strays + pmod(draw, mains)).otherwise(pmod(draw, strays))
    partners = sequence(lit(0), when(is_main, strays).otherwise(strays + mains) - 1)
    tiles = transform(partners, lambda it: greatest(own, it) * strays + least(own, it))
    dealt = lookup_join(members, blocks, "block", counts=blocks).withColumn(
        "piece", piece
    )
    return dealt.select(*members.columns, "piece", explode(tiles).alias("tile"))


def _set_cost() -> Column:
    return col("size") + _SET_TOKENS


def _target_piece_size(blocks: DataFrame) -> int:
    """Size a piece as part of a task's fair share, so that a crowd of sets occupies all tasks."""
    total = blocks.agg(F.sum("weight")).first()[0] or 0
    share = total // (2 * shuffle_partitions(blocks.sparkSession))
    return min(max(share, _LEAST_PIECE_TOKENS), PIECE_TOKENS)
