"""Find, for many query vectors, the target vectors with the highest or lowest dot products.

The inputs are:

* queries: `query_id` and `factors`;
* targets: `target_id`, `factors` and `priority`, where a higher priority wins a tie;
* excluded: pairs of `query_id` and `target_id` to leave out, repeats allowed.

Targets lie on *shelves* of bounded size. A task gets a shelf once, streams its part of the queries
past it, and emits only the winners. So no table of all pairs exists, and the number of copies of a
shelf follows the number of tasks, not that of the queries.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    explode,
    first,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.functions.extremes import RANKED_SCHEMA, rank_stream
from tastemill.operators.joins import semi_join, lookup_join
from tastemill.operators.ranking import top_n_per_group
from tastemill.partitioning import (
    get_balanced_partition_count,
    fits_broadcast,
    shuffle_partitions,
)
from tastemill.sources.key_filter import possibly_with_keys
from tastemill.sources.scratch import materialize

TOP = ("top",)
TOP_AND_BOTTOM = ("top", "bottom")

# Each further shelf costs another shuffle of all queries and of their winners.
TARGETS_PER_SHELF = 32_768

# A part has at least this many queries, and more once there would be several parts per task.
QUERIES_PER_PART = 2_048
_PARTS_PER_TASK = 4

# Once all cores are busy, a shelf is copied again only for this many queries per target on it.
_QUERIES_PER_COPIED_TARGET = 3


def top_scores(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None,
    length: int,
    sides: Sequence[str] = TOP,
) -> DataFrame:
    """Give `query_id`, `side`, `place`, `target_id` and `score` of each query's exact winners."""
    target_count = targets.count()
    shelves = max(math.ceil(target_count / TARGETS_PER_SHELF), 1)
    parts = _query_partition_count(queries, shelves, target_count // shelves)
    shelf = pmod(xxhash64("target_id"), shelves)
    every_shelf = explode(sequence(lit(0).cast("long"), lit(shelves - 1)))
    if excluded is not None:
        excluded = _prune_exclusions(excluded, queries, targets).withColumn(
            "shelf", shelf
        )
    ranked = _rank_tiles(
        queries.withColumn("shelf", every_shelf),
        targets.withColumn("shelf", shelf),
        excluded,
        queries.sparkSession.range(shelves)
        .toDF("shelf")
        .withColumn("parts", lit(parts)),
        length,
        sides,
        task=col("shelf") * parts + col("part"),
        tasks=shelves * parts,
    )
    if shelves > 1:
        cost = when(col("side") == "top", -col("score")).otherwise(col("score"))
        order = [cost, desc("priority"), "target_id"]
        ranked = top_n_per_group(ranked, ["query_id", "side"], order, length)
    return ranked.drop("priority")


def top_scores_on_shelves(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    length: int,
    sides: Sequence[str],
) -> DataFrame:
    """Like `top_scores`, but all inputs name a `shelf`, and each query visits only its own."""
    visitors = materialize(queries.groupBy("shelf").count())
    size = _query_partition_size(queries, visitors.agg(F.sum("count")).first()[0] or 0)
    parts = visitors.select("shelf", ceil(col("count") / size).alias("parts"))
    task = F.hash("shelf", "part")
    tasks = shuffle_partitions(queries.sparkSession)
    ranked = _rank_tiles(queries, targets, excluded, parts, length, sides, task, tasks)
    return ranked.drop("priority")


def shelf_copies(targets: DataFrame, parts: DataFrame) -> DataFrame:
    """Copy each target to every `part` of its shelf's visitors."""
    every_part = explode(sequence(lit(0).cast("long"), col("parts") - 1))
    return lookup_join(targets, parts, "shelf").withColumn("part", every_part)


def _prune_exclusions(
    excluded: DataFrame, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    """Drop the pairs of unknown targets and, from a large table, most pairs of unknown queries."""
    ids = targets.select("target_id")
    # Stored beside their vectors, the ids are estimated to be far larger than they are.
    ids = ids if fits_broadcast(ids) else materialize(ids)
    return semi_join(
        possibly_with_keys(excluded, queries.select("query_id")), ids, "target_id"
    )


def _query_partition_count(queries: DataFrame, shelves: int, shelf_size: int) -> int:
    """Choose in how many parts the queries come to a shelf that all of them visit."""
    count = queries.count()
    least = _query_partition_size(queries, count * shelves)
    most = max(least, _QUERIES_PER_COPIED_TARGET * shelf_size)
    return min(
        get_balanced_partition_count(queries.sparkSession, count, least, most),
        math.ceil(count / least) or 1,
    )


def _query_partition_size(queries: DataFrame, visits: int) -> int:
    most_parts = _PARTS_PER_TASK * shuffle_partitions(queries.sparkSession)
    return max(QUERIES_PER_PART, math.ceil(visits / most_parts))


def _rank_tiles(
    visits: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None,
    parts: DataFrame,
    length: int,
    sides: Sequence[str],
    task: Column,
    tasks: int,
) -> DataFrame:
    """Rank a shelf for each visit to it. `parts` tells in how many parts its visitors come.

    `task` chooses one of the `tasks` by `shelf` and `part`.
    """
    nothing = lit(None).cast("array<bigint>").alias("excluded")
    visits = visits.select("shelf", "query_id", "factors", nothing)
    if excluded is not None:
        # Only targets on the shelf are excluded, so no list is longer than a shelf.
        lists = excluded.groupBy("shelf", "query_id").agg(collect_set("target_id"))
        lists = lists.toDF("shelf", "query_id", "excluded")
        visits = visits.unionByName(lists, allowMissingColumns=True)
    part = pmod(xxhash64("query_id"), "parts")
    visits = lookup_join(visits, parts, "shelf").withColumn("part", part)

    # One shuffle brings together the shelf, which sorts first, and each query's vector and list.
    order = ["task", "shelf", "part", "query_id", "target_id"]
    rows = visits.unionByName(shelf_copies(targets, parts), allowMissingColumns=True)
    values = (
        first(name, True).alias(name) for name in ("factors", "priority", "excluded")
    )
    dealt = rows.withColumn("task", pmod(task, tasks).cast("int")).repartitionById(
        tasks, "task"
    )
    merged = dealt.groupBy(order).agg(*values)
    stream = merged.where(col("factors").isNotNull()).sortWithinPartitions(order)
    rank = partial(rank_stream, length=length, sides=sides)
    return stream.mapInArrow(rank, from_arrow_schema(RANKED_SCHEMA))
