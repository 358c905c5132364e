"""Approximate `top_scores` by scoring each query against a shortlist of candidate targets.

A query's ranking depends only on its direction, so a few queries are sampled as cluster *leaders*
and each query is assigned to the nearest leader by cosine similarity. The leader's exact top-k
targets form the shortlist for its cluster. This is the cluster pruning of Chierichetti et al.,
"Finding near neighbors through cluster pruning" (2007), applied to the queries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tastemill.functions.vectors import unit_vector
from tastemill.operators.joins import anti_join, semi_join, lookup_join
from tastemill.operators.top_scores import top_scores, top_scores_on_shelves
from tastemill.settings import Shortlists
from tastemill.sources.scratch import materialize


def shortlisted_scores(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    length: int,
    sides: Sequence[str],
    settings: Shortlists,
) -> DataFrame:
    """Approximate `top_scores`. Scores are still exact and result lists are full length."""
    shortlist_length = settings.shortlist_factor * length
    leader_count = settings.leader_factor * (math.isqrt(queries.count()) + 1)
    leaders = materialize(queries.orderBy(xxhash64("query_id")).limit(leader_count))
    shortlists = materialize(
        top_scores(leaders, targets, None, shortlist_length, sides).select(
            col("query_id").alias("shelf"), "side", "target_id"
        )
    )
    candidates = lookup_join(
        shortlists.select("shelf", "target_id").distinct(), targets, "target_id"
    )
    assignments = materialize(_nearest_leaders(queries, leaders))
    bucketed_exclusions = lookup_join(excluded, assignments, "query_id")
    excluded_candidates = materialize(
        lookup_join(bucketed_exclusions, shortlists, ["shelf", "target_id"]).distinct()
    )

    # A query that excludes much of its shortlist would have poor recall; fall back to exact search.
    max_exclusions = (shortlist_length - length) / 2
    over_limit = (
        excluded_candidates.groupBy("query_id", "side")
        .count()
        .where(col("count") > max_exclusions)
    )
    fallback_queries = materialize(semi_join(queries, over_limit, "query_id"))
    approx_queries = anti_join(queries, fallback_queries, "query_id").join(
        assignments, "query_id"
    )
    ranked = top_scores_on_shelves(
        approx_queries, candidates, excluded_candidates, length, sides
    )
    if fallback_queries.isEmpty():
        return ranked
    fallback_exclusions = semi_join(excluded, fallback_queries, "query_id")
    return ranked.unionByName(
        top_scores(fallback_queries, targets, fallback_exclusions, length, sides)
    )


def _nearest_leaders(queries: DataFrame, leaders: DataFrame) -> DataFrame:
    normalized_leaders = leaders.select(
        col("query_id").alias("target_id"),
        unit_vector("factors").alias("factors"),
        lit(0).alias("priority"),
    )
    nearest = top_scores(queries, normalized_leaders, None, length=1)
    return nearest.select("query_id", col("target_id").alias("shelf"))
