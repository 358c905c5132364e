"""Recommend catalog movies from preference lists without a model.

A movie is *unlisted* for a user if its title is not in their preference list, with or without a
rating.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from tastemill.functions.ratings import most_rated_first
from tastemill.operators.joins import semi_join, lookup_join
from tastemill.operators.preferences import (
    listed_movies,
    match_titles,
    resolved_ratings,
)
from tastemill.operators.ranking import global_top_n, top_n_per_group
from tastemill.operators.recommend import with_catalog_figures
from tastemill.operators.top_scores import TOP_AND_BOTTOM
from tastemill.partitioning import repartition_by_key
from tastemill.sources.scratch import materialize

# Bounds the number of a user's listed movies in a single row, regardless of list or catalog size.
MOVIES_PER_PAGE = 2_000

# Approximate limit on the number of candidates a task joins to each of a user's liked movies.
CANDIDATES_PER_BLOCK = 256


def unlisted_movies(preferences: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair each `user_id` with every catalog row whose title is not in their preference list.

    Only the preference lists are shuffled. Pairs are generated last, one catalog page at a time.
    """
    num_pages = max(math.ceil(catalog.count() / MOVIES_PER_PAGE), 1)
    page = pmod(xxhash64("movie_id"), num_pages)
    all_pages = explode(sequence(lit(0), lit(num_pages - 1)))
    user_pages = preferences.select("user_id").distinct().withColumn("page", all_pages)
    listed = (
        listed_movies(preferences, catalog)
        .withColumn("page", page)
        .unionByName(user_pages, allowMissingColumns=True)
        .groupBy("user_id", "page")
        .agg(collect_set("movie_id").alias("listed"))
    )
    candidates = lookup_join(
        repartition_by_key(listed, "user_id"), catalog.withColumn("page", page), "page"
    )
    is_listed = array_contains("listed", col("movie_id"))
    return candidates.where(~is_listed).select("user_id", *catalog.columns)


def rank_unlisted_by_mean(
    preferences: DataFrame, catalog: DataFrame, length: int
) -> DataFrame:
    """Return each user's top and bottom unlisted movies by catalog mean rating.

    The score is that mean plus the user's bias: their ratings' average offset from catalog means.
    """
    means = catalog.select("movie_id", "ratings_avg")
    ratings_with_means = lookup_join(
        match_titles(preferences, catalog), means, "movie_id", "left"
    )
    offset = coalesce(avg(col("rating") - col("ratings_avg")), lit(0.0))
    user_offsets = ratings_with_means.groupBy("user_id").agg(offset.alias("offset"))
    ranked = _with_top_unlisted(user_offsets, preferences, catalog, length)
    return with_catalog_figures(ranked, catalog, col("ratings_avg") + col("offset"))


def rank_unlisted_by_support(
    preferences: DataFrame,
    catalog: DataFrame,
    co_likes: DataFrame,
    min_rating: float,
    length: int,
) -> DataFrame:
    """Return each user's top unlisted movies by `support`.

    A movie's support is its `shared_users` in `co_likes`, summed over the user's liked movies.
    """
    liked = resolved_ratings(preferences.where(col("rating") >= min_rating), catalog)
    candidates = (
        support_rows(
            liked, listed_movies(preferences, catalog), co_likes, catalog.count()
        )
        .groupBy(
            "user_id", "block", coalesce("movie_id", "listed_id").alias("movie_id")
        )
        .agg(
            F.sum("shared_users").alias("support"), count("listed_id").alias("listings")
        )
        .where(col("listings") == 0)
    )
    enriched = lookup_join(
        candidates, catalog.select("movie_id", "ratings_count"), "movie_id"
    )
    top_n = top_n_per_group(
        enriched, ["user_id"], [desc("support"), *most_rated_first()], length
    )
    with_titles = lookup_join(top_n, catalog.select("movie_id", "title"), "movie_id")
    return with_titles.select("user_id", "place", "movie_id", "title", "support")


def support_rows(
    liked: DataFrame, listed: DataFrame, co_likes: DataFrame, catalog_size: int
) -> DataFrame:
    """For each user, return a row per liked movie and candidate `movie_id`, and per `listed_id`.

    Rows are partitioned by `user_id` and candidate `block`. The join, aggregation and exclusion
    therefore need no further shuffle, and a user with many liked movies is spread across tasks.
    """
    num_blocks = max(math.ceil(catalog_size / CANDIDATES_PER_BLOCK), 1)
    block = pmod(xxhash64("movie_id"), num_blocks).alias("block")
    all_blocks = explode(sequence(lit(0), lit(num_blocks - 1))).alias("block")
    liked_by_block = liked.select(
        "user_id", col("movie_id").alias("neighbor_id"), all_blocks
    )
    exclusions = listed.select("user_id", col("movie_id").alias("listed_id"), block)
    partitioned = repartition_by_key(
        liked_by_block.unionByName(exclusions, allowMissingColumns=True),
        "user_id",
        "block",
    )
    return lookup_join(
        partitioned, co_likes.select("*", block), ["neighbor_id", "block"], "left"
    )


def _with_top_unlisted(
    users: DataFrame, preferences: DataFrame, catalog: DataFrame, length: int
) -> DataFrame:
    """Add `side`, `place` and `movie_id` to `users` for their top and bottom unlisted movies.

    The ordering by catalog mean is the same for all users, so the catalog is ranked once. Each user
    gets the first `length` ranks on the first page, excluding their listed titles.
    """
    first_page = _first_pages(catalog)
    keys = ["user_id", "side"]
    listed = lookup_join(preferences, first_page, "title").groupBy(keys)
    user_sides = repartition_by_key(
        users.withColumn("side", explode(lit(list(TOP_AND_BOTTOM)))), *keys
    )
    user_sides = user_sides.join(
        listed.agg(collect_set("rank").alias("taken")), keys, "left"
    )

    listed_ranks = coalesce("taken", array())
    max_rank = size(listed_ranks) + length
    unlisted_ranks = F.slice(
        array_except(sequence(lit(1), max_rank), listed_ranks), 1, length
    )
    fits_page = max_rank <= MOVIES_PER_PAGE
    selected = user_sides.where(fits_page).select(
        "*", posexplode(unlisted_ranks).alias("index", "rank")
    )
    ranked = lookup_join(selected, first_page, ["side", "rank"]).withColumn(
        "place", col("index") + 1
    )
    ranked = ranked.select(*users.columns, "side", "place", "movie_id")
    if catalog.count() + length <= MOVIES_PER_PAGE:
        return ranked

    # Fall back to ranking the full catalog for users who list nearly all of the first page.
    fallback_users = materialize(user_sides.where(~fits_page).drop("taken"))
    candidates = unlisted_movies(
        semi_join(preferences, fallback_users, "user_id"), catalog
    )
    fallback_ranked = top_n_per_group(
        lookup_join(candidates, fallback_users, "user_id"),
        keys,
        _order_by_mean(),
        length,
    )
    return ranked.unionByName(fallback_ranked.select(*ranked.columns))


def _first_pages(catalog: DataFrame) -> DataFrame:
    side_dfs = (catalog.withColumn("side", lit(side)) for side in TOP_AND_BOTTOM)
    top, bottom = (
        global_top_n(df, _order_by_mean(), MOVIES_PER_PAGE, "rank") for df in side_dfs
    )
    return materialize(
        top.unionByName(bottom).select("side", "rank", "movie_id", "title")
    )


def _order_by_mean() -> list[Column]:
    mean = col("ratings_avg")
    return [when(col("side") == "top", -mean).otherwise(mean), *most_rated_first()]
