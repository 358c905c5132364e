"""Filter a rating history to popular movies and the active users who rated them."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tastemill.functions.genres import passes_genre_rule
from tastemill.functions.ratings import count_and_mean, most_rated_first
from tastemill.functions.titles import release_year
from tastemill.operators.joins import semi_join, lookup_join
from tastemill.settings import CurationRules
from tastemill.sources.scratch import materialize, materialize_if_large


def with_release_year(movies: DataFrame, exempt_ids: Collection[int] = ()) -> DataFrame:
    """Set `movie_year` to the year parsed from the title, except for movies in `exempt_ids`."""
    year = release_year(col("title"), col("movie_year"))
    if exempt_ids:
        year = when(col("movie_id").isin(*exempt_ids), col("movie_year")).otherwise(
            year
        )
    return movies.withColumn("movie_year", year)


def filter_released_after(
    movies: DataFrame, year: int, exempt_ids: Collection[int] = ()
) -> DataFrame:
    """Return the movies released after `year`, dropping those with a null year."""
    return with_release_year(movies, exempt_ids).where(col("movie_year") > year)


def rating_stats(ratings: DataFrame, key: str) -> DataFrame:
    """Compute `ratings_count` and `ratings_avg` per `key` (`movie_id` or `user_id`)."""
    return ratings.groupBy(key).agg(*count_and_mean())


def pick_top_movies(
    movies: DataFrame, stats: DataFrame, rules: CurationRules
) -> DataFrame:
    """Select the most-rated eligible movies, given the `rating_stats` of all rated movies."""
    recent = filter_released_after(movies, rules.after_year, rules.exempt_ids)
    eligible = recent.where(passes_genre_rule(col("genres"), rules))
    return (
        eligible.join(stats, "movie_id")
        .select("movie_id", "title", "genres", "ratings_count", "ratings_avg")
        .orderBy(*most_rated_first())
        .limit(rules.catalog_size)
    )


def frequent_ids(ratings: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the `rating_stats` of users or movies with more than `threshold` rows."""
    return rating_stats(ratings, key).where(col("ratings_count") > threshold)


def keep_frequent(ratings: DataFrame, key: str, threshold: int) -> DataFrame:
    """Filter ratings to users or movies with more than `threshold` rows."""
    frequent = materialize_if_large(
        ratings.groupBy(key).count().where(col("count") > threshold)
    )
    return semi_join(ratings, frequent, key, counts=frequent)


def curated_ratings(
    ratings: DataFrame, catalog: DataFrame, user_threshold: int
) -> DataFrame:
    """Return ratings of catalog movies from users with more than `user_threshold` such rows."""
    return keep_frequent(
        semi_join(ratings, catalog, "movie_id"), "user_id", user_threshold
    )


def refresh_stats(existing: DataFrame, ratings: DataFrame, key: str) -> DataFrame:
    """Recompute the stored count and mean for the ids present in `ratings`.

    Other rows keep their existing stats, and `refreshed` flags the recomputed ones. A recomputed
    mean overwrites the stored value even when it is null.
    """
    stat_cols = ("ratings_count", "ratings_avg")
    recomputed = rating_stats(ratings, key).select(
        key, struct(*stat_cols).alias("_fresh")
    )
    latest_stats = coalesce("_fresh", struct(*stat_cols))
    return (
        existing.join(recomputed, key, "left")
        .withColumns({name: latest_stats[name] for name in stat_cols})
        .withColumn("refreshed", col("_fresh").isNotNull())
        .drop("_fresh")
    )


def curated_differences(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Diff two curated snapshots of `top_movies`, `top_users` and `top_ratings`.

    Assumes one rating per user-movie pair. Returns `status`, `cause`, `old_rating` and `new_rating`
    for each pair that differs.
    """
    join_keys = ["user_id", "movie_id"]
    before = col("old")
    after = col("new")
    old_ratings, new_ratings = (
        tables["top_ratings"].select(*join_keys, struct("rating").alias(name))
        for name, tables in (("old", old), ("new", new))
    )
    diff = old_ratings.join(new_ratings, join_keys, "full").where(
        ~before.eqNullSafe(after)
    )
    diff = materialize(diff)
    for entity in ("movie", "user"):
        key, name = f"{entity}_id", f"top_{entity}s"
        id_counts = (
            old[name].select(key).union(new[name].select(key)).groupBy(key).count()
        )
        unmatched_ids = id_counts.where(col("count") == 1).select(
            key, lit(entity).alias(entity)
        )
        diff = lookup_join(diff, unmatched_ids, key, "left")
    status = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return diff.select(
        *join_keys,
        status.alias("status"),
        coalesce("movie", "user", lit("rating")).alias("cause"),
        before["rating"].alias("old_rating"),
        after["rating"].alias("new_rating"),
    )
