"""Validate user preference lists and match them against the catalog.

A list is a user's rows of `user_id`, `title` and `rating`, where a null rating means "not seen".
Titles are always matched exactly: case, whitespace and Unicode normalization form matter.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tastemill.functions.ratings import is_off_step, out_of_range
from tastemill.operators.joins import semi_join, lookup_join
from tastemill.settings import ListRules
from tastemill.sources.scratch import materialize_if_large
from tastemill.sources.tables import SCHEMAS, read_table

# A DataFrame of preferences, or (user id, title, rating) tuples.
Preferences = DataFrame | Iterable[tuple[int, str, float | None]]


def load_preferences(
    spark: SparkSession, data_dir: str, source: Preferences | None
) -> DataFrame:
    """Return `source` as a DataFrame, or read the `preferences` table if it is None."""
    if source is None:
        return read_table(spark, data_dir, "preferences")
    if isinstance(source, DataFrame):
        return source
    rows = [
        (user, title, None if rating is None else float(rating))
        for user, title, rating in source
    ]
    return spark.createDataFrame(rows, SCHEMAS["preferences"])


def list_tallies(rules: ListRules) -> list[Column]:
    """Return the count aggregates used to validate a list. The counts are additive."""
    return [
        count("*").alias("listed_count"),
        count("rating").alias("rated_count"),
        count_if(out_of_range(rules)).alias("out_of_range_count"),
        count_if(is_off_step(rules)).alias("off_step_count"),
    ]


def validation_columns(rules: ListRules) -> list[Column]:
    """Derive `is_valid` and the first failure `reason` from the columns of `list_tallies`."""
    reason = (
        when(col("rated_count") < rules.least_rated, "too_few")
        .when(col("out_of_range_count") > 0, "out_of_range")
        .when(col("off_step_count") > 0, "bad_step")
    )
    return [reason.isNull().alias("is_valid"), reason.alias("reason")]


def verdicts(preferences: DataFrame, rules: ListRules) -> DataFrame:
    """Return each list's counts and validation result. Titles not in the catalog still count."""
    counts = preferences.groupBy("user_id").agg(*list_tallies(rules))
    return counts.select(
        "user_id", "listed_count", "rated_count", *validation_columns(rules)
    )


def valid_lists(preferences: DataFrame, rules: ListRules) -> DataFrame:
    """Keep only the rows of lists that pass validation."""
    valid_users = verdicts(preferences, rules).where("is_valid")
    return materialize_if_large(semi_join(preferences, valid_users, "user_id"))


def match_titles(preferences: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the `movie_id` of the catalog movie that uniquely matches each row's title.

    Without a unique match, the id is null and `reason` is 'unknown' or 'ambiguous'.
    """
    unique_id = when(count("*") == 1, F.min("movie_id"))
    titles = catalog.groupBy("title").agg(
        count("*").alias("_movies"), unique_id.alias("movie_id")
    )
    reason = when(col("_movies").isNull(), "unknown").when(
        col("_movies") > 1, "ambiguous"
    )
    matched = lookup_join(preferences, titles, "title", "left")
    return matched.select(*preferences.columns, "movie_id", reason.alias("reason"))


def resolved_ratings(preferences: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `user_id`, `movie_id` and `rating` for rated titles that match exactly one movie."""
    matched = match_titles(preferences.where(col("rating").isNotNull()), catalog)
    return matched.where(col("movie_id").isNotNull()).select(
        "user_id", "movie_id", "rating"
    )


def unresolved_ratings(preferences: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rated titles that `resolved_ratings` skips, each with its `reason`."""
    matched = match_titles(preferences.where(col("rating").isNotNull()), catalog)
    return matched.where(col("movie_id").isNull()).drop("movie_id")


def listed_movies(preferences: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair each `user_id` with every catalog `movie_id` whose title they list, seen or not."""
    titles = catalog.select("title", "movie_id")
    return lookup_join(preferences, titles, "title").select("user_id", "movie_id")
