"""Jobs that process the preference lists users submit to get recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit

from tastemill.operators.preferences import (
    resolved_ratings,
    unresolved_ratings,
    valid_lists,
    verdicts,
)
from tastemill.operators.ranking import number_rows
from tastemill.operators.spelling import nearest_titles
from tastemill.settings import ListRules
from tastemill.sources.scratch import materialize
from tastemill.sources.tables import read_table, read_tables


def validate_preferences(
    spark: SparkSession, data_dir: str, *, list_rules: ListRules = ListRules()
) -> DataFrame:
    """Validate that each list has enough ratings, all in range and in valid increments."""
    return verdicts(read_table(spark, data_dir, "preferences"), list_rules)


def resolve_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve rated titles to ratings keyed by user and movie id, even for invalid lists."""
    return resolved_ratings(
        *read_tables(spark, data_dir, "preferences", "movie_catalog")
    )


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rated titles that match no catalog movie ('unknown') or several ('ambiguous')."""
    return unresolved_ratings(
        *read_tables(spark, data_dir, "preferences", "movie_catalog")
    )


def suggest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog title for each rated title missing from the catalog."""
    preferences, catalog = read_tables(spark, data_dir, "preferences", "movie_catalog")
    unmatched = materialize(
        preferences.where(col("rating").isNotNull())
        .groupBy("title")
        .agg(count("*").alias("users_count"))
        .join(catalog.select("title").distinct(), "title", "left_anti")
    )
    return unmatched.join(nearest_titles(unmatched, catalog), "title")


def assign_free_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new user an id that doesn't collide with one in the historical ratings.

    Non-conflicting ids are unchanged. Conflicting ids are remapped, in ascending order, to
    consecutive ids after the maximum across both tables.
    """
    preferences, ratings = read_tables(spark, data_dir, "preferences", "ratings")
    tagged_ids = preferences.select("user_id", lit(True).alias("is_new")).unionByName(
        ratings.select("user_id", lit(False).alias("is_new"))
    )
    users = materialize(
        tagged_ids.groupBy("user_id").agg(
            bool_or("is_new").alias("is_new"),
            bool_or(~col("is_new")).alias("was_taken"),
        )
    )
    max_id = users.agg(F.max("user_id")).first()[0]
    new_users = users.where("is_new").select("user_id", "was_taken")
    unchanged = new_users.where(~col("was_taken")).withColumn(
        "free_user_id", col("user_id")
    )
    conflicts = number_rows(new_users.where("was_taken"), ["user_id"], "number")
    remapped = conflicts.withColumn("free_user_id", col("number") + lit(max_id)).drop(
        "number"
    )
    return unchanged.unionByName(remapped)


def questionnaire_response_rates(
    spark: SparkSession, data_dir: str, *, list_rules: ListRules = ListRules()
) -> DataFrame:
    """Compute counts, response rate and mean rating per catalog title across valid lists."""
    preferences, catalog = read_tables(spark, data_dir, "preferences", "movie_catalog")
    return (
        valid_lists(preferences, list_rules)
        .groupBy("title")
        .agg(
            count("*").alias("listed_count"),
            count("rating").alias("rated_count"),
            (count("rating") / count("*")).alias("seen_share"),
            avg("rating").alias("answers_avg"),
        )
        .join(catalog.select("title").distinct(), "title", "left_semi")
    )
