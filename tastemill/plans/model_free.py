"""Model-free recommendation jobs. Only users with valid preference lists get recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tastemill.operators.audiences import shared_audiences
from tastemill.operators.catalog_lists import (
    rank_unlisted_by_mean,
    rank_unlisted_by_support,
    unlisted_movies,
)
from tastemill.operators.joins import lookup_join
from tastemill.operators.preferences import valid_lists
from tastemill.operators.ranking import top_n_per_group
from tastemill.operators.recommend import report_lines
from tastemill.settings import MIN_LIKED_RATING, DEFAULT_TOP_K, ListRules
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_tables


def recommendation_candidates(
    spark: SparkSession, data_dir: str, *, list_rules: ListRules = ListRules()
) -> DataFrame:
    """Pair each user with every catalog movie, excluding those they listed, rated or not."""
    preferences, catalog = read_tables(spark, data_dir, "preferences", "movie_catalog")
    valid_prefs = valid_lists(preferences, list_rules)
    return unlisted_movies(valid_prefs, catalog.select("movie_id", "title"))


def baseline_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    list_length: int = DEFAULT_TOP_K,
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Return each user's top and bottom unlisted movies, scored by mean rating plus user bias."""
    preferences, catalog = read_tables(spark, data_dir, "preferences", "movie_catalog")
    return rank_unlisted_by_mean(
        valid_lists(preferences, list_rules), catalog, list_length
    )


def recommendation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ranked: DataFrame | None = None,
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Write top and bottom movies to `report_lines` as fixed-width lines in display order.

    `ranked` is any DataFrame with the schema of `baseline_recommendations`, which is the default.
    """
    if ranked is None:
        ranked = materialize(
            baseline_recommendations(spark, data_dir, list_rules=list_rules)
        )
    return TableStore(spark, output_dir).replace("report_lines", report_lines(ranked))


def co_rated_movies(
    spark: SparkSession, data_dir: str, *, list_length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find each catalog movie's nearest neighbors by Jaccard similarity of their sets of raters.

    `overlap` is the number of users who rated both, divided by the number who rated either.
    """
    cooccurrence = shared_audiences(
        *read_tables(spark, data_dir, "ratings", "movie_catalog")
    )
    is_self_pair = col("movie_id") == col("neighbor_id")
    intersection_size = col("shared_users")
    pairs = cooccurrence.where(~is_self_pair)
    for key, size_col in (
        ("movie_id", "audience"),
        ("neighbor_id", "neighbor_audience"),
    ):
        pairs = lookup_join(
            pairs,
            cooccurrence.where(is_self_pair).select(
                key, intersection_size.alias(size_col)
            ),
            key,
        )
    union_size = col("audience") + col("neighbor_audience") - intersection_size
    pairs = pairs.withColumn("overlap", intersection_size / union_size)
    neighbors = top_n_per_group(
        pairs, ["movie_id"], [desc("overlap"), "neighbor_id"], list_length
    )
    return neighbors.select(
        "movie_id", "place", "neighbor_id", "shared_users", "overlap"
    )


def co_liked_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    list_length: int = DEFAULT_TOP_K,
    liked_from: float = MIN_LIKED_RATING,
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Recommend unlisted catalog movies by co-occurrence with each user's liked movies.

    A candidate's `support` is the number of users who like both it and one of the user's liked
    movies, summed over those liked movies.
    """
    table_names = ("ratings", "preferences", "movie_catalog")
    ratings, preferences, catalog = read_tables(spark, data_dir, *table_names)
    co_likes = shared_audiences(ratings.where(col("rating") >= liked_from), catalog)
    valid_prefs = valid_lists(preferences, list_rules)
    return rank_unlisted_by_support(
        valid_prefs, catalog, co_likes, liked_from, list_length
    )
