"""Generate ranked movie recommendations from a model and format rankings for display."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from tastemill.functions.report_lines import HEADING_LINE, format_movie_line
from tastemill.operators.joins import semi_join, lookup_join
from tastemill.operators.model import RatingModel
from tastemill.operators.preferences import listed_movies
from tastemill.operators.shortlists import shortlisted_scores
from tastemill.operators.top_scores import TOP_AND_BOTTOM, top_scores
from tastemill.settings import Shortlists
from tastemill.sources.scratch import materialize


def model_lists(
    model: RatingModel,
    excluded: DataFrame,
    length: int,
    sides: Sequence[str],
    approx_settings: Shortlists | None = None,
) -> DataFrame:
    """Return `user_id`, `side`, `place`, `movie_id` and `score` of top or bottom movies per user.

    The (`user_id`, `movie_id`) pairs in `excluded` are omitted. Ties are broken by higher
    `ratings_count`, if the model's movies have that column, and then by lower id. Results are
    exact unless `approx_settings` is given.
    """
    priority = (
        col("ratings_count") if "ratings_count" in model.movies.columns else lit(0)
    )
    query_id = col("user_id").alias("query_id")
    target_id = col("movie_id").alias("target_id")
    queries = model.users.select(query_id, "factors")
    targets = model.movies.select(target_id, "factors", priority.alias("priority"))
    excluded = excluded.select(query_id, target_id)
    if approx_settings is None:
        ranked = top_scores(queries, targets, excluded, length, sides)
    else:
        ranked = shortlisted_scores(
            queries, targets, excluded, length, sides, approx_settings
        )
    return ranked.withColumnsRenamed({"query_id": "user_id", "target_id": "movie_id"})


def rank_unlisted_by_model(
    model: RatingModel, preferences: DataFrame, catalog: DataFrame, length: int
) -> DataFrame:
    """Return the highest- and lowest-scoring catalog movies for each user with a preference list.

    Excludes titles already on the user's list, as well as users and movies without a vector.
    """
    filtered_model = RatingModel(
        semi_join(model.users, preferences.select("user_id").distinct(), "user_id"),
        materialize(
            model.movies.join(catalog.select("movie_id", "ratings_count"), "movie_id")
        ),
    )
    ranked = model_lists(
        filtered_model, listed_movies(preferences, catalog), length, TOP_AND_BOTTOM
    )
    return with_catalog_figures(ranked, catalog, col("score"))


def with_catalog_figures(
    ranked: DataFrame, catalog: DataFrame, score: Column
) -> DataFrame:
    """Add titles and rating statistics to ranked movies. `score` may reference those columns."""
    catalog_stats = catalog.select("movie_id", "title", "ratings_count", "ratings_avg")
    enriched = lookup_join(ranked, catalog_stats, "movie_id").withColumn("score", score)
    return enriched.select(
        "user_id",
        "side",
        "place",
        "movie_id",
        "title",
        "score",
        "ratings_count",
        "ratings_avg",
    )


def report_lines(ranked: DataFrame) -> DataFrame:
    """Render ranked scores as `user_id`, `side`, `place` and a fixed-width `line`.

    Each list gets a header at place 0. A user's lines are contiguous and sorted for display, with
    the top list first, so they can be written without further sorting.
    """
    headers = ranked.select("user_id", "side").distinct()
    headers = headers.withColumns({"place": lit(0), "line": lit(HEADING_LINE)})
    lines = ranked.select("user_id", "side", "place", format_movie_line().alias("line"))
    partitioned = lines.unionByName(headers).repartition("user_id")
    return partitioned.sortWithinPartitions("user_id", desc("side"), "place")
