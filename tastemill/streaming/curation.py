"""Streaming jobs that incrementally update the curation results as ratings arrive.

Late rows, duplicates and rows with null timestamps are all counted, so there is no watermark and
the results don't depend on row order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    try_element_at,
)

from tastemill.functions.ratings import (
    additive_totals,
    mean_of_totals,
    most_rated_first,
)
from tastemill.operators.curation import pick_top_movies
from tastemill.operators.joins import anti_join, semi_join
from tastemill.operators.ranking import global_top_n, top_n_per_group
from tastemill.operators.tallies import add_to_tallies
from tastemill.settings import ACTIVE_USER_THRESHOLD, CurationRules, StreamSettings
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table, stream_table
from tastemill.streaming.runner import run_stream

# Number of batches between compactions of `held_ratings`, which remove already released rows.
BATCHES_PER_SWEEP = 16


def stream_top_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: CurationRules = CurationRules(),
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Overwrite `top_movies` with the most-rated eligible movies after each batch of ratings."""
    store = TableStore(spark, output_dir)

    def process_batch(updated_totals: DataFrame) -> None:
        updated_stats = updated_totals.select(
            "movie_id", "ratings_count", mean_of_totals()
        )
        store.upsert("movie_stats", updated_stats, ["movie_id"])
        stats = store.read("movie_stats")
        top_movies = pick_top_movies(
            read_table(spark, data_dir, "movies"), stats, rules
        ).drop("genres")
        store.replace(
            "top_movies",
            global_top_n(top_movies, most_rated_first(), rules.catalog_size),
        )

    ratings = stream_table(spark, data_dir, "ratings", pace.files_per_batch)
    totals = ratings.groupBy("movie_id").agg(*additive_totals())
    run_stream("top_movies", totals, store, process_batch, pace)
    return store.read("top_movies")


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    active_over: int = ACTIVE_USER_THRESHOLD,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert users with more than `active_over` ratings of catalog movies into `active_users`.

    `qualified_at` is the timestamp of the rating that crossed the threshold. Late data can move it
    earlier, so `user_tallies` retains each user's earliest `active_over + 1` timestamps.
    """
    store = TableStore(spark, output_dir)
    min_ratings = active_over + 1

    def process_batch(batch_df: DataFrame) -> None:
        catalog_ratings = semi_join(
            batch_df, read_table(spark, data_dir, "movie_catalog"), "movie_id"
        )
        timestamps = catalog_ratings.where(col("rated_at").isNotNull()).select(
            "user_id", "rated_at"
        )
        earliest_by_user = top_n_per_group(
            timestamps, ["user_id"], ["rated_at"], min_ratings
        ).groupBy("user_id")
        earliest_times = earliest_by_user.agg(
            sort_array(collect_list("rated_at")).alias("times")
        )
        batch_aggs = (
            catalog_ratings.groupBy("user_id")
            .agg(*additive_totals())
            .join(earliest_times, "user_id", "left")
        )

        merged_times = F.slice(
            sort_array(flatten(collect_list("times"))), 1, min_ratings
        )
        updated_aggs = add_to_tallies(
            store, "user_tallies", batch_aggs, "user_id", times=merged_times
        )
        active_users = updated_aggs.where(col("ratings_count") >= min_ratings).select(
            "user_id",
            "ratings_count",
            mean_of_totals(),
            try_element_at("times", lit(min_ratings)).alias("qualified_at"),
        )
        store.upsert("active_users", active_users, ["user_id"])

    ratings = stream_table(spark, data_dir, "ratings", pace.files_per_batch)
    run_stream("active_users", ratings, store, process_batch, pace)
    return store.read("active_users")


def stream_curated_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    active_over: int = ACTIVE_USER_THRESHOLD,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append active users' ratings of catalog movies to `curated_ratings`.

    A user is active once they have more than `active_over` such ratings. Until then, their rows are
    buffered in `held_ratings`, and are copied once, in the batch where they cross the threshold.
    """
    store = TableStore(spark, output_dir)

    def process_batch(batch_df: DataFrame) -> None:
        catalog_ratings = semi_join(
            batch_df, read_table(spark, data_dir, "movie_catalog"), "movie_id"
        )
        batch_counts = catalog_ratings.groupBy("user_id").count()
        is_active = col("count") > active_over
        previously_active = store.read_or_empty("user_counts", batch_counts).where(
            is_active
        )
        active_users = add_to_tallies(
            store, "user_counts", batch_counts, "user_id"
        ).where(is_active)

        newly_active = anti_join(active_users, previously_active, "user_id")
        released_ratings = semi_join(
            store.read_or_empty("held_ratings", catalog_ratings),
            newly_active,
            "user_id",
        )
        active_user_ratings = semi_join(catalog_ratings, active_users, "user_id")
        store.append(
            "curated_ratings", active_user_ratings.unionByName(released_ratings)
        )
        store.append(
            "held_ratings", anti_join(catalog_ratings, active_users, "user_id")
        )

        if len(store.folders("held_ratings")) > BATCHES_PER_SWEEP:
            all_active_users = store.read("user_counts").where(is_active)
            pending_ratings = anti_join(
                store.read("held_ratings"), all_active_users, "user_id"
            )
            store.replace("held_ratings", pending_ratings)

    ratings = stream_table(spark, data_dir, "ratings", pace.files_per_batch)
    run_stream("curated_ratings", ratings, store, process_batch, pace)
    return store.read("curated_ratings")
