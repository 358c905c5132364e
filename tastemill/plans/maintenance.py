"""Jobs that merge changes into stored tables.

The first run with an `output_dir` copies the source table there; later runs only merge. Merges are
idempotent, so an interrupted job can safely be rerun.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tastemill.functions.ratings import additive_totals, mean_of_totals, sum_or_zero
from tastemill.functions.times import timestamp_ntz_literal
from tastemill.operators.changes import (
    RATING_KEY,
    VALUE_KEY,
    changed_movies,
    changes_in_counts,
    latest_versions,
    live_ratings,
    merge_rating_updates,
    rating_value_columns,
    unchanged_movies,
)
from tastemill.operators.curation import curated_differences
from tastemill.operators.joins import anti_join, lookup_join
from tastemill.operators.tallies import add_to_tallies
from tastemill.plans.curation import publish_curation
from tastemill.settings import CurationRules
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_tables


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge rating inserts, updates and deletes, keeping one rating per user-movie pair.

    Keeps the latest record by `rated_at`. Maintains the table `rating_versions` and returns its
    non-deleted rows.
    """
    ratings, updates = read_tables(spark, data_dir, "ratings", "rating_updates")
    store = TableStore(spark, output_dir)
    store.read_or_create(
        "rating_versions", lambda: latest_versions(ratings), RATING_KEY
    )
    merge_rating_updates(store, "rating_versions", updates)
    return live_ratings(store.read("rating_versions"))


def upsert_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and new releases into `merged_movies`, deriving their release years.

    `status` indicates whether a movie was 'kept', 'updated' or 'inserted' since the initial load.
    """
    movies, updates = read_tables(spark, data_dir, "movies", "movie_updates")
    store = TableStore(spark, output_dir)
    existing_movies = store.read_or_create(
        "merged_movies", lambda: unchanged_movies(movies)
    )
    store.upsert(
        "merged_movies", changed_movies(existing_movies, updates), ["movie_id"]
    )
    return store.read("merged_movies").drop("version")


def maintain_movie_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Incrementally maintain the count and mean of each movie's current ratings.

    Updates are applied in arrival order, in `batches` of roughly equal size. Each batch commits its
    changes to `rating_versions` and the resulting deltas to `value_counts` atomically, so no batch
    is double-counted. `value_counts` counts each movie's ratings by value, so correcting an extreme
    rating leaves no floating-point error behind. `count_before` is the count before any update.
    """
    ratings, updates = read_tables(spark, data_dir, "ratings", "rating_updates")
    store = TableStore(spark, output_dir)
    if "value_counts" not in store:
        versions = store.read_or_create(
            "rating_versions", lambda: latest_versions(ratings), RATING_KEY
        )
        count_aggs = (
            count("*").alias(name) for name in ("ratings_count", "count_before")
        )
        store.replace(
            "value_counts",
            live_ratings(versions).groupBy(rating_value_columns()).agg(*count_aggs),
        )

    for batch in _split_by_arrival_order(updates, batches):
        with store.transaction():
            deltas = changes_in_counts(
                merge_rating_updates(store, "rating_versions", batch)
            )
            deltas = deltas.withColumn("count_before", lit(0).cast("long"))
            add_to_tallies(store, "value_counts", deltas, *VALUE_KEY)

    rated_count = when(col("is_rated"), col("ratings_count"))
    avg_rating = try_divide(
        F.sum(rated_count * col("rating")), F.sum(rated_count)
    ).alias("ratings_avg")
    totals = (F.sum(name).alias(name) for name in ("count_before", "ratings_count"))
    return store.read("value_counts").groupBy("movie_id").agg(*totals, avg_rating)


def refresh_curated_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Refresh the curated dataset from the movie and rating feeds and return the ratings diff.

    The first run starts by publishing the `curate_dataset` outputs from the latest rating per
    user-movie pair. Every run then merges the updates and republishes those outputs atomically with
    `curated_changes`, where a pair's `status` is 'added', 'removed' or 'changed'. Its `cause` is
    'movie' if the movie entered or left the selection, else 'user' if the user did, else 'rating'.
    """
    table_names = ("movies", "ratings", "movie_updates", "rating_updates")
    movies, ratings, movie_updates, rating_updates = read_tables(
        spark, data_dir, *table_names
    )
    store = TableStore(spark, output_dir)

    def rebuild_curated_tables() -> None:
        merged_movies = store.read("merged_movies").select(movies.columns)
        current_ratings = live_ratings(store.read("rating_versions")).select(
            ratings.columns
        )
        publish_curation(store, merged_movies, current_ratings, rules)

    def read_curated_tables() -> dict[str, DataFrame]:
        return {
            name: store.read(name)
            for name in ("top_movies", "top_users", "top_ratings")
        }

    if "rating_versions" not in store:
        with store.transaction():
            store.replace("merged_movies", unchanged_movies(movies))
            store.replace("rating_versions", latest_versions(ratings), RATING_KEY)
            rebuild_curated_tables()

    previous_tables = read_curated_tables()
    with store.transaction():
        updated_movies = changed_movies(
            store.read("merged_movies"), movie_updates, rules.exempt_ids
        )
        store.upsert("merged_movies", updated_movies, ["movie_id"])
        merge_rating_updates(store, "rating_versions", rating_updates)
        rebuild_curated_tables()
        return store.replace(
            "curated_changes",
            curated_differences(previous_tables, read_curated_tables()),
        )


def merge_duplicate_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate movies by title, merging each group of duplicates into its lowest id.

    Titles must match exactly, and null or empty titles are never merged. No rating is dropped.
    Atomically publishes the deduplicated `movies`, all `ratings` remapped to the surviving ids, and
    `merged_ids`, which maps each merged id to its surviving id. Returns the deduplicated movies
    with updated statistics.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    movies_by_title = movies.where(col("title") != "").groupBy("title")
    title_groups = movies_by_title.agg(
        F.min("movie_id").alias("survivor_id"), count("*").alias("count")
    )
    duplicate_titles = materialize(title_groups.where(col("count") > 1))
    id_mapping = lookup_join(
        movies, duplicate_titles, "title", counts=duplicate_titles
    ).select("movie_id", "survivor_id")
    movie_totals = materialize(ratings.groupBy("movie_id").agg(*additive_totals()))
    movie_counts = movie_totals.withColumnRenamed("ratings_count", "count")

    canonical_id = coalesce("survivor_id", "movie_id")
    is_merged = col("survivor_id").isNotNull()
    store = TableStore(spark, output_dir)
    with store.transaction():
        merged_ids = store.replace(
            "merged_ids", id_mapping.where("movie_id != survivor_id")
        )
        deduplicated_movies = store.replace(
            "movies", anti_join(movies, merged_ids, "movie_id")
        )
        mapped_ratings = lookup_join(
            ratings, merged_ids, "movie_id", "left", movie_counts
        )
        store.replace(
            "ratings",
            mapped_ratings.withColumn("movie_id", canonical_id).select(ratings.columns),
        )

    merged_stats = (
        movie_totals.join(merged_ids, "movie_id", "full")
        .groupBy(canonical_id.alias("movie_id"))
        .agg(
            count_if(is_merged).alias("merged_count"),
            sum_or_zero(when(is_merged, col("ratings_count"))).alias("moved_count"),
            *(
                F.sum(name).alias(name)
                for name in movie_totals.drop("movie_id").columns
            ),
        )
    )
    count_cols = ["merged_count", "ratings_count", "moved_count"]
    movies_with_stats = deduplicated_movies.join(
        merged_stats, "movie_id", "left"
    ).fillna(0, count_cols)
    return movies_with_stats.select(
        "movie_id", "title", "genres", *count_cols, mean_of_totals()
    )


def _split_by_arrival_order(updates: DataFrame, batches: int) -> Iterator[DataFrame]:
    probabilities = [batch_number / batches for batch_number in range(1, batches + 1)]
    cutoffs = (
        updates.agg(percentile_approx("received_at", probabilities)).first()[0] or []
    )
    received_at = col("received_at")
    cutoff_filters = [
        lit(False),
        *(received_at <= timestamp_ntz_literal(cutoff) for cutoff in cutoffs[:-1]),
        lit(True),
    ]
    for previous_filter, current_filter in pairwise(cutoff_filters):
        yield updates.where(current_filter & ~previous_filter)
