"""Streaming jobs that validate delivered files and preference lists during ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from tastemill.operators import deliveries
from tastemill.operators.preferences import (
    list_tallies,
    match_titles,
    unresolved_ratings,
    validation_columns,
)
from tastemill.operators.tallies import add_to_tallies
from tastemill.settings import ListRules, StreamSettings
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table, stream_table
from tastemill.streaming.runner import run_stream


def stream_load_rating_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Load rating lines as they arrive and return per-file statistics.

    A file may still be incomplete, so each line is validated independently. Valid lines are
    appended to `delivered_ratings` and invalid lines to `bad_rating_lines`.
    """
    store = TableStore(spark, output_dir)

    def process_batch(batch_df: DataFrame) -> None:
        validated_lines = materialize(
            deliveries.check_lines(batch_df, deliveries.RATING_LAYOUT)
        )
        store.append("delivered_ratings", deliveries.good_lines(validated_lines))
        store.append("bad_rating_lines", deliveries.bad_lines(validated_lines))
        batch_aggs = deliveries.file_tallies(validated_lines, "rating")
        first_bad_line_no = F.min("first_bad_line_no")
        add_to_tallies(
            store,
            "file_tallies",
            batch_aggs,
            "file_name",
            first_bad_line_no=first_bad_line_no,
        )

    lines = stream_table(spark, data_dir, "rating_lines", pace.files_per_batch)
    run_stream("rating_lines", lines, store, process_batch, pace)
    avg_rating = try_divide("rating_sum", "good_count")
    return (
        store.read("file_tallies")
        .withColumn("ratings_avg", avg_rating)
        .drop("rating_sum")
    )


def stream_preference_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = StreamSettings(),
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Upsert each preference list's validation result into `verdicts`; later rows can change it.

    Rated titles without a unique catalog match are appended to `unmatched_titles`.
    """
    store = TableStore(spark, output_dir)

    def process_batch(batch_df: DataFrame) -> None:
        catalog = read_table(spark, data_dir, "movie_catalog")
        store.append("unmatched_titles", unresolved_ratings(batch_df, catalog))
        is_resolved = col("rating").isNotNull() & col("movie_id").isNotNull()
        batch_aggs = (
            match_titles(batch_df, catalog)
            .groupBy("user_id")
            .agg(
                *list_tallies(list_rules), count_if(is_resolved).alias("resolved_count")
            )
        )
        updated_aggs = add_to_tallies(store, "list_tallies", batch_aggs, "user_id")
        validation_results = updated_aggs.select(
            "user_id", "rated_count", "resolved_count", *validation_columns(list_rules)
        )
        store.upsert("verdicts", validation_results, ["user_id"])

    preferences = stream_table(spark, data_dir, "preferences", pace.files_per_batch)
    run_stream("preferences", preferences, store, process_batch, pace)
    return store.read("verdicts")
