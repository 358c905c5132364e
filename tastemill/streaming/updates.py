"""Streaming jobs over the rating change feed.

Changes must be applied even if they arrive years late, so there is no watermark and Spark's state
is unbounded. It is kept off-heap in RocksDB, unless the session configures another state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    lit,
    make_dt_interval,
)

from tastemill.functions.ratings import additive_totals, mean_of_totals
from tastemill.operators.changes import RATING_KEY, latest_versions
from tastemill.operators.tallies import add_to_tallies
from tastemill.settings import StreamSettings
from tastemill.sources.store import TableStore
from tastemill.sources.tables import stream_table
from tastemill.streaming.runner import run_stream


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late data, duplicates and deletes.

    Each batch inserts, updates or deletes only the affected keys in `latest_ratings`.
    """
    store = TableStore(spark, output_dir)

    def process_batch(batch_df: DataFrame) -> None:
        store.upsert("latest_ratings", batch_df, RATING_KEY, deleted="rating IS NULL")

    latest_ratings = latest_versions(
        stream_table(spark, data_dir, "rating_updates", pace.files_per_batch)
    )
    run_stream(
        "latest_ratings",
        latest_ratings,
        store,
        process_batch,
        pace,
        has_growing_state=True,
    )
    return store.read("latest_ratings")


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after_hours: int = 24,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain update, withdrawal and late-arrival counts and mean rating per movie in `daily_activity`.

    Redelivered updates are deduplicated. Late updates are attributed to their event date.
    """
    store = TableStore(spark, output_dir)
    key_columns = ["rated_on", "movie_id"]
    late_cutoff = col("rated_at") + make_dt_interval(hours=lit(late_after_hours))

    def process_batch(batch_df: DataFrame) -> None:
        by_date_and_movie = batch_df.groupBy(
            col("rated_at").cast("date").alias("rated_on"), "movie_id"
        )
        late_count = count_if(col("received_at") > late_cutoff).alias("late_count")
        batch_aggs = by_date_and_movie.agg(*additive_totals(), late_count)
        activity = add_to_tallies(
            store, "daily_tallies", batch_aggs, *key_columns
        ).select(
            *key_columns,
            col("ratings_count").alias("updates_count"),
            (col("ratings_count") - col("rated_count")).alias("withdrawn_count"),
            "late_count",
            mean_of_totals(),
        )
        store.upsert("daily_activity", activity, key_columns)

    unique_updates = _first_deliveries(
        stream_table(spark, data_dir, "rating_updates", pace.files_per_batch)
    )
    run_stream(
        "daily_activity",
        unique_updates,
        store,
        process_batch,
        pace,
        has_growing_state=True,
    )
    return store.read("daily_activity")


def _first_deliveries(updates: DataFrame) -> DataFrame:
    """Emit each distinct update once, in the first batch that contains it.

    Streaming `dropDuplicates` would shuffle every duplicate, whereas an aggregation combines them
    map-side. In a stream, `current_timestamp` is the batch timestamp and is stable across replays.
    """
    timestamped_updates = updates.withColumn("batch", current_timestamp())
    flagged_updates = timestamped_updates.groupBy(updates.columns).agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    )
    return flagged_updates.where("is_new").drop("is_new")
