"""Streaming jobs for scoring with the rating model and retraining it incrementally."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemill.operators.changes import (
    RATING_KEY,
    latest_versions,
    merge_rating_updates,
)
from tastemill.operators.curation import keep_frequent
from tastemill.operators.examples import rated_rows, train_test_split
from tastemill.operators.factorization import fit
from tastemill.operators.joins import semi_join
from tastemill.operators.model import RatingModel, error_metrics
from tastemill.plans.training_data import load_train_test_split
from tastemill.settings import (
    ACTIVE_USER_THRESHOLD,
    ModelSettings,
    StreamSettings,
    SplitSettings,
)
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_tables, stream_table
from tastemill.streaming.runner import run_stream


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    pace: StreamSettings = StreamSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Score each request exactly once and append the result to `answers`.

    Uses the model saved in `output_dir`, training one before the stream starts if none exists.
    A restarted stream therefore reuses the same model.
    """
    store = TableStore(spark, output_dir)
    if not RatingModel.is_saved(store):
        fit(
            load_train_test_split(spark, data_dir, split, active_over)[0], settings
        ).save(store)
    model = RatingModel.load(store)

    def process_batch(batch_df: DataFrame) -> None:
        store.append("answers", model.score(batch_df.drop("requested_at")))

    requests = stream_table(spark, data_dir, "score_requests", pace.files_per_batch)
    run_stream("score_requests", requests, store, process_batch, pace)
    return store.read("answers")


def stream_refresh_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh_share: float = 0.01,
    refresh_iterations: int = 5,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    pace: StreamSettings = StreamSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Publish a new model version whenever enough rating changes have accumulated.

    Version 1 is trained from scratch on the latest historical ratings of catalog movies. Changes
    are merged into those ratings as they arrive. Once they reach `refresh_share` of the previous
    version's training row count, the next version is warm-started from its factors and trained for
    `refresh_iterations` iterations.

    Returns the `model_versions` table, with one row per version holding the number of changes
    applied and the errors on that version's test set. `RatingModel.load` reads the latest version.
    """
    ratings, catalog = read_tables(spark, data_dir, "ratings", "movie_catalog")
    store = TableStore(spark, output_dir)
    if "model_versions" not in store:
        with store.transaction():
            history = semi_join(ratings, catalog, "movie_id")
            store.replace("catalog_ratings", latest_versions(history), RATING_KEY)
            store.notes.update(model_version=0, pending_changes=0)
            _publish_version(store, split, settings, active_over, start=None)

    def process_batch(batch_df: DataFrame) -> None:
        catalog_rating_updates = semi_join(batch_df, catalog, "movie_id")
        changes = merge_rating_updates(store, "catalog_ratings", catalog_rating_updates)
        store.notes["pending_changes"] += changes.count()
        if store.notes["pending_changes"] >= max(
            refresh_share * store.notes["train_rows"], 1
        ):
            warm_start_settings = replace(settings, iterations=refresh_iterations)
            _publish_version(
                store,
                split,
                warm_start_settings,
                active_over,
                start=RatingModel.load(store),
            )

    updates = stream_table(spark, data_dir, "rating_updates", pace.files_per_batch)
    run_stream("refresh_model", updates, store, process_batch, pace)
    return store.read("model_versions")


def _publish_version(
    store: TableStore,
    split: SplitSettings,
    settings: ModelSettings,
    active_over: int,
    start: RatingModel | None,
) -> None:
    examples = keep_frequent(
        rated_rows(store.read("catalog_ratings")), "user_id", active_over
    )
    train_df, test_df = train_test_split(examples, split)
    model = fit(train_df, settings, start).save(store)
    metadata = {
        "model_version": store.notes["model_version"] + 1,
        "changes_count": store.notes["pending_changes"],
        "train_rows": train_df.count(),
    }
    metadata_columns = (
        lit(value).cast("long").alias(name) for name, value in metadata.items()
    )
    store.append(
        "model_versions", model.score(test_df).agg(*metadata_columns, *error_metrics())
    )
    store.notes.update(metadata, pending_changes=0)
