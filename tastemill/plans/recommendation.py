"""End-to-end recommendation pipelines and batch recommendations for all active users."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tastemill.operators import deliveries
from tastemill.operators.examples import (
    append_preferences,
    broad_examples,
    rated_rows,
    train_test_split,
)
from tastemill.operators.factorization import fit
from tastemill.operators.joins import anti_join
from tastemill.operators.model import error_metrics
from tastemill.operators.preferences import (
    Preferences,
    load_preferences,
    resolved_ratings,
    unresolved_ratings,
    verdicts,
)
from tastemill.operators.recommend import (
    rank_unlisted_by_model,
    model_lists,
    report_lines,
)
from tastemill.operators.top_scores import TOP, TOP_AND_BOTTOM
from tastemill.plans.curation import publish_curation
from tastemill.settings import (
    ACTIVE_USER_THRESHOLD,
    DEFAULT_TOP_K,
    POPULAR_MOVIE_THRESHOLD,
    CurationRules,
    ListRules,
    ModelSettings,
    Shortlists,
    SplitSettings,
)
from tastemill.sources import csv_files
from tastemill.sources.scratch import materialize, materialize_if_large
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def recommend_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    movies_csv_dir: str | None = None,
    ratings_csv_dir: str | None = None,
    preferences: Preferences | None = None,
    list_length: int = DEFAULT_TOP_K,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Ingest CSV files, train a model, and return each user's top and bottom movies.

    The two CSV directories and `preferences` override the input tables `movie_lines`,
    `rating_lines` and `preferences`. Files with an invalid line, invalid preference lists and
    unknown or ambiguous titles are reported and skipped. Preference ratings are appended to the
    historical ratings before the train/test split, so some of them are held out for testing.

    Writes `recommendations`, `report_lines`, `metrics`, `invalid_users`, `unmatched_titles`,
    `movie_files` and `rating_files` in one transaction.
    """
    store = TableStore(spark, output_dir)
    with store.transaction():
        valid_prefs = _validate(
            store, load_preferences(spark, data_dir, preferences), list_rules
        )
        catalog = deliveries.deduplicate_movies(
            _load(store, data_dir, "movie", movies_csv_dir)
        )
        ratings = _load(store, data_dir, "rating", ratings_csv_dir)
        return _recommend(
            store, catalog, ratings, valid_prefs, list_length, split, settings
        )


def curate_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: CurationRules = CurationRules(),
    preferences: Preferences | None = None,
    list_length: int = DEFAULT_TOP_K,
    split: SplitSettings = SplitSettings(),
    settings: ModelSettings = ModelSettings(),
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Curate the raw data, then generate recommendations from the curated CSV exports.

    Commits the outputs of `curate_dataset` first, then the recommendations and reports of
    `recommend_movies`. A run interrupted between the two commits resumes from the published
    exports, provided that the input directory and the rules are unchanged.
    """
    curation_key = f"{data_dir} {rules}"
    store = TableStore(spark, output_dir)
    if store.notes.get("awaiting_recommendation") != curation_key:
        with store.transaction():
            publish_curation(
                store, *read_tables(spark, data_dir, "movies", "ratings"), rules
            )
            store.notes["awaiting_recommendation"] = curation_key

    with store.transaction():
        del store.notes["awaiting_recommendation"]
        valid_prefs = _validate(
            store, load_preferences(spark, data_dir, preferences), list_rules
        )
        catalog = csv_files.read_movies(spark, *store.folders("movies_csv"))
        ratings = csv_files.read_ratings(spark, *store.folders("ratings_csv"))
        return _recommend(
            store, catalog, ratings, valid_prefs, list_length, split, settings
        )


def recommend_for_all_raters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = DEFAULT_TOP_K,
    popularity_threshold: int = POPULAR_MOVIE_THRESHOLD,
    active_over: int = ACTIVE_USER_THRESHOLD,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Recommend each active user's top-scoring popular movies that they have no rating row for.

    Writes the `rater_recommendations` table.
    """
    ratings = read_table(spark, data_dir, "ratings")
    model = fit(broad_examples(ratings, popularity_threshold, active_over), settings)
    ranked = model_lists(model, ratings, list_length, TOP).drop("side")
    return TableStore(spark, output_dir).replace("rater_recommendations", ranked)


def approx_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = DEFAULT_TOP_K,
    popularity_threshold: int = POPULAR_MOVIE_THRESHOLD,
    active_over: int = ACTIVE_USER_THRESHOLD,
    settings: ModelSettings = ModelSettings(),
    search_settings: Shortlists = Shortlists(),
) -> DataFrame:
    """Approximate each active user's top and bottom unrated movies without scoring all pairs.

    Similar users share a candidate set, so the cost per user doesn't grow with catalog size.
    Writes the `approx_recommendations` table.
    """
    ratings = read_table(spark, data_dir, "ratings")
    model = fit(broad_examples(ratings, popularity_threshold, active_over), settings)
    ranked = model_lists(model, ratings, list_length, TOP_AND_BOTTOM, search_settings)
    return TableStore(spark, output_dir).replace("approx_recommendations", ranked)


def _validate(store: TableStore, preferences: DataFrame, rules: ListRules) -> DataFrame:
    invalid = store.replace(
        "invalid_users", verdicts(preferences, rules).where(~col("is_valid"))
    )
    return materialize_if_large(anti_join(preferences, invalid, "user_id"))


def _load(
    store: TableStore, data_dir: str, entity: str, csv_dir: str | None
) -> DataFrame:
    validated = deliveries.load_and_validate_delivery(
        store.spark, data_dir, f"{entity}_lines", csv_dir
    )
    file_stats = store.replace(f"{entity}_files", deliveries.file_tallies(validated))
    return deliveries.accepted_rows(validated, file_stats)


def _recommend(
    store: TableStore,
    catalog: DataFrame,
    ratings: DataFrame,
    valid_prefs: DataFrame,
    list_length: int,
    split: SplitSettings,
    settings: ModelSettings,
) -> DataFrame:
    """Train on the ratings and valid preferences, then write the metrics and recommendations."""
    catalog = materialize(catalog)
    store.replace("unmatched_titles", unresolved_ratings(valid_prefs, catalog))
    examples = append_preferences(
        rated_rows(ratings), resolved_ratings(valid_prefs, catalog)
    )
    train, test = train_test_split(examples, split)
    model = fit(train, settings)

    history = train.unionByName(test).where(col("origin") == "history")
    datasets = {"catalog_rows": catalog, "rating_rows": history, "train_rows": train}
    counts = (df.agg(count("*")).scalar().alias(name) for name, df in datasets.items())
    metrics = store.replace(
        "metrics", model.score(test).agg(*error_metrics()).select(*counts, "*")
    )
    log.info("Model metrics: %s", metrics.first().asDict())

    ranked = store.replace(
        "recommendations",
        rank_unlisted_by_model(model, valid_prefs, catalog, list_length),
    )
    store.replace("report_lines", report_lines(ranked))
    return ranked
