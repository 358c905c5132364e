"""Jobs that prepare training data and report cold-start coverage and baseline metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tastemill.functions.ratings import both_sides, is_test
from tastemill.operators.examples import (
    append_preferences,
    catalog_examples,
    rated_rows,
    train_test_split,
)
from tastemill.operators.joins import lookup_join
from tastemill.operators.model import error_metrics, with_dense_keys
from tastemill.operators.preferences import (
    Preferences,
    load_preferences,
    resolved_ratings,
    valid_lists,
)
from tastemill.settings import ACTIVE_USER_THRESHOLD, ListRules, SplitSettings
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table, read_tables


def training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    preferences: Preferences | None = None,
    split: SplitSettings = SplitSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
    list_rules: ListRules = ListRules(),
) -> DataFrame:
    """Union active users' ratings with valid preference lists and assign the train/test split.

    `preferences` overrides the input table of the same name. Writes `training_set`, partitioned
    by `is_test`.
    """
    ratings, catalog = read_tables(spark, data_dir, "ratings", "movie_catalog")
    valid_preferences = valid_lists(
        load_preferences(spark, data_dir, preferences), list_rules
    )
    history = catalog_examples(ratings, catalog, active_over)
    examples = append_preferences(history, resolved_ratings(valid_preferences, catalog))
    split_examples = examples.withColumn("is_test", is_test(split))
    return TableStore(spark, output_dir).replace_partitioned(
        "training_set", split_examples
    )


def encode_rating_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Map the sparse IDs in the training set to dense keys for use as matrix indices.

    Writes the 'user' and 'movie' mappings to `id_keys`.
    """
    train_df = rated_rows(read_table(spark, data_dir, "ratings")).where(~is_test(split))
    id_counts = (
        train_df.select(both_sides())
        .groupBy("side", "id")
        .agg(count("*").alias("train_rows"))
    )
    return TableStore(spark, output_dir).replace("id_keys", with_dense_keys(id_counts))


def cold_start_report(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Count uncurated test ratings by whether their user and movie appear in the training set.

    Matrix factorization can score only 'known' rows, not 'new_user', 'new_movie' or 'both_new'.
    """
    ratings = rated_rows(read_table(spark, data_dir, "ratings")).withColumn(
        "is_test", is_test(split)
    )
    # Join against the cold-start IDs, since there are far fewer of them than training IDs.
    cold_start_ids = materialize(
        ratings.select(both_sides(), "is_test")
        .groupBy("side", "id")
        .agg(bool_and("is_test").alias("is_new"))
        .where("is_new")
    )
    test_df = ratings.where("is_test")
    for side in ("user", "movie"):
        new_ids = (
            cold_start_ids.where(col("side") == side)
            .drop("side")
            .toDF(f"{side}_id", f"new_{side}")
        )
        test_df = lookup_join(test_df, new_ids, f"{side}_id", "left")
    status = (
        when(col("new_user") & col("new_movie"), "both_new")
        .when(col("new_user"), "new_user")
        .when(col("new_movie"), "new_movie")
        .otherwise("known")
    )
    all_statuses = explode(lit(["known", "new_user", "new_movie", "both_new"]))
    return (
        test_df.select(status.alias("status"), "user_id", "movie_id")
        .unionByName(
            spark.range(1).select(all_statuses.alias("status")),
            allowMissingColumns=True,
        )
        .groupBy("status")
        .agg(
            count("user_id").alias("test_rows"),
            count_distinct("user_id").alias("users_count"),
            count_distinct("movie_id").alias("movies_count"),
        )
    )


def baseline_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SplitSettings = SplitSettings(),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Evaluate baseline predictors, built from mean training ratings, on the test set.

    'both_means' predicts the movie mean plus the user mean minus the global mean.
    """
    train_df, test_df = load_train_test_split(spark, data_dir, split, active_over)
    global_mean = train_df.agg(avg("rating")).scalar()
    for side in ("user", "movie"):
        means = train_df.groupBy(f"{side}_id").agg(avg("rating").alias(f"{side}_mean"))
        test_df = lookup_join(test_df, means, f"{side}_id", "left")
    movie_mean = col("movie_mean")
    user_mean = col("user_mean")
    both_means = movie_mean + user_mean - global_mean
    predictors = {
        "movie_mean": movie_mean,
        "user_mean": user_mean,
        "both_means": both_means,
    }
    # Evaluate every predictor on the rows a model could score: those with a known user and movie.
    is_known = both_means.isNotNull()
    metric_structs = [
        struct(lit(name).alias("predictor"), *error_metrics(when(is_known, prediction)))
        for name, prediction in predictors.items()
    ]
    metrics = test_df.agg(array(*metric_structs).alias("results")).select(
        inline("results")
    )
    return metrics.drop("rating_variance")


def load_train_test_split(
    spark: SparkSession,
    data_dir: str,
    split: SplitSettings,
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Load active users' ratings of catalog movies and split them into training and test sets."""
    ratings, catalog = read_tables(spark, data_dir, "ratings", "movie_catalog")
    return train_test_split(catalog_examples(ratings, catalog, active_over), split)
