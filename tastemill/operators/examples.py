"""Select the ratings used to train and test a model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tastemill.functions.ratings import is_test
from tastemill.operators.curation import curated_ratings, keep_frequent
from tastemill.settings import SplitSettings
from tastemill.sources.scratch import materialize


def rated_rows(ratings: DataFrame) -> DataFrame:
    """Return `user_id`, `movie_id` and `rating` for rows with a non-null rating."""
    return ratings.where(col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating"
    )


def catalog_examples(
    ratings: DataFrame, catalog: DataFrame, user_threshold: int
) -> DataFrame:
    """Return non-null catalog movie ratings from users with more than `user_threshold` of them."""
    return curated_ratings(rated_rows(ratings), catalog, user_threshold)


def broad_examples(
    ratings: DataFrame, movie_threshold: int, user_threshold: int
) -> DataFrame:
    """Filter non-null ratings to popular movies, then to users who are active in that subset."""
    popular_ratings = keep_frequent(rated_rows(ratings), "movie_id", movie_threshold)
    return keep_frequent(popular_ratings, "user_id", user_threshold)


def append_preferences(history: DataFrame, preferences: DataFrame) -> DataFrame:
    """Append resolved preferences without deduplicating, and tag each row with its `origin`."""
    return history.withColumn("origin", lit("history")).unionByName(
        preferences.withColumn("origin", lit("preference"))
    )


def train_test_split(
    examples: DataFrame, split: SplitSettings
) -> tuple[DataFrame, DataFrame]:
    """Materialize the examples once and return the training and test sets."""
    flagged = materialize(examples.withColumn("is_test", is_test(split)))
    is_test_row = col("is_test")
    return flagged.where(~is_test_row).drop("is_test"), flagged.where(is_test_row).drop(
        "is_test"
    )


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test sets, adding an `is_test` flag."""
    flagged_test = test.withColumn("is_test", lit(True))
    return train.withColumn("is_test", lit(False)).unionByName(flagged_test)
