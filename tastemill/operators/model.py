"""Scoring, evaluation and persistence of a fitted matrix factorization model."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    raise_error,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tastemill.functions.vectors import dot
from tastemill.operators.joins import lookup_join
from tastemill.operators.ranking import number_rows
from tastemill.sources.store import TableStore


@dataclass(frozen=True)
class RatingModel:
    """One vector per user and movie. A pair's predicted rating is the dot product of its vectors.

    Attributes:
        users: Rows of `user_id`, `rows_count` (the number of training ratings) and `factors`.
        movies: Rows of `movie_id`, `rows_count` and `factors`.
    """

    users: DataFrame
    movies: DataFrame

    @classmethod
    def load(cls, store: TableStore) -> Self:
        """Load the most recently saved model from `store`."""
        return cls(store.read("user_factors"), store.read("movie_factors"))

    @staticmethod
    def is_saved(store: TableStore) -> bool:
        """Return whether `store` contains a model."""
        return "user_factors" in store and "movie_factors" in store

    def save(self, store: TableStore) -> Self:
        """Overwrite both factor tables in one transaction and return the reloaded model."""
        with store.transaction():
            store.replace("user_factors", self.users)
            store.replace("movie_factors", self.movies)
        return self.load(store)

    def factors(self) -> DataFrame:
        """Union users and movies into one table of `side`, `id`, `rows_count` and `factors`."""
        users, movies = (
            df.select(
                lit(side).alias("side"),
                col(f"{side}_id").alias("id"),
                "rows_count",
                "factors",
            )
            for side, df in (("user", self.users), ("movie", self.movies))
        )
        return users.unionByName(movies)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `status` and the unclamped `score` to rows with a `user_id` and a `movie_id`.

        The status is 'unknown_user', 'unknown_movie' or 'scored'; only scored rows have a score.
        """
        users = self.users.select("user_id", col("factors").alias("_user"))
        movies = self.movies.select("movie_id", col("factors").alias("_movie"))
        with_users = lookup_join(pairs, users, "user_id", "left")
        with_factors = lookup_join(with_users, movies, "movie_id", "left")
        status = (
            when(col("_user").isNull(), "unknown_user")
            .when(col("_movie").isNull(), "unknown_movie")
            .otherwise("scored")
        )
        score = dot("_user", "_movie")
        return with_factors.select(
            *pairs.columns, status.alias("status"), score.alias("score")
        )


def error_metrics(score: Column | None = None) -> list[Column]:
    """Return regression metrics for `score` (default: the `score` column) against `rating`.

    Rows with a null score count as `dropped_rows`, the others as `scored_rows`. Only scored rows
    contribute to `rating_variance`, `rmse` and `r_squared`.
    """
    score = col("score") if score is None else score
    mse = avg(F.pow(col("rating") - score, 2))
    variance = var_pop(when(score.isNotNull(), col("rating")))
    return [
        count(score).alias("scored_rows"),
        count_if(score.isNull()).alias("dropped_rows"),
        variance.alias("rating_variance"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, variance)).alias("r_squared"),
    ]


def with_dense_keys(ids: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based `dense_key` per `side`, ordered by ascending `id`."""
    numbered = number_rows(ids, ["id"], "dense_key", per=["side"])
    key = col("dense_key") - 1
    checked_key = when(key < 2**31, key).otherwise(
        raise_error("Too many ids for 32-bit keys")
    )
    return numbered.withColumn("dense_key", checked_key.cast("int"))
