"""Column expressions for a ratings table with `user_id`, `movie_id` and `rating` columns."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    md5,
    rint,
    struct,
    try_divide,
)

from tastemill.settings import RatingScale, SplitSettings


def out_of_range(scale: RatingScale) -> Column:
    """Return whether the rating is outside the scale's range."""
    return ~col("rating").between(scale.lowest_rating, scale.highest_rating)


def is_off_step(scale: RatingScale) -> Column:
    """Return whether the rating is not a multiple of the scale's step."""
    # Use a fraction so that multiples of a step such as 0.1 match their decimal literals exactly.
    numerator, denominator = Fraction(str(scale.rating_step)).as_integer_ratio()
    return rint(
        col("rating") * denominator / numerator
    ) * numerator / denominator != col("rating")


def count_and_mean() -> list[Column]:
    """Return the `ratings_count` (including null ratings) and `ratings_avg` aggregates."""
    return [count("*").alias("ratings_count"), avg("rating").alias("ratings_avg")]


def additive_totals() -> list[Column]:
    """Return the additive partial aggregates `ratings_count`, `rated_count` and `ratings_sum`."""
    return [
        count("*").alias("ratings_count"),
        count("rating").alias("rated_count"),
        sum_or_zero("rating").alias("ratings_sum"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregates that merge `additive_totals` results into combined totals."""
    names = ("ratings_count", "rated_count", "ratings_sum")
    return [sum_or_zero(name).alias(name) for name in names]


def mean_of_totals() -> Column:
    """Compute `ratings_avg` from `additive_totals`; null if there are no non-null ratings."""
    return try_divide("ratings_sum", "rated_count").alias("ratings_avg")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def most_rated_first(tie_breaker: str = "movie_id") -> list[Column]:
    """Return a sort order of `ratings_count` descending, with ties broken by ascending id."""
    return [desc("ratings_count"), asc(tie_breaker)]


def both_sides() -> Column:
    """Explode each row into two `(side, id)` rows: one for its user and one for its movie."""
    id_structs = [
        struct(lit(side).alias("side"), col(f"{side}_id").alias("id"))
        for side in ("user", "movie")
    ]
    return inline(array(*id_structs))


def is_test(split: SplitSettings) -> Column:
    """Return whether the row belongs to the test split.

    The split depends only on the seed and the two ids. It is deterministic across runs and
    partitionings, and duplicate user-movie pairs always land in the same split.
    """
    digest = md5(concat_ws(":", lit(split.seed), "user_id", "movie_id"))
    # Exclusive upper bound on the digest's first 8 hex digits. Fixed-width hex sorts numerically.
    threshold = math.ceil(split.test_share * 16**8)
    return digest < f"{threshold:08x}" if threshold < 16**8 else lit(True)
