"""Memory usage per training task stays bounded regardless of how many tiles it processes."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from tastemill.functions.least_squares import Tile, movie_sums, solve_users
from tastemill.operators import rating_tiles


def test_solving_max_size_tile_has_bounded_peak_memory():
    movie_factors = np.random.default_rng(0).normal(size=(25, 100))
    tracemalloc.start()
    try:
        user_idx, movie_idx = np.divmod(
            np.arange(rating_tiles.MOST_LINKS_PER_TILE, dtype=np.int32), 25
        )
        ones = np.ones(len(user_idx), np.int64)
        tile = Tile(
            np.unique(user_idx), np.arange(25), user_idx, movie_idx, 4.0 * ones, ones
        )
        movie_sums(tile, solve_users(tile, movie_factors, 0.1), movie_factors)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 << 20


def test_stacked_tiles_limit_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    ratings = spark.range(1).selectExpr("id user_id", "id movie_id", "4D rating")
    fake_tiles = spark.range(24, numPartitions=1).select(
        repeat(lit("x"), 1 << 20).alias("x")
    )
    with rating_tiles.RatingTiles(ratings) as tiles, tiles.stacked():
        largest_batch = max(
            fake_tiles.mapInArrow(get_batch_sizes, "bytes BIGINT").collect()
        )
    assert largest_batch.bytes < 8 << 20
