"""Compute movie co-occurrence counts without a self-join on user.

The counts are the product A'A, where A is the binary user-by-movie incidence matrix. The product is
computed in tiles, each covering one user partition and two movie blocks, and the partial counts are
summed. Users are streamed through each tile, so task memory is independent of the number of users.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tastemill.operators.joins import semi_join
from tastemill.partitioning import repartition_by_key, get_partition_count
from tastemill.sources.scratch import materialize

MOVIES_PER_BLOCK = 1_024
LEAST_ROWS_PER_PART = 50_000
MOST_ROWS_PER_PART = 4_000_000

_USERS_PER_PRODUCT = 4_096


def shared_audiences(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `movie_id`, `neighbor_id` and `shared_users` for catalog movies that share a user.

    Each pair appears in both directions. Self-pairs hold the movie's distinct user count.
    """
    interactions = semi_join(ratings.select("user_id", "movie_id"), catalog, "movie_id")
    num_blocks = max(math.ceil(catalog.count() / MOVIES_PER_BLOCK), 1)
    num_partitions = get_partition_count(
        interactions.sparkSession,
        ratings.count(),
        LEAST_ROWS_PER_PART,
        MOST_ROWS_PER_PART,
    )
    tiled = (
        interactions.groupBy(
            "user_id", pmod(xxhash64("movie_id"), num_blocks).alias("block")
        )
        .agg(collect_set("movie_id").alias("movies"))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .withColumn("part", pmod(xxhash64("user_id"), num_partitions))
    )
    tile_keys = ["part", "low", "high"]
    side_aggs = (
        first(when(col("block") == col(block_col), col("movies")), True).alias(side)
        for side, block_col in (("left", "low"), ("right", "high"))
    )
    counts = materialize(
        repartition_by_key(tiled, *tile_keys)
        .groupBy(*tile_keys, "user_id")
        .agg(*side_aggs)
        .dropna(subset=["left", "right"])
        .groupBy(*tile_keys)
        .applyInArrow(
            _count_tile_cooccurrence,
            "movie_id BIGINT, neighbor_id BIGINT, users BIGINT",
        )
        .groupBy("movie_id", "neighbor_id")
        .agg(F.sum("users").alias("shared_users"))
    )
    off_diagonal = counts.where(col("movie_id") != col("neighbor_id"))
    return counts.union(off_diagonal.select("neighbor_id", "movie_id", "shared_users"))


def _count_tile_cooccurrence(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count shared users between two movie blocks, emitting each pair in one direction only.

    Each input row holds one user's movies from the two blocks in `left` and `right`.
    """
    _, low, high = key
    left_ids = right_ids = np.empty(0, np.int64)
    counts = np.zeros((0, 0))
    for batch in batches:
        for offset in range(0, len(batch), _USERS_PER_PRODUCT):
            users = batch.slice(offset, _USERS_PER_PRODUCT)
            left_ids, counts = _with_new_movies(left_ids, counts, users["left"], axis=0)
            right_ids, counts = _with_new_movies(
                right_ids, counts, users["right"], axis=1
            )
            left_matrix = _build_incidence_matrix(users["left"], left_ids)
            counts += left_matrix.T @ (
                left_matrix
                if low == high
                else _build_incidence_matrix(users["right"], right_ids)
            )

    rows, columns = np.nonzero(np.triu(counts) if low == high else counts)
    arrays = [
        left_ids[rows],
        right_ids[columns],
        counts[rows, columns].astype(np.int64),
    ]
    yield pa.record_batch(arrays, ["movie_id", "neighbor_id", "users"])


def _with_new_movies(
    movie_ids: np.ndarray, counts: np.ndarray, movie_lists: pa.Array, axis: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert unseen ids into the sorted `movie_ids` and zero-fill `counts` for them on `axis`."""
    new_ids = np.setdiff1d(pc.unique(movie_lists.flatten()), movie_ids)
    if not len(new_ids):
        return movie_ids, counts
    positions = np.searchsorted(movie_ids, new_ids)
    return np.insert(movie_ids, positions, new_ids), np.insert(
        counts, positions, 0, axis
    )


def _build_incidence_matrix(movie_lists: pa.Array, movie_ids: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(movie_lists), len(movie_ids)), np.float32)
    row_indices = pc.list_parent_indices(movie_lists).to_numpy()
    matrix[row_indices, np.searchsorted(movie_ids, movie_lists.flatten())] = 1
    return matrix
