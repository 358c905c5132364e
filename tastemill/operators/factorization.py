"""Fit a matrix factorization to ratings.

The ratings are partitioned once into tiles, each holding a subset of the users. In one iteration:

1. The movie vectors are broadcast to the tiles if they are small enough, and joined otherwise.
2. Each tile solves its users' vectors and reduces them to one short row of partial sums per movie.
3. The partial sums are aggregated by movie, first within each task, and its vector is updated.

A user with too many ratings for one tile is sharded across several. Those tiles first emit partial
normal equations for the user, which are summed and solved once, so sharding doesn't affect the fit.

Unsharded user vectors stay in their tile until the end, and each task emits one row per movie
regardless of its rating count. MLlib's ALS minimizes the same loss, but brings all raters of a
movie into one task, shuffles the user vectors in every iteration, and requires 32-bit ids.
"""

from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    lit,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tastemill.functions.least_squares import (
    Tile,
    is_float32_safe,
    iterate_users,
    movie_steps,
    movie_sums,
    solve_equations,
    solved_movie_sums,
    squared_errors,
    user_equations,
)
from tastemill.functions.ratings import sum_or_zero
from tastemill.functions.vectors import to_lists, to_matrix, to_binary_vectors
from tastemill.operators.joins import semi_join
from tastemill.operators.model import RatingModel
from tastemill.operators.rating_tiles import MovieVectors, RatingTiles
from tastemill.partitioning import fits_broadcast
from tastemill.settings import ModelSettings
from tastemill.sources.scratch import Generations, materialize

# Up to this size, the partial sums are collected and aggregated on the driver to avoid a shuffle.
MOST_COLLECTED_BYTES = 32 << 20

# Above this size, the partial sums are transferred as float32, to which every iteration rounds the
# vectors anyway. They are still computed and aggregated in double precision.
MOST_UNROUNDED_BYTES = 128 << 20

# Fraction of a movie's previous update that is added to the next, after the large initial steps.
# This speeds up late convergence, especially on noisy ratings.
_MOMENTUM = 0.6
_ITERATIONS_WITHOUT_MOMENTUM = 5

_SUMS_PER_BATCH = 512

_SUMS_SCHEMA = "id BIGINT, sums BINARY, is_rounded BOOLEAN"
_USER_SCHEMA = "user_id BIGINT, rows_count BIGINT, factors ARRAY<FLOAT>"


class Factorization:
    """The training state of an iterative matrix factorization.

    Pass an earlier model of the same rank as `start` to warm-start from its movie vectors.
    """

    def __init__(
        self,
        tiles: RatingTiles,
        settings: ModelSettings,
        start: RatingModel | None = None,
    ) -> None:
        self._regularization = settings.regularization
        self._iterations = 0
        self._tiles = tiles
        movies = materialize(_starting_movies(tiles.movies(), settings, start))
        self._counts = movies.select("movie_id", "rows_count")
        zero_update = array_repeat(lit(0).cast("float"), settings.rank).alias(
            "last_move"
        )
        self._movies = _movie_vectors(movies, zero_update)
        num_movies = (
            len(self._movies) if isinstance(self._movies, pa.Table) else movies.count()
        )
        self._rounds_sums = (
            tiles.tasks * num_movies * 16 * settings.rank > MOST_UNROUNDED_BYTES
        )
        self._stored_movies = Generations()
        self._stored_sharded_users = Generations()

    def iterate_until(self, iterations: int) -> Self:
        """Train until the total iteration count reaches `iterations`."""
        while self._iterations < iterations:
            momentum = (
                _MOMENTUM if self._iterations >= _ITERATIONS_WITHOUT_MOMENTUM else 0.0
            )
            with self._tiles.stacked():
                movie_totals = _with_totals(
                    self._movies, self.tile_sums(), self._tiles.tasks
                )
            self._movies = _move_movies(movie_totals, self._regularization, momentum)
            if isinstance(self._movies, DataFrame):
                self._movies = self._stored_movies.advance(self._movies)
            self._iterations += 1
        return self

    def tile_sums(self) -> DataFrame:
        """Build the plan for the next iteration's per-task partial `sums` by movie `id`."""
        tiles = self._tiles
        movies = self._movies
        regularization = self._regularization
        should_downcast = self._rounds_sums

        def sum_tile(
            tile: Tile, vectors: np.ndarray, users: np.ndarray
        ) -> pa.RecordBatch:
            return _build_sums_batch(tile.movie_ids, movie_sums(tile, users, vectors))

        def solve_and_sum_tile(tile: Tile, vectors: np.ndarray) -> pa.RecordBatch:
            return _build_sums_batch(
                tile.movie_ids, solved_movie_sums(tile, vectors, regularization)
            )

        def combine(tile_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _combine_tile_sums(tile_batches):
                yield (
                    _downcast_sums(batch, regularization) if should_downcast else batch
                )

        sums = tiles.whole.map(
            solve_and_sum_tile, _SUMS_SCHEMA, movies, combine=combine
        )
        if tiles.shards is None:
            return sums
        sharded_users = self._stored_sharded_users.advance(
            _sharded_users(tiles, movies, regularization)
        )
        return sums.union(
            tiles.shards.map(sum_tile, _SUMS_SCHEMA, movies, sharded_users, combine)
        )

    def squared_error(self) -> float:
        """Return the latest iteration's sum of squared errors against each pair's mean rating."""
        if isinstance(self._movies, pa.Table):
            return pc.sum(self._movies["squared_error"]).as_py()
        return self._movies.agg(sum_or_zero("squared_error")).first()[0]

    def movies(self) -> DataFrame:
        """Return the current `movie_id`, `rows_count` and `factors`, without solving the users."""
        movies = self._movies.select(["movie_id", "factors"])
        if isinstance(movies, pa.Table):
            movies = self._counts.sparkSession.createDataFrame(movies)
        return materialize(self._counts.join(movies, "movie_id"))

    def model(self) -> RatingModel:
        """Return the current model."""
        users = _user_vectors(self._tiles, self._movies, self._regularization)
        return RatingModel(users, self.movies())


def fit(
    ratings: DataFrame, settings: ModelSettings, start: RatingModel | None = None
) -> RatingModel:
    """Fit a model to non-null ratings without preprocessing. Every duplicate row counts.

    Fails with a clear message if ratings are so large that the vectors would overflow float32.
    """
    with RatingTiles(ratings) as tiles:
        return (
            Factorization(tiles, settings, start)
            .iterate_until(settings.iterations)
            .model()
        )


def fit_movies(ratings: DataFrame, settings: ModelSettings) -> DataFrame:
    """Like `fit`, but return only the movie vectors."""
    with RatingTiles(ratings) as tiles:
        return (
            Factorization(tiles, settings).iterate_until(settings.iterations).movies()
        )


def fold_in(ratings: DataFrame, movies: DataFrame, regularization: float) -> DataFrame:
    """Compute each user's `rows_count` and optimal `factors`, given materialized movie vectors.

    Ratings of movies without a vector are ignored.
    """
    with RatingTiles(semi_join(ratings, movies, "movie_id")) as tiles:
        return _user_vectors(tiles, _movie_vectors(movies), regularization)


def _movie_vectors(materialized_df: DataFrame, *extra_cols: Column) -> MovieVectors:
    """Collect materialized vectors, sorted by id, if they are small enough to broadcast."""
    vectors = materialized_df.select("movie_id", "factors", *extra_cols)
    if fits_broadcast(materialized_df) and len(table := vectors.toArrow()):
        return table.sort_by("movie_id")
    return vectors


def _starting_movies(
    movies: DataFrame, settings: ModelSettings, start: RatingModel | None
) -> DataFrame:
    """Initialize the first factor from the movie's rating magnitude, the rest as seeded noise."""
    noise_scale = 0.2 / settings.rank**0.5 / 2**63
    factors = transform(
        sequence(lit(1), lit(settings.rank)),
        lambda factor: when(factor == 1, sqrt("size")).otherwise(
            xxhash64(lit(settings.start_seed), "movie_id", factor) * noise_scale
        ),
    ).cast("array<float>")
    if start is not None:
        movies = movies.join(
            start.movies.select("movie_id", "factors"), "movie_id", "left"
        )
        factors = coalesce("factors", factors)
    return movies.select("movie_id", "rows_count", factors.alias("factors"))


def _with_totals(movies: MovieVectors, sums: DataFrame, tasks: int) -> MovieVectors:
    """Add a `sums` column with each movie's total across all tiles."""
    # A row of sums is about twice the size of a movie row, which holds a vector and its last update.
    if (
        isinstance(movies, pa.Table)
        and 2 * movies.nbytes * tasks <= MOST_COLLECTED_BYTES
    ):
        batches = _sum_sorted_batches(sums.toArrow().sort_by("id").to_batches())
        return movies.append_column("sums", pa.Table.from_batches(batches)["sums"])
    if isinstance(movies, pa.Table):
        return movies.append_column(
            "sums", _totals(sums).toArrow().sort_by("id")["sums"]
        )
    return movies.join(
        _totals(sums).select(col("id").alias("movie_id"), "sums"), "movie_id"
    )


def _totals(sums: DataFrame) -> DataFrame:
    return (
        sums.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(_sum_sorted_batches, sums.schema)
    )


def _combine_tile_sums(
    tile_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate `sums` by `id` across a task's tiles. Ids must be unique within each tile."""
    ids, totals = np.empty(0, np.int64), None
    for batch in tile_batches:
        tile_ids = batch["id"].to_numpy()
        sums = to_matrix(batch["sums"])
        if len(all_ids := np.union1d(ids, tile_ids)) > len(ids):
            expanded_totals = np.zeros((len(all_ids), sums.shape[1]))
            if totals is not None:
                expanded_totals[np.searchsorted(all_ids, ids)] = totals
            ids, totals = all_ids, expanded_totals
        row_indices = np.searchsorted(ids, tile_ids)
        for batch_slice in _slices(len(row_indices)):
            totals[row_indices[batch_slice]] += sums[batch_slice]
    for batch_slice in _slices(len(ids)):
        yield _build_sums_batch(ids[batch_slice], totals[batch_slice])


def _slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _SUMS_PER_BATCH)
        for start in range(0, num_rows, _SUMS_PER_BATCH)
    )


def _sum_sorted_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate `sums` by `id` over sorted batches, holding one batch in memory at a time."""
    ids = totals = None
    for batch in filter(len, batches):
        next_ids, group_starts = np.unique(batch["id"], return_index=True)
        next_totals = np.add.reduceat(_unpack_sums(batch), group_starts)
        if ids is not None:
            if ids[-1] == next_ids[0]:
                next_totals[0] += totals[-1]
                ids, totals = ids[:-1], totals[:-1]
            yield _build_sums_batch(ids, totals)
        ids, totals = next_ids, next_totals
    if ids is not None:
        yield _build_sums_batch(ids, totals)


def _build_sums_batch(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    is_rounded = np.zeros(len(ids), bool)
    return pa.record_batch(
        {"id": ids, "sums": to_binary_vectors(sums), "is_rounded": is_rounded}
    )


def _downcast_sums(batch: pa.RecordBatch, regularization: float) -> pa.RecordBatch:
    """Downcast movie `sums` to float32, except where very large ratings need full precision."""
    sums = to_matrix(batch["sums"])
    is_rounded = is_float32_safe(sums, regularization)
    packed_sums = pc.replace_with_mask(
        batch["sums"], is_rounded, to_binary_vectors(sums[is_rounded], np.float32)
    )
    return pa.record_batch(
        {"id": batch["id"], "sums": packed_sums, "is_rounded": is_rounded}
    )


def _unpack_sums(batch: pa.RecordBatch) -> np.ndarray:
    """Return a batch's `sums` in double precision, upcasting any float32 rows."""
    sums = batch["sums"]
    is_rounded = batch["is_rounded"]
    if is_rounded.true_count:
        upcast_sums = to_binary_vectors(to_matrix(sums.filter(is_rounded), np.float32))
        sums = pc.replace_with_mask(sums, is_rounded, upcast_sums.cast(sums.type))
    return to_matrix(sums)


def _move_movies(
    movie_totals: MovieVectors, regularization: float, momentum: float
) -> MovieVectors:
    """Apply a Newton step with momentum to `factors`, recording the update and pre-update error."""

    def update_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = to_matrix(batch["sums"])
            factors = to_matrix(batch["factors"])
            steps = movie_steps(sums, factors, regularization)
            updates = steps + momentum * to_matrix(batch["last_move"])
            yield pa.record_batch(
                {
                    "movie_id": batch["movie_id"],
                    "factors": to_lists(factors + updates),
                    "last_move": to_lists(updates),
                    "squared_error": squared_errors(sums),
                }
            )

    if isinstance(movie_totals, pa.Table):
        return pa.Table.from_batches(update_batches(movie_totals.to_batches()))
    schema = "movie_id BIGINT, factors ARRAY<FLOAT>, last_move ARRAY<FLOAT>, squared_error DOUBLE"
    return movie_totals.mapInArrow(update_batches, schema)


def _user_vectors(
    tiles: RatingTiles, movies: MovieVectors, regularization: float
) -> DataFrame:
    """Solve and materialize every user's vector."""

    def solve_tile(tile: Tile, vectors: np.ndarray) -> pa.RecordBatch:
        row_counts = np.bincount(tile.user, tile.weight)
        return _build_users_batch(
            tile.user_ids, row_counts, iterate_users(tile, vectors, regularization)
        )

    users = tiles.whole.map(solve_tile, _USER_SCHEMA, movies)
    if tiles.shards is not None:
        users = users.union(_sharded_users(tiles, movies, regularization))
    with tiles.stacked():
        return materialize(users)


def _sharded_users(
    tiles: RatingTiles, movies: MovieVectors, regularization: float
) -> DataFrame:
    """Solve each sharded user's vector from the sum of their shards' normal equations."""

    def build_equations(tile: Tile, vectors: np.ndarray) -> pa.RecordBatch:
        return _build_sums_batch(tile.user_ids, user_equations(tile, vectors))

    def solve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, _sum_sorted_batches(batches)):
            solution = solve_equations(to_matrix(batch["sums"]), regularization)
            yield _build_users_batch(batch["id"].to_numpy(), *solution)

    partials = tiles.shards.map(build_equations, _SUMS_SCHEMA, movies)
    return (
        partials.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(solve_batches, _USER_SCHEMA)
    )


def _build_users_batch(
    ids: np.ndarray, row_counts: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "user_id": ids,
        "rows_count": row_counts.astype(np.int64),
        "factors": to_lists(vectors),
    }
    return pa.record_batch(columns)
