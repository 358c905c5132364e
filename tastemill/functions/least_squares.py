"""Matrix factorization routines that each task runs on its partition of the ratings.

The loss is the sum, over all ratings r of a movie v by a user u, of

    (r - u.v)^2 + regularization * (|u|^2 + |v|^2)

as in Zhou et al., "Large-scale Parallel Collaborative Filtering for the Netflix Prize" (2008).
Computations use float64. Only large tiles use float32, for vector components small enough that the
rounding error is negligible, and for short sums of moderately sized terms.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Ratings per batched matrix product, sized so that the operands fit in the CPU cache.
_RATINGS_PER_BATCH = 2048
_RATINGS_PER_ITERATED_BATCH = 8192

# Maximum number of movies for which the Gram matrix is precomputed and shared by all users.
FEW_MOVIES = 1024

# Movies rated by at least this fraction of a tile's users are aggregated in dense blocks.
POPULAR_SHARE = 1 / 20
_CELLS_PER_BLOCK = 1 << 15
_USERS_PER_BLOCK = 256

# Minimum link counts (total and per movie) and rank at which the iterative solver is faster.
LEAST_ITERATED_LINKS = 100_000
_LEAST_ITERATED_LINKS_PER_MOVIE = 8
_LEAST_ITERATED_RANK = 33

# A principal component is strong if its eigenvalue (mean squared projection) exceeds this fraction
# of the regularization. With more than a few, the iterative solver is no faster than a direct one.
_STRONG_SHARE = 1 / 8
_MOST_STRONG = 12

# Relative residual tolerance for each user, tighter than float32 precision.
_TOLERANCE = 1e-8
MOST_STEPS = 12

# Components below this fraction of a vector's squared norm stay within tolerance as float32.
_FAINT_SHARE = (_TOLERANCE / float(np.finfo(np.float32).eps)) ** 2

# Avoids 0 / 0 when a user's residual is already zero.
_TINY = np.finfo(np.float64).tiny

# Indices of the scalar columns that follow the two vectors in a `movie_sums` row.
_RATER_SQUARES, _ERROR_SQUARES, _ROWS = -3, -2, -1

# Squared magnitudes above this multiple of the regularization amplify rounding errors too much.
_MODERATE = 1000


class Tile(NamedTuple):
    """A sparse block of the rating matrix, stored as links (distinct user-movie pairs).

    The last four fields are parallel arrays with one entry per link: its indices into `user_ids`
    and `movie_ids`, its mean rating, and the number of rows averaged into that mean. The links are
    sorted by user.
    """

    user_ids: np.ndarray
    movie_ids: np.ndarray
    user: np.ndarray
    movie: np.ndarray
    rating: np.ndarray
    weight: np.ndarray


class _Directions(NamedTuple):
    """Movie vectors projected onto principal `axes`, ordered by eigenvalue from weak to strong."""

    axes: np.ndarray
    weak: np.ndarray
    rounded_weak: np.ndarray
    weak_squares: np.ndarray
    strong_columns: np.ndarray


def solve_users(tile: Tile, movies: np.ndarray, regularization: float) -> np.ndarray:
    """Return the user vectors that minimize the loss exactly, given the movie vectors."""
    rank = movies.shape[1]
    users = np.empty((len(tile.user_ids), rank))
    movie_gram = _products(movies)
    batches = _padded_groups(
        tile.user, tile.weight, tile.movie, tile.rating, unpadded_below=rank
    )
    for user_idx, weight, movie, rating in batches:
        users[user_idx] = _solve_directly(
            movies, movie_gram, weight, movie, rating, regularization
        )
    return users


def iterate_users(tile: Tile, movies: np.ndarray, regularization: float) -> np.ndarray:
    """Approximate `solve_users` to eight digits with a solver that is faster on large tiles.

    Regularization concentrates the movie vectors in a few principal components. Those are solved
    directly, and the rest by conjugate gradients, which converges in a few iterations. Falls back
    to the direct solver for users that don't converge and for unsuitable tiles.
    """
    if (components := _directions(tile, movies, regularization)) is None:
        return solve_users(tile, movies, regularization)
    return (
        _solve_iteratively(tile, movies, components, regularization)[0]
        @ components.axes.T
    )


def solved_movie_sums(
    tile: Tile, movies: np.ndarray, regularization: float
) -> np.ndarray:
    """Fuse `iterate_users` and `movie_sums`, reusing the solver's residuals."""
    if (components := _directions(tile, movies, regularization)) is None:
        return movie_sums(tile, solve_users(tile, movies, regularization), movies)
    users, weighted_residuals = _solve_iteratively(
        tile, movies, components, regularization
    )
    rank = movies.shape[1]
    sums = np.empty((len(movies), 2 * rank + 3))
    sq_norms = np.vecdot(users, users)[tile.user]
    sums[:, _RATER_SQUARES] = np.bincount(tile.movie, tile.weight * sq_norms)
    sums[:, _ERROR_SQUARES] = np.bincount(
        tile.movie, weighted_residuals**2 / tile.weight
    )
    sums[:, _ROWS] = np.bincount(tile.movie, tile.weight)
    if is_float32_safe(sums, regularization).all():
        users = users.astype(np.float32)

    user_counts = np.bincount(tile.movie)
    residual_tile = tile._replace(rating=weighted_residuals)
    is_popular = np.maximum(user_counts, user_counts.mean()) >= POPULAR_SHARE * len(
        users
    )
    for mask, aggregate in (
        (is_popular, _residual_sums_by_user_block),
        (~is_popular, _residual_sums_by_movie),
    ):
        if len(rows := np.flatnonzero(mask)):
            for movie_idx, projected_sums in aggregate(
                _only_movies(residual_tile, mask), users
            ):
                vectors = projected_sums.reshape(-1, rank) @ components.axes.T
                sums[rows[movie_idx], :_RATER_SQUARES] = vectors.reshape(-1, 2 * rank)
    return sums


def user_equations(tile: Tile, movies: np.ndarray) -> np.ndarray:
    """Build each user's normal equations as a row holding the sums of v v', rating * v and 1.

    Rows from different tasks are additive, so a user's links may span any number of tiles.
    """
    rank = movies.shape[1]
    equations = np.empty((len(tile.user_ids), rank * rank + rank + 1))
    batches = _padded_groups(tile.user, tile.weight, tile.movie, tile.rating)
    for user_idx, weight, movie, rating in batches:
        factors = movies[movie]
        weighted = (factors * weight[..., None]).mT
        parts = weighted @ factors, weighted @ rating[..., None], weight.sum(axis=1)
        equations[user_idx] = np.hstack(
            [part.reshape(len(user_idx), -1) for part in parts]
        )
    return equations


def solve_equations(
    equations: np.ndarray, regularization: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's rating count and optimal vector from summed `user_equations`."""
    rank = math.isqrt(equations.shape[1])
    counts = equations[:, -1]
    grams, rhs = np.split(equations[:, :-1] / counts[:, None], [rank * rank], axis=1)
    solution = _solve_ridge(
        grams.reshape(-1, rank, rank), rhs[..., None], regularization
    )
    return counts, solution[..., 0]


def movie_sums(tile: Tile, users: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """Aggregate the per-movie statistics needed by `movie_steps`.

    Each row concatenates the sums of error * u, u, |u|^2, error^2 and 1. Its length is independent
    of the number of ratings, and rows from different tasks are additive.
    """
    sums = np.zeros((len(movies), 2 * movies.shape[1] + 3))
    is_popular = np.bincount(tile.movie) >= POPULAR_SHARE * len(users)
    for mask, aggregate in (
        (is_popular, _sums_by_user_block),
        (~is_popular, _sums_by_movie),
    ):
        if mask.any():
            parts = aggregate(_only_movies(tile, mask), users, movies[mask])
            sums[mask, :_RATER_SQUARES], sums[mask, _ERROR_SQUARES] = parts
    sq_norms = np.vecdot(users, users)[tile.user]
    sums[:, _RATER_SQUARES] = np.bincount(tile.movie, tile.weight * sq_norms)
    sums[:, _ROWS] = np.bincount(tile.movie, tile.weight)
    return sums


def squared_errors(sums: np.ndarray) -> np.ndarray:
    """Extract each movie's sum of squared errors from the output of `movie_sums`."""
    return sums[:, _ERROR_SQUARES]


def is_float32_safe(sums: np.ndarray, regularization: float) -> np.ndarray:
    """Return a mask of the `movie_sums` rows whose step stays accurate in float32."""
    sum_of_squares = sums[:, _RATER_SQUARES] + sums[:, _ERROR_SQUARES]
    return sum_of_squares <= _MODERATE * min(regularization, 1) * sums[:, _ROWS]


def movie_steps(
    sums: np.ndarray, movies: np.ndarray, regularization: float
) -> np.ndarray:
    """Return an approximate Newton step for each movie vector from summed `movie_sums`.

    The Hessian of a movie's loss is m m' + C + regularization, where m is the mean and C the
    covariance of its users' vectors. Replacing C with half its trace avoids a rank-by-rank matrix
    and never underestimates the curvature by more than half, so the step cannot increase the loss.
    """
    means = sums / sums[:, [_ROWS]]
    error_term, mean_user = np.split(means[:, :_RATER_SQUARES], 2, axis=1)
    mean_user_sq = np.vecdot(mean_user, mean_user)[:, None]
    curvature = (
        np.maximum(means[:, [_RATER_SQUARES]] - mean_user_sq, 0) / 2 + regularization
    )
    neg_gradient = error_term - regularization * movies
    correction = np.vecdot(mean_user, neg_gradient)[:, None] / (
        curvature + mean_user_sq
    )
    return (neg_gradient - mean_user * correction) / curvature


def _products(movies: np.ndarray) -> np.ndarray | None:
    return movies @ movies.T if len(movies) <= FEW_MOVIES else None


def _solve_directly(
    movies: np.ndarray,
    movie_gram: np.ndarray | None,
    weight: np.ndarray,
    movie: np.ndarray,
    rating: np.ndarray,
    regularization: float,
) -> np.ndarray:
    """Return the optimal vectors for one batch of users from `_padded_groups`."""
    ratings = rating[..., None]
    ridge = regularization * weight.sum(axis=1, keepdims=True)
    factors = movies.take(movie, axis=0)
    # The dual and primal forms are equivalent. The dual solves one equation per rating and the
    # primal one per factor, and most users have far fewer ratings than there are factors.
    if movie.shape[1] < movies.shape[1]:
        if movie_gram is None:
            grams = factors @ factors.mT
        else:
            movie = movie.astype(np.intp)
            grams = movie_gram.take(
                (movie * len(movies))[:, :, None] + movie[:, None, :]
            )
        solution = factors.mT @ _solve_ridge(grams, ratings, ridge / weight)
    else:
        scale = np.sqrt(weight)[..., None]
        factors *= scale
        solution = _solve_ridge(
            factors.mT @ factors, factors.mT @ (ratings * scale), ridge
        )
    return solution[..., 0]


def _directions(
    tile: Tile, movies: np.ndarray, regularization: float
) -> _Directions | None:
    """Split movie vectors into weak and strong components, or return None to solve directly."""
    min_links = max(LEAST_ITERATED_LINKS, _LEAST_ITERATED_LINKS_PER_MOVIE * len(movies))
    is_small = len(tile.user) < min_links or movies.shape[1] < _LEAST_ITERATED_RANK
    if is_small or np.vecdot(movies, movies).max() > _MODERATE * regularization:
        return None
    eigenvalues, axes = np.linalg.eigh(movies.T @ movies / len(movies))
    num_strong = max(np.count_nonzero(eigenvalues > _STRONG_SHARE * regularization), 1)
    if num_strong > _MOST_STRONG:
        return None
    weak = movies @ axes[:, :-num_strong]
    strong_columns = axes[:, -num_strong:].T @ movies.T
    return _Directions(
        axes, weak, weak.astype(np.float32), np.vecdot(weak, weak), strong_columns
    )


def _solve_iteratively(
    tile: Tile, movies: np.ndarray, components: _Directions, regularization: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return user vectors in the principal basis and each link's residual times its weight."""
    users = np.empty((len(tile.user_ids), movies.shape[1]))
    residuals = np.empty(len(tile.user))
    unconverged = np.zeros(len(users), bool)
    links = tile.user, tile.weight, tile.movie, tile.rating, np.arange(len(residuals))
    batches = _padded_groups(*links, per_batch=_RATINGS_PER_ITERATED_BATCH)
    for user_idx, weight, movie, rating, link_idx in batches:
        ridge = regularization * weight.sum(axis=1, keepdims=True)
        is_valid = weight > 0
        with np.errstate(over="ignore", invalid="ignore"):
            result = _conjugate_gradients(
                components, movie.astype(np.intp), rating, weight / ridge
            )
            users[user_idx], solution, unconverged[user_idx] = result
            residuals[link_idx[is_valid]] = (solution * ridge)[is_valid]
    if unconverged.any():
        subset = _only_users(tile, unconverged)
        exact = solve_users(subset, movies, regularization)
        users[unconverged] = exact @ components.axes
        residuals[unconverged[tile.user]] = subset.weight * (
            subset.rating - _scores(subset, exact, movies)
        )
    return users, residuals


def _conjugate_gradients(
    components: _Directions,
    movie: np.ndarray,
    ratings: np.ndarray,
    inv_ridge: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve (W W' + M) x = ratings for each user, with M = S S' + 1 / inv_ridge as preconditioner.

    W and S are the weak and strong components of the rated movies' vectors. Returns the user
    vectors (W' x concatenated with S' x), the solution x, and a mask of unconverged users.
    """
    strong = components.strong_columns.take(movie, axis=1).swapaxes(0, 1)
    weighted_strong = strong * inv_ridge[:, None]
    inverse = _invert_small(weighted_strong @ strong.mT + np.eye(strong.shape[1]))

    def precondition(residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coefficients = np.einsum(
            "uij,uj->ui", inverse, _times(weighted_strong, residual)
        )
        z = inv_ridge * (residual - _times(strong.mT, coefficients))
        return z, np.vecdot(residual, z)

    # `m_direction` is M times `direction`, `z` the preconditioned residual, and `rz` residual.z.
    residual = m_direction = ratings
    direction, rz = precondition(residual)
    threshold, solution = _TOLERANCE**2 * rz, 0
    weak_squares = components.weak_squares.take(movie)
    strong_part = _times(strong, direction)
    use_float32 = (
        np.vdot(direction**2, weak_squares) < _FAINT_SHARE * (strong_part**2).sum()
    )
    weak = (components.rounded_weak if use_float32 else components.weak).take(
        movie, axis=0
    )
    # The final correction, `solution += z`, scales the residual by at most this factor.
    contraction = np.vecdot(inv_ridge, weak_squares)
    for _ in range(MOST_STEPS):
        product = m_direction + _times(
            weak, _times(weak.mT, direction.astype(weak.dtype))
        )
        alpha = (rz / (np.vecdot(direction, product) + _TINY))[:, None]
        solution, residual = solution + alpha * direction, residual - alpha * product
        prev_rz, (z, rz) = rz, precondition(residual)
        if (converged := rz * contraction**2 <= threshold).all():
            break
        beta = (rz / (prev_rz + _TINY))[:, None]
        direction = z + beta * direction
        m_direction = residual + beta * m_direction
    solution += z
    parts = _times(weak.mT, solution.astype(weak.dtype)), _times(strong, solution)
    return np.hstack(parts), solution, ~converged


def _invert_small(matrices: np.ndarray) -> np.ndarray:
    """Invert a batch of small positive definite matrices, faster than a LAPACK call per matrix."""
    inverses = matrices.transpose(1, 2, 0).copy()
    for pivot, row in enumerate(inverses):
        column = inverses[:, pivot].copy()
        inverses[:, pivot], row[pivot] = 0, 1
        row /= column[pivot]
        column[pivot] = 0
        inverses -= column[:, None] * row
    return inverses.transpose(2, 0, 1)


def _scores(tile: Tile, users: np.ndarray, movies: np.ndarray) -> np.ndarray:
    boundaries = range(_RATINGS_PER_BATCH, len(tile.user), _RATINGS_PER_BATCH)
    batches = zip(np.split(tile.user, boundaries), np.split(tile.movie, boundaries))
    return np.concatenate(
        [np.vecdot(users[user], movies[movie]) for user, movie in batches]
    )


def _times(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[..., None])[..., 0]


def _only_users(tile: Tile, mask: np.ndarray) -> Tile:
    link_idx = np.flatnonzero(mask[tile.user])
    user = (np.cumsum(mask) - 1)[tile.user[link_idx]]
    links = user, tile.movie[link_idx], tile.rating[link_idx], tile.weight[link_idx]
    return Tile(tile.user_ids[mask], tile.movie_ids, *links)


def _only_movies(tile: Tile, mask: np.ndarray) -> Tile:
    if mask.all():
        return tile
    link_idx = np.flatnonzero(mask[tile.movie])
    movie = (np.cumsum(mask) - 1)[tile.movie[link_idx]]
    links = tile.user[link_idx], movie, tile.rating[link_idx], tile.weight[link_idx]
    return Tile(tile.user_ids, tile.movie_ids[mask], *links)


def _sums_by_user_block(
    tile: Tile, users: np.ndarray, movies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `_sums_by_movie` with dense products to avoid a vector copy per rating."""
    vectors = np.zeros((2, *movies.shape))
    errors = np.empty(len(tile.user))
    block_size = max(_CELLS_PER_BLOCK // len(movies), 1)
    starts = np.arange(0, len(users) + block_size, block_size)
    for start, bounds in zip(starts, pairwise(np.searchsorted(tile.user, starts))):
        block = users[start : start + block_size]
        links = slice(*bounds)
        cells = (tile.user[links] - start) * len(movies) + tile.movie[links]
        errors[links] = tile.rating[links] - (block @ movies.T).take(cells)
        weights = np.zeros((2, len(block) * len(movies)))
        weights[0][cells] = errors[links] * tile.weight[links]
        weights[1][cells] = tile.weight[links]
        vectors += weights.reshape(2, len(block), -1).mT @ block
    return np.hstack(vectors), np.bincount(tile.movie, tile.weight * errors**2)


def _sums_by_movie(
    tile: Tile, users: np.ndarray, movies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each movie's concatenated sums of error * u and u, and its sum of squared errors."""
    vectors = np.empty((len(movies), 2, movies.shape[1]))
    sq_errors = np.empty(len(movies))
    batches = _padded_groups(tile.movie, tile.weight, tile.user, tile.rating)
    for movie_idx, weight, user, rating in batches:
        user_factors = users.take(user, axis=0)
        errors = rating - (user_factors @ movies[movie_idx, :, None])[..., 0]
        vectors[movie_idx] = np.stack([errors * weight, weight], axis=1) @ user_factors
        sq_errors[movie_idx] = np.vecdot(errors * weight, errors)
    return vectors.reshape(len(movies), -1), sq_errors


def _residual_sums_by_user_block(
    tile: Tile, users: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Compute `_residual_sums_by_movie` with dense products to avoid a vector copy per rating."""
    num_movies = len(tile.movie_ids)
    vectors = np.zeros((2 * num_movies, users.shape[1]))
    block_size = _USERS_PER_BLOCK
    cells = 2 * (tile.user % block_size * num_movies + tile.movie)
    starts = np.arange(0, len(users) + block_size, block_size)
    for start, bounds in zip(starts, pairwise(np.searchsorted(tile.user, starts))):
        block = users[start : start + block_size]
        links = slice(*bounds)
        weights = np.zeros(len(block) * 2 * num_movies, users.dtype)
        weights[cells[links]], weights[cells[links] + 1] = (
            tile.rating[links],
            tile.weight[links],
        )
        vectors += weights.reshape(len(block), -1).T @ block
    yield slice(num_movies), vectors


def _residual_sums_by_movie(
    tile: Tile, users: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield movie indices with sums of residual * u and u, given weighted residuals as ratings."""
    batches = _padded_groups(tile.movie, tile.weight, tile.user, tile.rating)
    for movie_idx, weight, user, residual in batches:
        weights = np.stack([residual * (weight > 0), weight], axis=1, dtype=users.dtype)
        yield movie_idx, weights @ users.take(user, axis=0)


def _solve_ridge(
    grams: np.ndarray, rhs: np.ndarray, ridge: np.ndarray | float
) -> np.ndarray:
    """Add `ridge` to the diagonals of the symmetric `grams`, in place, and solve."""
    np.einsum("...ii->...i", grams)[...] += ridge
    try:
        # The transpose has the same values, in the column-major order that LAPACK expects.
        return np.linalg.solve(grams.mT, rhs)
    except np.linalg.LinAlgError:
        # With extremely large ratings, the ridge is lost to rounding and a matrix can be singular.
        return np.linalg.pinv(grams, hermitian=True) @ rhs


def _padded_groups(
    keys: np.ndarray,
    weight: np.ndarray,
    *values: np.ndarray,
    unpadded_below: int = 0,
    per_batch: int = _RATINGS_PER_BATCH,
) -> Iterator[list[np.ndarray]]:
    """Group links by key and batch similarly sized groups for vectorized processing.

    Yields each batch's keys, weights and `values`, with one row per key. Short rows are padded
    with zero-weight links, unless they have fewer than `unpadded_below` links.
    """
    sizes = np.bincount(keys)
    # NumPy sorts narrow integer types in linear time.
    order = np.argsort(keys.astype(np.min_scalar_type(len(sizes))), kind="stable")
    offsets = np.cumsum(sizes) - sizes
    size_buckets = np.where(sizes < unpadded_below, -sizes, np.ceil(4 * np.log2(sizes)))
    for bucket in np.unique(size_buckets):
        bucket_keys = np.flatnonzero(size_buckets == bucket)
        columns = np.arange(sizes[bucket_keys].max())
        is_valid = columns < sizes[bucket_keys, None]
        link_idx = order[offsets[bucket_keys, None] + columns * is_valid]
        weights = (weight[link_idx] * is_valid).astype(np.float64)
        arrays = bucket_keys, weights, *(value[link_idx] for value in values)
        batch_size = max(per_batch // len(columns), 1)
        for start in range(0, len(bucket_keys), batch_size):
            yield [array[start : start + batch_size] for array in arrays]
