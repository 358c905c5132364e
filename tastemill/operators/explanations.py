"""Decompose a predicted rating into contributions from each of the user's own ratings.

A user's optimal factor vector is linear in their ratings, so the contributions sum exactly to the
score. See Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008),
section 5.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.functions.vectors import to_matrix
from tastemill.operators.joins import lookup_join
from tastemill.partitioning import fits_broadcast, repartition_by_key

_SCHEMA = (
    "user_id BIGINT, place INT, movie_id BIGINT, score DOUBLE, reason_ids ARRAY<BIGINT>, "
    "contributions ARRAY<DOUBLE>, other_contribution DOUBLE"
)


def explain_scores(
    ranked: DataFrame,
    user_ratings: DataFrame,
    movies: DataFrame,
    regularization: float,
    reasons: int,
) -> DataFrame:
    """Add the top `reason_ids`, their `contributions` and the remainder to each ranked movie.

    `user_ratings` holds the ratings used to fit the user factors, at most one per user and movie.
    Beyond one batch, the number of vectors a task holds is therefore bounded by the movie count.
    """
    passthrough_cols = ["user_id", "place", "movie_id", "score"]

    def explain_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_matrix(batch["factors"]).astype(float)
        movie_ids = batch["movie_id"].to_numpy()
        ratings = batch["rating"].to_numpy(zero_copy_only=False)
        is_ranked = batch["place"].is_valid().to_numpy(zero_copy_only=False)
        _, user_starts = np.unique(batch["user_id"], return_index=True)
        reason_ids = []
        contributions = []
        other_contributions = []
        for start, end in pairwise([*user_starts, len(batch)]):
            rated = slice(start, end - np.count_nonzero(is_ranked[start:end]))
            targets = vectors[rated.stop : end]
            terms = (
                _compute_influence(targets, vectors[rated], regularization)
                * ratings[rated]
            )
            order = np.argsort(-terms, axis=1, kind="stable")
            terms = np.take_along_axis(terms, order, axis=1)
            reason_ids.append(movie_ids[rated][order[:, :reasons]])
            contributions.append(terms[:, :reasons])
            other_contributions.append(terms[:, reasons:].sum(axis=1))
        explanation_cols = {
            "reason_ids": _rows_as_lists(reason_ids),
            "contributions": _rows_as_lists(contributions),
            "other_contribution": np.concatenate(other_contributions),
        }
        return pa.record_batch(
            {name: batch[name].filter(is_ranked) for name in passthrough_cols}
            | explanation_cols
        )

    # A user's ratings sort before their ranked movies. A broadcast join preserves row order, so in
    # that case rows are sorted only while narrow, before the factors are joined.
    sort_cols = ["user_id", "place", "movie_id"]
    combined = ranked.select(passthrough_cols).unionByName(
        user_ratings, allowMissingColumns=True
    )
    factors = movies.select("movie_id", "factors")
    if fits_broadcast(factors):
        combined = lookup_join(
            repartition_by_key(combined, "user_id").sortWithinPartitions(sort_cols),
            factors,
            "movie_id",
        )
    else:
        combined = repartition_by_key(
            lookup_join(combined, factors, "movie_id"), "user_id"
        )
    ordered = combined.sortWithinPartitions(sort_cols)
    return ordered.mapInArrow(
        lambda batches: map(explain_batch, _whole_users(batches)), _SCHEMA
    )


def _compute_influence(
    targets: np.ndarray, rated: np.ndarray, regularization: float
) -> np.ndarray:
    """Return the change in each target movie's score per rating point on each `rated` movie."""
    num_rated, rank = rated.shape
    if not num_rated:
        return np.empty((len(targets), 0))
    ridge = regularization * num_rated
    if num_rated >= rank:
        return (
            np.linalg.solve(rated.T @ rated + ridge * np.eye(rank), targets.T).T
            @ rated.T
        )
    # The Woodbury identity reduces the system to one equation per rating.
    dual_coefs = np.linalg.solve(
        rated @ rated.T + ridge * np.eye(num_rated), rated @ targets.T
    )
    return (targets - dual_coefs.T @ rated) / ridge @ rated.T


def _whole_users(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `user_id` so that each user's rows are in a single batch."""
    pending = []
    for batch in filter(len, batches):
        user_ids = batch["user_id"].to_numpy()
        last_user_start = np.searchsorted(user_ids, user_ids[-1])
        if last_user_start or (
            pending and pending[-1]["user_id"][-1].as_py() != user_ids[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_user_start]])
            pending = []
        pending.append(batch[last_user_start:])
    if pending:
        yield pa.concat_batches(pending)


def _rows_as_lists(matrices: list[np.ndarray]) -> pa.Array:
    row_counts, col_counts = np.array([matrix.shape for matrix in matrices]).T
    offsets = np.concatenate(
        [[0], np.cumsum(np.repeat(col_counts, row_counts))]
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(matrices, axis=None))
