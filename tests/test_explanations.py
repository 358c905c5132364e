"""Tests that batched score explanations do not depend on Arrow batch boundaries."""

import numpy as np
import pytest

from tastemill.operators.explanations import explain_scores
from tastemill.session import session_settings
from tastemill.sources.scratch import materialize
from tests.support import get_physical_plan


@pytest.mark.usefixtures("either_join")
def test_explanations_are_correct_across_batch_boundaries(spark):
    vectors = np.random.default_rng(0).integers(-9, 10, (20, 4)) / 4
    rated = {
        user: np.arange(count) for user, count in enumerate([1, 0, 18, 3, 4, 2, 5] * 4)
    }
    tables = {
        "user_id BIGINT, place INT, movie_id BIGINT, score DOUBLE": [
            (user, rank, 17 + rank, 0.0)
            for user in rated
            if user != 3
            for rank in (1, 2)
        ],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE": [
            (user, movie, 1 + movie / 7)
            for user in rated
            for movie in rated[user].tolist()
        ],
        "movie_id BIGINT, factors ARRAY<FLOAT>": list(enumerate(vectors.tolist())),
    }
    inputs = (
        materialize(spark.createDataFrame(rows, schema))
        for schema, rows in tables.items()
    )
    explanations_df = explain_scores(*inputs, regularization=0.1, reasons=3)
    assert "FlatMapGroups" not in get_physical_plan(explanations_df)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = explanations_df.collect()

    assert sorted(row[:4] for row in rows) == next(iter(tables.values()))
    for row in rows:
        ids = rated[row.user_id]
        hessian = vectors[ids].T @ vectors[ids] + 0.1 * len(ids) * np.eye(4)
        terms = (
            vectors[row.movie_id]
            @ np.linalg.pinv(hessian)
            @ vectors[ids].T
            * (1 + ids / 7)
        )
        order = np.argsort(-terms)
        assert row.reason_ids == order[:3].tolist()
        assert row.contributions == pytest.approx(terms[order[:3]].tolist())
        assert row.other_contribution == pytest.approx(terms[order[3:]].sum())
