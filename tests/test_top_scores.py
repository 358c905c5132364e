"""Tiled top-k ranking matches a brute-force sort, and approximate search has high recall."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, count, lit, randn

from tastemill.operators import top_scores as top_scores_module
from tastemill.operators.shortlists import shortlisted_scores
from tastemill.operators.top_scores import TOP_AND_BOTTOM, top_scores
from tastemill.settings import Shortlists
from tastemill.sources.scratch import materialize
from tests.support import assert_same_rows, tuples


def as_tables(spark, queries, targets, excluded):
    rows_by_schema = {
        "query_id BIGINT, factors ARRAY<FLOAT>": list(enumerate(queries.tolist())),
        "target_id BIGINT, factors ARRAY<FLOAT>, priority BIGINT": [
            (target_id, vector, target_id % 3)
            for target_id, vector in enumerate(targets.tolist())
        ],
        "query_id BIGINT, target_id BIGINT": excluded,
    }
    return [
        materialize(spark.createDataFrame(rows, schema))
        for schema, rows in rows_by_schema.items()
    ]


def reference_rankings(queries, targets, excluded, length):
    excluded = set(excluded)
    for query_id, scores in enumerate((queries @ targets.T).tolist()):
        candidates = [
            target_id
            for target_id in range(len(targets))
            if (query_id, target_id) not in excluded
        ]
        for side, sign in (("top", -1), ("bottom", 1)):
            ranked = sorted((sign * scores[t], -(t % 3), t) for t in candidates)
            for rank, (*_, target_id) in enumerate(ranked[:length], 1):
                yield query_id, side, rank, target_id, scores[target_id]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("shelf", "part"), [(1000, 1000), (13, 70)])
def test_exact_top_k_with_ties_and_exclusions(spark, monkeypatch, shelf, part):
    monkeypatch.setattr(top_scores_module, "TARGETS_PER_SHELF", shelf)
    monkeypatch.setattr(top_scores_module, "QUERIES_PER_PART", part)
    rng = np.random.default_rng(0)
    queries, targets = (rng.integers(-2, 3, (n, 3)).astype(float) for n in (600, 50))
    excluded = [tuple(pair) for pair in rng.integers(0, (700, 60), (5000, 2)).tolist()]
    excluded += [(0, target_id) for target_id in range(50)] + [
        (1, target_id) for target_id in range(48)
    ]
    actual = top_scores(
        *as_tables(spark, queries, targets, excluded), 5, TOP_AND_BOTTOM
    )
    assert_same_rows(actual, reference_rankings(queries, targets, excluded, 5))


@pytest.mark.usefixtures("either_join")
def test_approx_top_k_has_high_recall_and_returns_k_results(spark):
    rng = np.random.default_rng(0)
    queries, targets = (
        rng.integers(-99, 100, (n, 4)) + [300.0, 0, 0, 0] for n in (400, 2000)
    )
    excluded = [
        tuple(pair) for pair in rng.integers(0, (400, 2000), (9000, 2)).tolist()
    ]
    excluded += [
        (0, target_id) for target_id in np.argsort(targets @ queries[0])[-900:].tolist()
    ]
    tables = as_tables(spark, queries, targets, excluded)

    approx = tuples(shortlisted_scores(*tables, 10, TOP_AND_BOTTOM, Shortlists()))
    exact = list(reference_rankings(queries, targets, excluded, 10))
    assert_same_rows([row[:3] for row in approx], [row[:3] for row in exact])
    assert_same_rows(
        *([row for row in rows if row[0] == 0] for rows in (approx, exact))
    )
    assert not {(row[0], row[3]) for row in approx} & set(excluded)
    approx_set, exact_set = (
        {(*row[:2], *row[3:]) for row in rows} for rows in (approx, exact)
    )
    assert len(approx_set & exact_set) > 0.95 * len(exact_set)


def random_vectors(spark, num_rows, id_col):
    """Generate random vectors that share a dominant direction, as trained factors do."""
    factors = array(
        3 + randn(num_rows), *(randn(num_rows + 100 * axis) for axis in range(1, 6))
    )
    df = spark.range(num_rows, numPartitions=4).select(
        "id", factors.cast("array<float>")
    )
    return materialize(df.toDF(id_col, "factors"))


def test_replication_is_bounded_and_recall_is_high_with_many_users(spark, monkeypatch):
    queries = random_vectors(spark, 100_000, "query_id")
    targets = random_vectors(spark, 3000, "target_id").withColumn("priority", lit(0))
    excluded = queries.select("query_id", (col("query_id") % 3000).alias("target_id"))
    replicas = []

    def capture_replicas(*args, original=top_scores_module.shelf_copies):
        replicas.append(original(*args))
        return replicas[-1]

    monkeypatch.setattr(top_scores_module, "shelf_copies", capture_replicas)
    monkeypatch.setattr(top_scores_module, "QUERIES_PER_PART", 100)
    exact = top_scores(queries, targets, excluded, 10, TOP_AND_BOTTOM)
    assert replicas[0].count() <= 3000 * 4 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    approx = shortlisted_scores(
        queries, targets, excluded, 10, TOP_AND_BOTTOM, Shortlists()
    )
    joined = exact.drop("score").join(approx, ["query_id", "side", "target_id"], "left")
    recall = dict(tuples(joined.groupBy("side").agg(count("score") / count("*"))))
    assert recall["top"] > 0.97 and recall["bottom"] > 0.97
