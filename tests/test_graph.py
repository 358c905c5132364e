"""Tests that the iterative graph jobs match pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tastemill.operators import components
from tastemill.plans import graph
from tastemill.session import session_settings
from tastemill.sources.store import TableStore
from tests.odd_tables import odd_tables
from tests.support import assert_same_rows, write_tables

SIDES = ("user", "movie")


def drop_null_ratings(ratings):
    return [row[:3] for row in ratings if row[2] is not None]


def reference_dense_core(ratings, user_cutoff, movie_cutoff):
    edges = {row[:2] for row in ratings}
    while True:
        users, movies = (Counter(edge[side] for edge in edges) for side in (0, 1))
        core = {
            (u, m)
            for u, m in edges
            if users[u] > user_cutoff and movies[m] > movie_cutoff
        }
        if core == edges:
            return edges
        edges = core


def reference_components(ratings):
    component_by_node = {}
    for user, movie, _ in drop_null_ratings(ratings):
        endpoints = ("user", user), ("movie", movie)
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in endpoints)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    for node, component in component_by_node.items():
        users = [node_id for side, node_id in component if side == "user"]
        yield *node, min(users), len(users), len(component) - len(users)


@pytest.mark.usefixtures("either_join")
def test_dense_core(spark, odd_dir, output_dir):
    edges = reference_dense_core(odd_tables()["ratings"], 20, 10)
    degrees = Counter(node for edge in edges for node in zip(SIDES, edge))
    assert edges
    result_df = graph.dense_core(spark, odd_dir, output_dir)
    assert_same_rows(result_df, [(*node, degree) for node, degree in degrees.items()])
    assert_same_rows(TableStore(spark, output_dir).read("core_links"), edges)


def test_dense_core_prunes_long_chain_until_convergence(spark, tmp_path):
    biclique = [(user, movie) for user in (-1, 0) for movie in (-1, 0)]
    chain = [(i + offset, i) for i in range(12) for offset in (0, 1)]
    data_dir = write_tables(tmp_path, ratings=biclique + chain)
    result_df = graph.dense_core(spark, data_dir, active_over=1, well_known_over=1)
    assert_same_rows(
        result_df, [(side, node_id, 2) for side in SIDES for node_id in (-1, 0)]
    )


def test_dense_core_prunes_movies_when_all_users_start_above_threshold(spark, tmp_path):
    biclique = [(user, movie) for user in (1, 2) for movie in (1, 2)]
    data_dir = write_tables(tmp_path, ratings=[*biclique, (3, 1), (3, 9), (3, 9)])
    result_df = graph.dense_core(spark, data_dir, active_over=1, well_known_over=1)
    assert_same_rows(
        result_df, [(side, node_id, 2) for side in SIDES for node_id in (1, 2)]
    )


@pytest.mark.usefixtures("either_join")
def test_biases(spark, odd_dir):
    rows = drop_null_ratings(odd_tables()["ratings"])
    mean = fmean(row[2] for row in rows)
    biases = [{}, {}]
    counts = [Counter(row[side] for row in rows) for side in (0, 1)]
    for side in (1, 0) * 10:
        residuals = defaultdict(float)
        for row in rows:
            residuals[row[side]] += (
                row[2] - mean - biases[1 - side].get(row[1 - side], 0)
            )
        biases[side] = {
            key: total / (counts[side][key] + 10) for key, total in residuals.items()
        }
    expected = [
        (SIDES[side], key, counts[side][key], bias)
        for side in (0, 1)
        for key, bias in biases[side].items()
    ]
    assert_same_rows(graph.rating_biases(spark, odd_dir), expected)


@pytest.mark.usefixtures("either_join")
def test_connected_components(spark, odd_dir):
    expected = reference_components(odd_tables()["ratings"])
    assert_same_rows(graph.rating_graph_components(spark, odd_dir), expected)


def test_connected_components_merge_long_chains_across_tasks(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(601)]
    ratings = [
        (ids[i], ids[i + offset], None if i == 400 else 3.0)
        for i in range(600)
        for offset in (0, 1)
    ]
    rng.shuffle(ratings)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 20)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        result_df = graph.rating_graph_components(
            spark, write_tables(tmp_path, ratings=ratings)
        )
    assert_same_rows(result_df, reference_components(ratings))
