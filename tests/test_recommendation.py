"""End-to-end tests for the recommendation jobs."""

import os
from collections import defaultdict

import pytest

from tastemill.plans import recommendation as jobs
from tastemill.plans.curation_sql import CURATE_DATASET, TOP_RATINGS
from tastemill.plans.exchange_sql import LOAD_MOVIES_CSV, LOAD_RATINGS_CSV
from tastemill.plans.shared_sql import IS_TEST_EXPR, PREFERENCE_CTES
from tastemill.settings import CurationRules, ModelSettings
from tastemill.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    stop_at_publication,
    tuples,
)

FAST_SETTINGS = ModelSettings(rank=6, iterations=3)

LOADED_CATALOG_SQL = f"""
FROM ({LOAD_MOVIES_CSV})
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name, line_no) = 1
"""


def candidates(data_dir, catalog, ratings):
    """Return all eligible (user, movie) pairs with their catalog title and rating statistics."""
    sql = f"""
    WITH movie_catalog AS ({catalog}), {PREFERENCE_CTES},
    train AS (
        FROM (SELECT user_id, movie_id, rating FROM ({ratings}) UNION ALL
              SELECT user_id, movie_id, rating FROM valid_lists JOIN unique_titles USING (title))
        WHERE rating IS NOT NULL AND NOT ({IS_TEST_EXPR})
    )
    SELECT user_id, movie_id, title, ratings_count, ratings_avg
    FROM (FROM valid_users, movie_catalog) ANTI JOIN preferences USING (user_id, title)
    WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
    """
    return tuples(run_duckdb_query(data_dir, sql))


def assert_ranked_by_score(rows):
    rankings = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.place):
        rankings[row.user_id, row.asDict().get("side", "top")].append(row)
    assert rankings
    for (_, side), ranked_rows in rankings.items():
        scores = [row.score for row in ranked_rows]
        assert [row.place for row in ranked_rows] == list(
            range(1, len(ranked_rows) + 1)
        )
        assert scores == sorted(scores, reverse=side == "top")


@pytest.mark.parametrize(
    ("job", "catalog", "ratings"),
    [
        (jobs.recommend_movies, LOADED_CATALOG_SQL, LOAD_RATINGS_CSV),
        (jobs.curate_and_recommend, CURATE_DATASET, TOP_RATINGS),
    ],
    ids=["delivered", "curated"],
)
def test_large_list_length_returns_exact_candidate_set(
    spark, odd_dir, output_dir, job, catalog, ratings
):
    recommendations = job(
        spark, odd_dir, output_dir, list_length=100, settings=FAST_SETTINGS
    )
    assert_ranked_by_score(recommendations.collect())
    for side in ("top", "bottom"):
        actual = recommendations.where(recommendations.side == side).drop(
            "side", "place", "score"
        )
        assert_same_rows(actual, candidates(odd_dir, catalog, ratings))

    store = TableStore(spark, output_dir)
    assert_same_rows(
        store.read("invalid_users").select("user_id"), zip(range(1001, 1007))
    )
    assert store.read("unmatched_titles").where("title = 'harbor'").count() == 1
    assert (
        store.read("report_lines").where("place > 0").count() == recommendations.count()
    )
    (metrics,) = store.read("metrics").collect()
    assert (
        metrics.catalog_rows == len(run_duckdb_query(odd_dir, catalog))
        and metrics.rmse > 0
    )


def test_default_recommendations_are_personalized_and_favor_high_ratings(
    spark, medium_dir, output_dir
):
    recommendations = jobs.recommend_movies(spark, medium_dir, output_dir)
    assert_ranked_by_score(recommendations.collect())
    means = dict(recommendations.groupBy("side").avg("ratings_avg").collect())
    assert means["top"] > means["bottom"] + 0.5
    assert (
        recommendations.where("side = 'top' AND place = 1")
        .select("movie_id")
        .distinct()
        .count()
        > 10
    )
    assert TableStore(spark, output_dir).read("metrics").first().r_squared > 0.4


def test_interrupted_run_resumes_only_from_complete_exports(spark, odd_dir, output_dir):
    def run_job(rules=CurationRules()):
        jobs.curate_and_recommend(
            spark, odd_dir, output_dir, rules=rules, settings=FAST_SETTINGS
        )

    def list_export_files():
        return sorted(os.listdir(*TableStore(spark, output_dir).folders("ratings_csv")))

    with stop_at_publication(1):
        run_job()
    assert list(TableStore(spark, output_dir)) == []

    with stop_at_publication(1, published=True):
        run_job(CurationRules(after_year=1900))
    custom_rules_files = list_export_files()
    with stop_at_publication(1, published=True):
        run_job()
    committed_files = list_export_files()
    run_job()
    assert list_export_files() == committed_files != custom_rules_files

    with stop_at_publication(1, published=True):
        run_job()
    assert list_export_files() != committed_files


def test_rated_movies_are_excluded_and_approx_search_has_high_recall(spark, medium_dir):
    settings = ModelSettings(rank=10, iterations=8)
    exact = jobs.recommend_for_all_raters(
        spark, medium_dir, settings=settings
    ).collect()
    approx = jobs.approx_recommendations(spark, medium_dir, settings=settings).collect()
    active_users_sql = """
    SELECT user_id FROM (
        FROM ratings WHERE rating IS NOT NULL QUALIFY count(*) OVER (PARTITION BY movie_id) > 10
    ) GROUP BY user_id HAVING count(*) > 20
    """
    users = tuples(run_duckdb_query(medium_dir, active_users_sql))
    rated = set(
        tuples(run_duckdb_query(medium_dir, "SELECT user_id, movie_id FROM ratings"))
    )
    for rows, rows_per_user in ((exact, 20), (approx, 40)):
        assert_ranked_by_score(rows)
        assert_same_rows([row[:1] for row in rows], users * rows_per_user)
        assert not rated & {(row.user_id, row.movie_id) for row in rows}

    exact_pairs = {(row.user_id, row.movie_id) for row in exact}
    approx_pairs = {(row.user_id, row.movie_id) for row in approx if row.side == "top"}
    assert len(exact_pairs & approx_pairs) > 0.97 * len(exact_pairs)
