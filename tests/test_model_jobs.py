"""Tests that the model jobs outperform the baselines and produce the expected rows."""

from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tastemill.operators.model import RatingModel
from tastemill.plans import model as jobs
from tastemill.plans.training_data import (
    baseline_metrics,
    load_train_test_split,
    training_set,
)
from tastemill.settings import ModelSettings, StreamSettings, SplitSettings
from tastemill.sources.store import TableStore
from tastemill.streaming.model import stream_refresh_model, stream_score_requests
from tests.odd_tables import HOT_USER, odd_tables
from tests.support import assert_same_rows, stop_at_publication, tuples, write_tables

# Kept small for speed. Training is deterministic, so jobs with these settings get the same factors.
FAST_SETTINGS = ModelSettings(rank=6, iterations=3)


@pytest.fixture(scope="module")
def model_dir(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    jobs.train_rating_model(spark, odd_dir, path, settings=FAST_SETTINGS)
    return path


@pytest.fixture(scope="module")
def trained(spark, model_dir):
    return split_factors_by_side(
        RatingModel.load(TableStore(spark, model_dir)).factors()
    )


@pytest.fixture(scope="module")
def train_and_test(spark, odd_dir):
    return [tuples(df) for df in load_train_test_split(spark, odd_dir, SplitSettings())]


def split_factors_by_side(factors_df):
    factors_by_side = {"user": {}, "movie": {}}
    for side, entity_id, _, vector in tuples(factors_df):
        factors_by_side[side][entity_id] = np.array(vector)
    return factors_by_side["user"], factors_by_side["movie"]


def predict(factors, user, movie):
    users, movies = factors
    return users[user] @ movies[movie] if user in users and movie in movies else None


def reference_score_responses(factors):
    for request_id, user, movie, _ in odd_tables()["score_requests"]:
        score = predict(factors, user, movie)
        unknown_status = "unknown_movie" if user in factors[0] else "unknown_user"
        yield request_id, user, movie, (
            unknown_status if score is None else "scored"
        ), score


def test_default_model_beats_every_baseline_on_held_out_rows(spark, medium_dir):
    (metrics,) = jobs.evaluate_rating_model(spark, medium_dir).collect()
    for baseline in baseline_metrics(spark, medium_dir).collect():
        assert metrics.rmse < 0.85 * baseline.rmse
        assert metrics.dropped_rows == baseline.dropped_rows
        assert metrics.test_rows == baseline.scored_rows + baseline.dropped_rows
    assert metrics.r_squared == pytest.approx(
        1 - metrics.rmse**2 / metrics.rating_variance
    )


def test_model_and_keys_cover_exactly_the_training_ids(
    spark, model_dir, trained, train_and_test
):
    keys = TableStore(spark, model_dir).read("id_keys")
    for column, side in enumerate(("user", "movie")):
        ids = sorted({row[column] for row in train_and_test[0]})
        assert sorted(trained[column]) == ids
        assert_same_rows(
            keys.where(keys.side == side).select("dense_key", "id"), enumerate(ids)
        )


@pytest.mark.usefixtures("either_join")
def test_training_curve_decreases_to_model_rmse(
    spark, odd_dir, trained, train_and_test
):
    # The fourth iteration reports the error of the factors produced by the first three.
    settings = replace(FAST_SETTINGS, iterations=4)
    curve = sorted(tuples(jobs.training_curve(spark, odd_dir, settings=settings)))
    errors = [
        rating - predict(trained, user, movie)
        for user, movie, rating in train_and_test[0]
    ]
    assert [row[:2] for row in curve] == [
        (iteration, len(errors)) for iteration in (1, 2, 3, 4)
    ]
    assert (
        curve[0][2]
        > curve[3][2]
        == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-5)
    )


def test_training_curve_reports_correct_rmse_with_outlier(spark, tmp_path):
    tables = odd_tables()
    outliers = [
        (HOT_USER, movie[0], 1e6, None) for movie in tables["movie_catalog"][:1]
    ]
    data_dir = write_tables(
        tmp_path, **tables | {"ratings": tables["ratings"] + outliers}
    )
    options = {"split": SplitSettings(test_share=0), "active_over": 5}
    factors = split_factors_by_side(
        jobs.train_rating_model(spark, data_dir, settings=FAST_SETTINGS, **options)
    )
    curve = jobs.training_curve(
        spark, data_dir, settings=replace(FAST_SETTINGS, iterations=4), **options
    )

    rows = tuples(training_set(spark, data_dir, preferences=[], **options))
    assert outliers[0][:3] in [row[:3] for row in rows]
    default_active_users = (
        load_train_test_split(spark, data_dir, SplitSettings(0))[0]
        .select("user_id")
        .distinct()
    )
    assert len(factors[0]) > default_active_users.count()
    errors = [
        rating - predict(factors, user, movie) for user, movie, rating, *_ in rows
    ]
    assert max(tuples(curve)) == pytest.approx(
        (4, len(rows), np.mean(np.square(errors)) ** 0.5)
    )


def test_held_out_scores(spark, odd_dir, trained, train_and_test):
    scores = [(row, predict(trained, *row[:2])) for row in train_and_test[1]]
    expected = [(*row, score is None, score) for row, score in scores]
    assert_same_rows(
        jobs.score_held_out(spark, odd_dir, settings=FAST_SETTINGS), expected
    )


@pytest.mark.usefixtures("either_join")
def test_requests_are_scored_with_saved_model(spark, odd_dir, model_dir, trained):
    responses_df = jobs.score_requested_pairs(spark, odd_dir, model_dir=model_dir)
    assert_same_rows(responses_df, reference_score_responses(trained))


def test_tuning_evaluates_full_grid_and_flags_best_trial(
    spark, odd_dir, trained, train_and_test
):
    trials = jobs.tune_rating_model(
        spark, odd_dir, ranks=(2, 6), iteration_counts=(1, 3)
    ).collect()
    trials_by_params = {row[:2]: row for row in trials}
    assert sorted(trials_by_params) == [(2, 1), (2, 3), (6, 1), (6, 3)]
    assert [row for row in trials if row.is_best] == [
        min(trials, key=lambda row: row.test_rmse)
    ]

    scored = (
        [(row[2], predict(trained, *row[:2])) for row in rows]
        for rows in train_and_test
    )
    errors = [
        [rating - score for rating, score in rows if score is not None]
        for rows in scored
    ]
    expected = (*map(len, errors), *(np.sqrt(np.mean(np.square(e))) for e in errors))
    assert trials_by_params[6, 3][2:6] == pytest.approx(expected)


def test_ranking_quality(spark, odd_dir, trained, train_and_test):
    (users, movies), (train, test) = trained, train_and_test
    seen = {row[:2] for row in train}
    relevant_by_user = defaultdict(set)
    for user, movie, rating in test:
        if rating >= 4 and user in users:
            relevant_by_user[user].add(movie)
    expected = []
    for user, relevant in relevant_by_user.items():
        ranked = sorted(
            (-users[user] @ v, m) for m, v in movies.items() if (user, m) not in seen
        )
        top_k = [movie for _, movie in ranked[:20]]
        hits = len(relevant.intersection(top_k))
        expected.append(
            (user, len(relevant), top_k, hits, hits / 20, hits / len(relevant))
        )
    assert_same_rows(
        jobs.ranking_quality(spark, odd_dir, settings=FAST_SETTINGS), expected
    )


def test_similar_movies_are_ranked_by_cosine_similarity(spark, odd_dir):
    rows = jobs.similar_movies_by_factors(
        spark, odd_dir, settings=FAST_SETTINGS
    ).collect()
    normalized = {
        row.movie_id: row.factors / np.linalg.norm(row.factors) for row in rows
    }
    for row in rows:
        query = normalized[row.movie_id]
        nearest = sorted(
            (-query @ v, m) for m, v in normalized.items() if m != row.movie_id
        )[:20]
        assert row.neighbor_ids == [movie for _, movie in nearest]
        assert row.similarities == pytest.approx(
            [-neg_similarity for neg_similarity, _ in nearest]
        )


def test_new_users_are_folded_in_using_saved_factors(
    spark, odd_dir, tmp_path, output_dir
):
    _, movies = split_factors_by_side(
        jobs.fold_in_new_users(spark, odd_dir, output_dir, settings=FAST_SETTINGS)
    )
    catalog = odd_tables()["movie_catalog"]
    prefs = [(-1, title, 1 + movie % 5) for movie, title, *_ in catalog[40:52]]
    x = np.array([movies[row[0]] for row in catalog[40:52]])
    user_vector = np.linalg.solve(
        x.T @ x + 1.2 * np.eye(6), x.T @ [pref[2] for pref in prefs]
    )

    # Omit the rating history so these calls can only succeed by reusing the saved factors.
    catalog_only = write_tables(tmp_path / "input", movie_catalog=catalog)
    users, _ = split_factors_by_side(
        jobs.fold_in_new_users(spark, catalog_only, output_dir, preferences=prefs)
    )
    assert list(users) == [-1] and users[-1] == pytest.approx(user_vector, abs=1e-4)

    recs_df = jobs.recommend_for_newcomers(
        spark, catalog_only, output_dir, preferences=prefs, list_length=1
    )
    unrated = movies.keys() - {row[0] for row in catalog[40:52]}
    worst, *_, best = sorted(unrated, key=lambda movie: user_vector @ movies[movie])
    assert_same_rows(
        recs_df.select("side", "movie_id"), [("top", best), ("bottom", worst)]
    )


def test_explanations_match_per_rating_contributions(spark, odd_dir, output_dir):
    rated = {
        row[0]: (row[1], 1 + row[0] % 5) for row in odd_tables()["movie_catalog"][40:52]
    }
    options = {
        "preferences": [(-1, *pref) for pref in rated.values()],
        "settings": FAST_SETTINGS,
    }
    rows = jobs.explain_recommendations(spark, odd_dir, output_dir, **options).collect()
    top_df = jobs.recommend_for_newcomers(spark, odd_dir, output_dir, **options).where(
        "side = 'top'"
    )
    assert_same_rows(
        [row[:4] for row in rows], top_df["user_id", "place", "movie_id", "score"]
    )

    movies = {
        row[0]: row[2]
        for row in tuples(TableStore(spark, output_dir).read("movie_factors"))
    }
    design = np.vstack([[movies[movie] for movie in rated], np.sqrt(1.2) * np.eye(6)])
    targets = np.vstack(
        [np.diag([rating for _, rating in rated.values()]), np.zeros((6, 12))]
    )
    assert len(rows) == 20
    for row in rows:
        terms = dict(
            zip(rated, movies[row.movie_id] @ np.linalg.lstsq(design, targets)[0])
        )
        assert row.reason_ids == sorted(terms, key=terms.get, reverse=True)[:3]
        assert row.contributions == pytest.approx(
            [terms[movie] for movie in row.reason_ids]
        )
        assert sum(row.contributions) + row.other_contribution == pytest.approx(
            row.score
        )


def test_training_set_includes_supplied_preferences(spark, odd_dir):
    catalog = odd_tables()["movie_catalog"][40:50]
    prefs = [(-1, row[1], 4) for row in catalog] + [(-2, catalog[0][1], 4)]
    train_df = training_set(
        spark, odd_dir, preferences=prefs, split=SplitSettings(test_share=0)
    )
    expected = [(-1, row[0], 4.0, "preference", False) for row in catalog]
    assert_same_rows(train_df.where("origin = 'preference'"), expected)


def test_stream_scores_requests_exactly_once_with_same_model(
    spark, tmp_path, output_dir, trained
):
    tables = odd_tables()
    requests = tables.pop("score_requests")
    data_dir = write_tables(tmp_path / "input", **tables, score_requests=requests[:90])
    with stop_at_publication(2, published=True):
        stream_score_requests(spark, data_dir, output_dir, settings=FAST_SETTINGS)
    write_tables(
        data_dir, score_requests=requests[90:], ratings=tables["ratings"][:500]
    )
    responses_df = stream_score_requests(
        spark, data_dir, output_dir, settings=FAST_SETTINGS
    )
    assert_same_rows(responses_df, reference_score_responses(trained))


def test_stream_publishes_new_model_version_after_change_threshold(
    spark, tmp_path, output_dir
):
    tables = odd_tables()
    ts = tables.pop("rating_updates")[0][4]
    updates = [
        (n, -1, row[0], 5.0, ts, ts) for n, row in enumerate(tables["movie_catalog"])
    ]
    data_dir = write_tables(tmp_path / "input", **tables, rating_updates=updates[:10])

    def refresh():
        rate_limit = StreamSettings(files_per_batch=1)
        versions_df = stream_refresh_model(
            spark,
            data_dir,
            output_dir,
            refresh_share=0.03,
            settings=FAST_SETTINGS,
            pace=rate_limit,
        )
        return sorted(tuples(versions_df.select("model_version", "changes_count")))

    assert refresh() == [(1, 0)]
    metadata = TableStore(spark, output_dir).notes
    assert (
        metadata["pending_changes"] == 10 < 0.03 * metadata["train_rows"] < len(updates)
    )
    write_tables(data_dir, rating_updates=updates)
    with stop_at_publication(1):
        refresh()
    assert refresh() == [(1, 0), (2, len(updates))]

    factors = split_factors_by_side(
        RatingModel.load(TableStore(spark, output_dir)).factors()
    )
    assert np.mean([predict(factors, -1, movie) for movie in factors[1]]) > 4
    assert len(list(Path(output_dir, "_manifests").glob("*.json"))) == 3
