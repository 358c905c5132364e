"""Tests that jobs match hand-computed results on small synthetic tables."""

from datetime import datetime

import pytest

from tastemill.plans import (
    curation,
    exploration,
    maintenance,
    model_free,
    pages,
    preferences,
    quality,
    training_data,
)
from tastemill.settings import CurationRules, ListRules, RatingScale
from tests.support import assert_same_rows, write_tables

EARLY = datetime(2023, 1, 1)
LATE = datetime(2024, 1, 1)
RULES = CurationRules(catalog_size=2, active_over=1)
RELAXED_PREFERENCE_RULES = ListRules(least_rated=1)


def results(*urls):
    return "".join(f"<a href='{url}'><h3>Result</h3></a>" for url in urls)


TABLES = {
    "movies": [
        (1, "One (2016)", "Action", None),
        (2, "Two (2017)", "Action|Drama", None),
        (3, "Three (2018)", "Action", None),
        (4, "Four (2019)", "Documentary", None),
        (5, "Five (1999)", "Action", 2020),
    ],
    "ratings": [
        *[
            (1, 1, 5.0, EARLY),
            (1, 2, 4.0, EARLY),
            (1, 3, 4.0, EARLY),
            (1, 5, 1.0, EARLY),
        ],
        *[(2, 1, 4.0, EARLY), (2, 2, 5.0, EARLY), (2, 5, 2.0, EARLY)],
        *[
            (3, 1, 3.0, LATE),
            (3, 4, 2.3, EARLY),
            (4, 5, 3.0, EARLY),
            (5, 9, None, EARLY),
        ],
    ],
    "movie_catalog": [
        (1, "One", "", 10, 4.0),
        (2, "Two", "", 20, 3.0),
        (3, "Three", "", 30, 2.0),
    ],
    "preferences": [(7, "One", 5.0), (8, "One", 4.0), (8, "Two", 4.5), (9, "One", 7.3)],
    "rating_updates": [
        *[(1, 1, 1, 2.0, LATE, LATE)] * 2,
        (2, 2, 2, None, LATE, LATE),
        (3, 3, 1, 1.0, EARLY, LATE),
        (4, 3, 3, 5.0, LATE, LATE),
    ],
    "movie_updates": [
        (2, 4, "Four (2000)", "Drama", EARLY),
        (1, 4, "Four (2001)", "Drama", LATE),
        (3, 6, "Six", None, LATE),
        (4, 5, "Five (1998)", "Action", LATE),
    ],
    "page_captures": [
        (
            9,
            "q",
            EARLY,
            results("http://a", "HTTPS://B:1/", "http://a/again", "http://c"),
        ),
        (1, "q", LATE, None),
        (2, "q", LATE, results("http://c", "http://b", "http://a")),
        (3, "q", LATE, results("/no/host")),
        (4, "q", LATE, results("http://a")),
        (5, "Q", LATE, results("http://a")),
    ],
}
FIRST = {"a": 1, "b": 2, "c": 4}

CASES = {
    "leaderboard": (
        exploration.action_leaderboard,
        {"ratings_over": 1},
        [(1, "One (2016)", 3, 1), (5, "Five (1999)", 3, 2), (2, "Two (2017)", 2, 3)],
    ),
    "funnel": (
        curation.curation_funnel,
        {"rules": RULES},
        [
            ("all", 11, 6, 5),
            ("recent", 7, 4, 3),
            ("eligible", 6, 3, 3),
            ("top_movies", 5, 2, 3),
            ("curated", 4, 2, 2),
        ],
    ),
    "catalog changes": (
        curation.catalog_changes,
        {"rules": CurationRules(catalog_size=2, exempt_ids=(5,))},
        [
            (1, "One (2016)", "stayed", 10, 3),
            (2, "Two", "left", 20, 2),
            (3, "Three", "left", 30, 1),
            (5, "Five (1999)", "entered", None, 3),
        ],
    ),
    "curation": (
        curation.curate_dataset,
        {"rules": RULES},
        [
            (1, "One (2016)", "Action", 2, 4.5, 1),
            (2, "Two (2017)", "Action|Drama", 2, 4.5, 2),
        ],
    ),
    "curation with an exempt movie": (
        curation.curate_dataset,
        {"rules": CurationRules(catalog_size=2, active_over=1, exempt_ids=(5,))},
        [
            (1, "One (2016)", "Action", 2, 4.5, 1),
            (5, "Five (1999)", "Action", 2, 1.5, 2),
        ],
    ),
    "top users": (curation.top_users, {"rules": RULES}, [(1, 2, 4.5), (2, 2, 4.5)]),
    "merged ratings": (
        maintenance.upsert_ratings,
        {},
        [
            (1, 1, 2.0, LATE, 1),
            (3, 3, 5.0, LATE, 4),
            *(
                (*row, None)
                for row in TABLES["ratings"]
                if row[:2] not in [(1, 1), (2, 2)]
            ),
        ],
    ),
    "merged movies": (
        maintenance.upsert_movies,
        {},
        [
            (4, "Four (2001)", "Drama", 2001, "updated"),
            (5, "Five (1998)", "Action", 1998, "updated"),
            (6, "Six", None, None, "inserted"),
            *((*row, "kept") for row in TABLES["movies"][:3]),
        ],
    ),
    "maintained statistics": (
        maintenance.maintain_movie_stats,
        {},
        [
            *[(1, 3, 3, 3.0), (2, 2, 1, 4.0), (3, 1, 2, 4.5)],
            *[(4, 1, 1, 2.3), (5, 3, 3, 2.0), (9, 1, 1, None)],
        ],
    ),
    "refreshed curation": (
        maintenance.refresh_curated_dataset,
        {"rules": RULES},
        [
            (1, 1, "changed", "rating", 5.0, 2.0),
            (1, 2, "removed", "movie", 4.0, None),
            (1, 3, "added", "movie", None, 4.0),
            (2, 1, "removed", "user", 4.0, None),
            (2, 2, "removed", "movie", 5.0, None),
            (3, 1, "added", "user", None, 3.0),
            (3, 3, "added", "movie", None, 5.0),
        ],
    ),
    "refreshed curation with an exempt movie": (
        maintenance.refresh_curated_dataset,
        {"rules": CurationRules(catalog_size=2, active_over=1, exempt_ids=(5,))},
        [(1, 1, "changed", "rating", 5.0, 2.0)],
    ),
    "rank history": (
        pages.track_search_ranks,
        {},
        [
            *(
                (9, "q", EARLY, None, host, rank, None, "first")
                for host, rank in FIRST.items()
            ),
            (2, "q", LATE, 9, "a", 3, 1, "fell"),
            (2, "q", LATE, 9, "b", 2, 2, "same"),
            (2, "q", LATE, 9, "c", 1, 4, "rose"),
            (3, "q", LATE, 2, "a", None, 3, "left"),
            (3, "q", LATE, 2, "b", None, 2, "left"),
            (3, "q", LATE, 2, "c", None, 1, "left"),
            (4, "q", LATE, 3, "a", 1, None, "entered"),
            (5, "Q", LATE, None, "a", 1, None, "first"),
        ],
    ),
    "liked together": (
        model_free.co_liked_recommendations,
        {"list_rules": RELAXED_PREFERENCE_RULES},
        [(7, 1, 2, "Two", 2), (7, 2, 3, "Three", 1), (8, 1, 3, "Three", 2)],
    ),
    "candidates": (
        model_free.recommendation_candidates,
        {"list_rules": RELAXED_PREFERENCE_RULES},
        [(7, 2, "Two"), (7, 3, "Three"), (8, 3, "Three")],
    ),
    "lists on a scale of tenths": (
        preferences.validate_preferences,
        {"list_rules": ListRules(4.1, 10, rating_step=0.1, least_rated=1)},
        [
            (7, 1, 1, True, None),
            (8, 2, 2, False, "out_of_range"),
            (9, 1, 1, True, None),
        ],
    ),
    "ratings on a scale of whole stars": (
        quality.quarantine_bad_ratings,
        {"scale": RatingScale(2, 5, rating_step=1)},
        [
            (1, 5, 1.0, EARLY, "out_of_range"),
            (3, 4, 2.3, EARLY, "bad_step"),
            (5, 9, None, EARLY, "unrated"),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.mark.parametrize(("job", "options", "expected"), CASES.values(), ids=CASES)
def test_job_returns_expected_rows(spark, tiny_dir, job, options, expected):
    assert_same_rows(job(spark, tiny_dir, **options), expected)


def test_cold_start_report(spark, tmp_path):
    train_pairs = [(1, 3), (2, 1)]
    holdout_pairs = [(1, 1), (1, 1), (12, 1), (1, 10), (50, 50)]
    data_dir = write_tables(
        tmp_path, ratings=[(*pair, 3.0) for pair in train_pairs + holdout_pairs]
    )
    assert_same_rows(
        training_data.cold_start_report(spark, data_dir),
        [
            ("known", 2, 1, 1),
            ("new_user", 1, 1, 1),
            ("new_movie", 1, 1, 1),
            ("both_new", 1, 1, 1),
        ],
    )
