"""Report tests on a small synthetic edge-case dataset with hand-computed expected results."""

import pytest

from tastemill.plans import curation, exploration, preferences, quality
from tastemill.settings import CurationRules, ListRules
from tests.support import assert_same_rows, write_tables

DUBBED = "A [cut] [ dub] (2019)"
TWIN = "Twin ( 2016 )"
ALIAS = "B (Bee) (2018)"

TABLES = {
    "movies": [
        (1, DUBBED, "Action| drama |ACTION", None),
        (2, TWIN, "Live-Action", 1990),
        (3, TWIN, "Action|Tragicomedy", 2016),
        (4, ALIAS, None, 2018),
        (5, None, "Drama|", 2019),
        (6, "C) [x] [(", "", None),
    ],
    "ratings": [
        (user_id, movie_id, rating, None)
        for user_id, movie_id, rating in [
            *[(10, 1, 4.0), (10, 1, 4.0), (10, 2, 1.0), (10, 4, None)],
            *[(20, 2, 2.0), (20, 99, 5.0), (30, 2, None), (30, 6, 3.0), (40, 5, 7.0)],
        ]
    ],
    "movie_catalog": [
        (1, "A", "", 9, 4.0),
        (3, "Twin", "", 8, 3.0),
        (2, "Twin", "", 7, 2.0),
    ],
    "preferences": [
        *[(10, "A", 4.0), (10, "Twin", None), (10, "a", 3.0)],
        *[(30, "A", None), (30, "Twin", 2.5), (50, "A", 9.0), (50, "Unknown", None)],
    ],
}

EXPECTED = {
    exploration.dataset_overview: [(9, 5, 2, 4, 40)],
    exploration.action_movies: TABLES["movies"][:2],
    exploration.movie_rating_stats: [
        (1, DUBBED, "Action| drama |ACTION", 2, 2, 4.0),
        (2, TWIN, "Live-Action", 3, 2, 1.5),
        (4, ALIAS, None, 1, 0, None),
        (5, None, "Drama|", 1, 1, 7.0),
        (6, "C) [x] [(", "", 1, 1, 3.0),
    ],
    exploration.user_activity_ranking: [
        (10, 4, 3.0, 1),
        (20, 2, 3.5, 2),
        (30, 2, 3.0, 3),
        (40, 1, 7.0, 4),
    ],
    exploration.leaderboards_by_genre: [
        ("action", 1, 1, DUBBED, 2, 4.0),
        ("drama", 1, 1, DUBBED, 2, 4.0),
        ("drama", 2, 5, None, 1, 7.0),
        ("live-action", 1, 2, TWIN, 3, 1.5),
    ],
    exploration.ratings_by_release_year: [(2016, 2, 3, 1.5, 3), (2019, 2, 3, 5.0, 0)],
    quality.title_second_bracket: [
        (1, DUBBED, " dub"),
        *((movie_id, title, None) for movie_id, title, _, _ in TABLES["movies"][1:]),
    ],
    quality.title_year_preview: [
        (1, DUBBED, None, 2019, "filled"),
        (2, TWIN, 1990, 2016, "replaced"),
        (3, TWIN, 2016, 2016, "none"),
        (4, ALIAS, 2018, None, "cleared"),
        (6, "C) [x] [(", None, None, "none"),
    ],
    quality.title_year_failures: [
        (4, ALIAS, "not_integer", 1),
        (5, None, "no_group", 1),
        (6, "C) [x] [(", "unbalanced", 1),
    ],
    quality.duplicate_titles: [
        ("movies", TWIN, 2, [2, 3]),
        ("movie_catalog", "Twin", 2, [2, 3]),
    ],
    preferences.resolve_preferences: [(10, 1, 4.0), (50, 1, 9.0)],
    preferences.assign_free_user_ids: [(10, True, 51), (30, True, 52), (50, False, 50)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), EXPECTED[job])


def test_response_rates_skip_invalid_lists_and_deduplicate_titles(spark, data_dir):
    rules = ListRules(least_rated=1)
    rates = preferences.questionnaire_response_rates(spark, data_dir, list_rules=rules)
    assert_same_rows(rates, [("A", 2, 1, 0.5, 4.0), ("Twin", 2, 1, 0.5, 2.5)])


def test_questionnaire_ranks_by_curated_ratings_when_available(spark, data_dir):
    titles = curation.questionnaire_titles(
        spark, data_dir, rules=CurationRules(active_over=1)
    )
    ranked = titles.select("place", "movie_id", "ratings_count", "ratings_avg")
    assert_same_rows(ranked, [(1, 1, 2, 4.0), (2, 2, 1, 1.0), (3, 5, 1, 7.0)])
