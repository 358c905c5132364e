"""Title suggestions match a brute-force edit distance search."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, lower, overlay

from tastemill.operators.spelling import candidate_pairs
from tastemill.plans.preferences import suggest_titles
from tastemill.sources.tables import read_table
from tests.odd_tables import odd_tables
from tests.support import assert_same_rows, write_tables


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for column, y in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[column + 1] + 1, prev_row[column] + (x != y))
            )
    return row[-1]


def reference_suggestions(preferences, catalog):
    catalog_titles = {row[1] for row in catalog}
    unmatched = Counter(
        t
        for _, t, rating in preferences
        if rating is not None and t not in catalog_titles
    )
    for input_title, user_count in unmatched.items():
        distance, _, movie_id, title = min(
            (
                edit_distance(input_title.lower(), title.lower()),
                -ratings_count,
                movie_id,
                title,
            )
            for movie_id, title, _, ratings_count, _ in catalog
        )
        yield input_title, user_count, movie_id, title, distance


@pytest.mark.usefixtures("either_join")
def test_edge_case_titles(spark, odd_dir):
    tables = odd_tables()
    expected = reference_suggestions(tables["preferences"], tables["movie_catalog"])
    assert_same_rows(suggest_titles(spark, odd_dir), expected)


def test_random_titles_with_many_ties(spark, tmp_path):
    rng = random.Random(2)

    def make_title():
        return "".join(rng.choices("aAb éèÉ\U0001f39e", k=rng.randint(0, 12)))

    catalog = [
        (movie_id, make_title(), None, rng.randint(1, 3), 3.0) for movie_id in range(60)
    ]
    preferences = [(user_id, make_title(), 3.0) for user_id in range(600)]
    data_dir = write_tables(tmp_path, preferences=preferences, movie_catalog=catalog)
    assert_same_rows(
        suggest_titles(spark, data_dir), reference_suggestions(preferences, catalog)
    )


def test_empty_catalog_returns_no_suggestions(spark, tmp_path):
    data_dir = write_tables(tmp_path, preferences=[(1, "A", 3.0)], movie_catalog=[])
    assert suggest_titles(spark, data_dir).isEmpty()


def test_candidate_pairs_are_a_small_fraction_of_cross_join(spark, medium_dir):
    catalog_titles = read_table(spark, medium_dir, "movie_catalog").select(
        lower("title").alias("known")
    )
    mistyped = overlay(col("known"), lit("xq"), 4)
    pairs = candidate_pairs(
        catalog_titles.select(mistyped, mistyped).toDF("title", "text"), catalog_titles
    )
    assert (
        0.9 * catalog_titles.count()
        < pairs.count()
        < 0.03 * catalog_titles.count() ** 2
    )
