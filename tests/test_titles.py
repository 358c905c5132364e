"""Edge-case tests for year parsing, bracket extraction and report line formatting."""

from pyspark.sql.functions import col

from tastemill.functions.report_lines import HEADING_LINE, format_movie_line
from tastemill.functions.titles import (
    extract_second_bracket,
    title_year,
    year_parse_error,
)
from tastemill.plans.curation import backfill_movie_year
from tests.support import assert_same_rows, write_tables

CASES = [
    ("Harbor (2016)", 2016, None, None),
    ("Harbor ( +2016 )", 2016, None, None),
    ("(12) Harbors (2018)", 12, None, None),
    (None, None, "no_group", None),
    ("Harbor", None, "no_group", None),
    ("Harbor (2016", None, "unbalanced", None),
    ("Harbor :) (2016)", None, "unbalanced", None),
    ("Harbor (Le Port) (2017)", None, "not_integer", None),
    ("Harbor ((2017))", None, "not_integer", None),
    ("Harbor ()", None, "not_integer", None),
    ("Harbor (2016-2018)", None, "not_integer", None),
    ("Harbor (2147483648)", None, "not_integer", None),
    ("Harbor [cut] (2019)", 2019, None, None),
    ("Harbor [cut] [dub] (2019)", 2019, None, "dub"),
    ("Harbor ] [a [ b [c]] (2019)", 2019, None, " b [c"),
    ("Harbor [cut] [] (2019)", 2019, None, ""),
    ("Harbor [cut] [dub (2019)", 2019, None, None),
]


def test_parses_year_and_second_bracket_from_title(spark):
    titles = spark.createDataFrame([case[:1] for case in CASES], "title STRING")
    title = col("title")
    parsed = titles.select(
        title, title_year(title), year_parse_error(title), extract_second_bracket(title)
    )
    assert_same_rows(parsed, CASES)


def test_backfill_skips_exempt_movies_and_titles_without_parentheses(spark, tmp_path):
    titles = ["A (2016)", "B (x)", "C", "D (2016)"]
    movies = [(movie_id, title, None, 1999) for movie_id, title in enumerate(titles)]
    backfilled = backfill_movie_year(
        spark, write_tables(tmp_path, movies=movies), exempt_ids=(3,)
    )
    assert_same_rows(
        backfilled.select("movie_id", "movie_year"), enumerate([2016, None, 1999, 1999])
    )


def test_report_lines_are_padded_but_not_truncated(spark):
    rows = [("\U0001f39e", 2.675, 1234567, 1.005), ("x" * 45, -0.125, 0, 4.0)]
    schema = "title STRING, score DOUBLE, ratings_count BIGINT, ratings_avg DOUBLE"
    lines = [
        line
        for (line,) in spark.createDataFrame(rows, schema)
        .select(format_movie_line())
        .collect()
    ]
    assert lines == [
        "\U0001f39e"
        + " " * 40
        + "2.68".ljust(21)
        + "1234567".ljust(21)
        + "1.01".ljust(20),
        "x" * 45 + "  " + "-0.13".ljust(21) + "0".ljust(21) + "4.00".ljust(20),
    ]
    assert len(HEADING_LINE) == 104
