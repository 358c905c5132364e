"""Typical report lines use the formatting fast path, and all lines match `format_string` output."""

from pyspark.sql.functions import format_string

from tastemill.functions import report_lines
from tests.support import tuples

SCHEMA = "title STRING, score DOUBLE, ratings_count BIGINT, ratings_avg DOUBLE"


def test_typical_line_uses_fast_path(spark, monkeypatch):
    monkeypatch.setattr(report_lines, "_MOVIE_LAYOUT", "slow")
    df = spark.createDataFrame([("Title", 4.126, 31, 3.5)], SCHEMA)
    expected = f"{'Title':40}  {'4.13':20} {'31':20} {'3.50':20}"
    assert tuples(df.select(report_lines.format_movie_line())) == [(expected,)]


def test_all_lines_match_format_string_output(spark):
    numbers = [
        None,
        0.0,
        -0.0,
        -0.004,
        0.005,
        0.01,
        1.005,
        -2.675,
        999_999_999.995,
        1e9,
        1e300,
    ]
    numbers += [float("nan"), float("-inf")]
    titles = [
        None,
        "",
        "a" * 39,
        "b" * 40,
        "c" * 41,
        "d " * 50,
        "é",
        "\U0001f3ac",
        "%s",
    ]
    edge_cases = [
        (title, *values)
        for title in titles
        for number in numbers
        for values in (
            (number, -(2**63), 3.0),
            (3.0, 7, number),
            (number, None, number),
        )
    ]
    rounding_cases = spark.range(20_000).selectExpr(
        "'Title'", "id / 1000D - 10", "id", "rand(1) * 5"
    )
    df = spark.createDataFrame(edge_cases, SCHEMA).union(rounding_cases)
    expected = format_string("%-40s  %-20.2f %-20d %-20.2f", *df.columns)
    assert (
        tuples(df.where(~report_lines.format_movie_line().eqNullSafe(expected))) == []
    )
