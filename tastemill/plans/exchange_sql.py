"""DuckDB SQL equivalents of the load and export jobs with their default settings."""

from tastemill.plans.shared_sql import CATALOG_SUBSET_CTE

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _fields(table: str) -> str:
    return f"""(
        SELECT *, regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS well_quoted,
               [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
        FROM {table}
    )"""


def _parse_integer_sql(position: int) -> str:
    field = f"fields[{position}]"
    return f"if(regexp_full_match({field}, ' *[+-]?[0-9]+ *'), try_cast({field} AS BIGINT), NULL)"


def _parse_double_sql(position: int) -> str:
    field = f"fields[{position}]"
    pattern = " *[+-]?[0-9]+([.][0-9]+)? *"
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast({field} AS DOUBLE), NULL)"


_VALIDATED_MOVIE_LINES_CTE = f"""
WITH checked AS (
    SELECT *, {_parse_integer_sql(1)} AS movie_id, fields[2] AS title, fields[3] AS genres,
           {_parse_integer_sql(4)} AS ratings_count, {_parse_double_sql(5)} AS ratings_avg,
           CASE WHEN line = '' THEN NULL
                WHEN NOT well_quoted THEN 'bad_quotes'
                WHEN len(fields) < 5 THEN 'too_few_fields'
                WHEN movie_id IS NULL THEN 'bad_movie_id'
                WHEN ratings_count IS NULL THEN 'bad_ratings_count'
                WHEN ratings_avg IS NULL THEN 'bad_ratings_avg' END AS reason
    FROM {_fields("movie_lines")}
)"""

VALIDATED_RATING_LINES_CTE = f"""
WITH checked AS (
    SELECT *, {_parse_integer_sql(1)} AS user_id, {_parse_integer_sql(2)} AS movie_id, {_parse_double_sql(3)} AS rating,
           CASE WHEN line = '' THEN NULL
                WHEN NOT well_quoted THEN 'bad_quotes'
                WHEN len(fields) < 3 THEN 'too_few_fields'
                WHEN user_id IS NULL THEN 'bad_user_id'
                WHEN movie_id IS NULL THEN 'bad_movie_id'
                WHEN rating IS NULL THEN 'bad_rating' END AS reason
    FROM {_fields("rating_lines")}
)"""

_FROM_VALID_FILES = "FROM checked WHERE line <> '' QUALIFY count(reason) OVER (PARTITION BY file_name) = 0"
_SELECT_INVALID_LINES = (
    "SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
)

LOAD_MOVIES_CSV = f"""{_VALIDATED_MOVIE_LINES_CTE}
SELECT file_name, line_no, movie_id, title, genres, ratings_count, ratings_avg {_FROM_VALID_FILES}
"""

LOAD_RATINGS_CSV = f"""{VALIDATED_RATING_LINES_CTE}
SELECT file_name, line_no, user_id, movie_id, rating {_FROM_VALID_FILES}
"""

BAD_MOVIE_LINES = f"{_VALIDATED_MOVIE_LINES_CTE} {_SELECT_INVALID_LINES}"

BAD_RATING_LINES = f"{VALIDATED_RATING_LINES_CTE} {_SELECT_INVALID_LINES}"

EXPORT_MOVIES_CSV = """
SELECT row_number() OVER (ORDER BY ratings_count DESC, movie_id) AS place, * FROM movie_catalog
"""

EXPORT_RATINGS_CSV = f"""
WITH {CATALOG_SUBSET_CTE}
SELECT row_number() OVER (
           ORDER BY rated_at NULLS FIRST, user_id, movie_id, rating NULLS FIRST
       ) AS place, *
FROM subset
"""

CLUSTER_RATINGS_BY_USER = "SELECT * FROM ratings"
