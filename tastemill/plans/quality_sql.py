"""DuckDB reference queries for the data quality jobs."""

from tastemill.plans.shared_sql import TITLE_GROUP_EXPR, TITLE_YEAR_EXPR

TITLE_SECOND_BRACKET = """
SELECT movie_id, title, CASE WHEN contains(rest, ']') THEN split_part(rest, ']', 1) END AS note
FROM (SELECT *, array_to_string(string_split(title, '[')[3:], '[') AS rest FROM movies)
"""

TITLE_YEAR_PREVIEW = f"""
SELECT movie_id, title, movie_year, {TITLE_YEAR_EXPR} AS title_year,
       CASE WHEN movie_year IS NOT DISTINCT FROM title_year THEN 'none'
            WHEN movie_year IS NULL THEN 'filled'
            WHEN title_year IS NULL THEN 'cleared' ELSE 'replaced' END AS change
FROM movies WHERE title LIKE '%(%'
"""

TITLE_YEAR_FAILURES = f"""
SELECT movie_id, title,
       CASE WHEN title IS NULL OR title NOT LIKE '%(%' THEN 'no_group'
            WHEN {TITLE_GROUP_EXPR} IS NULL THEN 'unbalanced' ELSE 'not_integer' END AS reason,
       count(user_id) AS ratings_count
FROM movies LEFT JOIN ratings USING (movie_id)
WHERE {TITLE_YEAR_EXPR} IS NULL GROUP BY movie_id, title
"""

DUPLICATE_TITLES = """
SELECT table_name, title, count(*) AS movies_count, list(movie_id ORDER BY movie_id) AS movie_ids
FROM (SELECT 'movies' AS table_name, title, movie_id FROM movies
      UNION ALL SELECT 'movie_catalog', title, movie_id FROM movie_catalog)
WHERE title IS NOT NULL GROUP BY table_name, title HAVING count(*) > 1
"""

QUARANTINE_BAD_RATINGS = """
SELECT * FROM (
    SELECT *, CASE WHEN rating IS NULL THEN 'unrated'
                   WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range'
                   WHEN rating * 2 <> floor(rating * 2) THEN 'bad_step'
                   WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
              END AS reason
    FROM ratings
) WHERE reason IS NOT NULL
"""
