"""DuckDB SQL expressions and CTEs shared by the SQL definitions of multiple jobs."""

IS_TEST_EXPR = """
    ('0x' || substr(md5('42:' || user_id || ':' || movie_id), 1, 8))::BIGINT < 0.2 * 4294967296
"""

TITLE_GROUP_EXPR = """
    CASE WHEN instr(title, '(') > 0 AND instr(title, ')') > instr(title, '(')
         THEN title[instr(title, '(') + 1 : instr(title, ')') - 1] END
"""

TITLE_YEAR_EXPR = f"""
    CASE WHEN regexp_full_match({TITLE_GROUP_EXPR}, ' *[+-]?[0-9]+ *')
         THEN try_cast({TITLE_GROUP_EXPR} AS INT) END
"""

RELEASE_YEAR_EXPR = (
    f"CASE WHEN contains(title, '(') THEN {TITLE_YEAR_EXPR} ELSE movie_year END"
)

MOVIE_CTES = f"""
dated AS (SELECT * REPLACE ({RELEASE_YEAR_EXPR} AS movie_year) FROM movies),
movie_stats AS (
    SELECT movie_id, count(*) AS ratings_count, avg(rating) AS ratings_avg
    FROM ratings GROUP BY movie_id
)"""

CATALOG_SUBSET_CTE = """
subset AS (
    SELECT * FROM ratings WHERE movie_id IN (SELECT movie_id FROM movie_catalog)
    QUALIFY count(*) OVER (PARTITION BY user_id) > 20
)"""

PREFERENCE_CTES = """
verdicts AS (
    SELECT user_id, count(*) AS listed_count, count(rating) AS rated_count,
           CASE WHEN count(rating) < 10 THEN 'too_few'
                WHEN min(rating) < 0.5 OR max(rating) > 5 THEN 'out_of_range'
                WHEN bool_or(rating * 2 <> floor(rating * 2)) THEN 'bad_step' END AS reason
    FROM preferences GROUP BY user_id
),
valid_users AS (SELECT user_id FROM verdicts WHERE reason IS NULL),
valid_lists AS (SELECT * FROM preferences SEMI JOIN valid_users USING (user_id)),
unique_titles AS (SELECT * FROM movie_catalog QUALIFY count(*) OVER (PARTITION BY title) = 1)"""
