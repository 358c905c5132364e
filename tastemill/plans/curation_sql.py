"""DuckDB SQL equivalents of the curation jobs with their default settings."""

from tastemill.plans.shared_sql import CATALOG_SUBSET_CTE, MOVIE_CTES

_CURATION_CTES = f"""
WITH {MOVIE_CTES},
recent AS (SELECT * FROM dated WHERE movie_year > 2015),
eligible AS (
    SELECT * FROM recent WHERE genres NOT ILIKE '%documentary%' AND genres NOT ILIKE '%animation%'
),
chosen AS (
    SELECT movie_id, title, genres, ratings_count, ratings_avg
    FROM eligible JOIN movie_stats USING (movie_id)
    ORDER BY ratings_count DESC, movie_id LIMIT 500
),
curated AS (
    SELECT * FROM ratings SEMI JOIN chosen USING (movie_id)
    QUALIFY count(*) OVER (PARTITION BY user_id) > 20
),
refreshed AS (
    SELECT movie_id, title, genres, count(*) AS ratings_count, avg(rating) AS ratings_avg
    FROM chosen JOIN curated USING (movie_id) GROUP BY movie_id, title, genres
    UNION ALL
    SELECT * FROM chosen ANTI JOIN curated USING (movie_id)
)"""

_RANK_EXPR = "row_number() OVER (ORDER BY ratings_count DESC, movie_id)::INT"

CURATE_DATASET = f"{_CURATION_CTES} SELECT *, {_RANK_EXPR} AS place FROM refreshed"

BACKFILL_MOVIE_YEAR = f"WITH {MOVIE_CTES} SELECT * FROM dated"

TOP_MOVIES = f"""{_CURATION_CTES}
SELECT *, {_RANK_EXPR} AS count_place,
       row_number() OVER (ORDER BY ratings_avg DESC NULLS LAST, movie_id)::INT AS avg_place
FROM chosen
"""

TOP_USERS = f"""{_CURATION_CTES}
SELECT user_id, count(*) AS ratings_count, avg(rating) AS ratings_avg FROM curated GROUP BY user_id
"""

TOP_RATINGS = f"{_CURATION_CTES} SELECT * FROM curated"

QUESTIONNAIRE_TITLES = f"""{_CURATION_CTES}
SELECT {_RANK_EXPR} AS place, * FROM refreshed QUALIFY place <= 50
"""

REFRESH_MOVIE_STATS = f"""
WITH {CATALOG_SUBSET_CTE}
SELECT movie_id, title, genres, count(*) AS ratings_count, avg(rating) AS ratings_avg,
       true AS refreshed
FROM movie_catalog JOIN subset USING (movie_id) GROUP BY movie_id, title, genres
UNION ALL
SELECT *, false FROM movie_catalog ANTI JOIN subset USING (movie_id)
"""

REFRESH_USER_STATS = f"""
WITH {CATALOG_SUBSET_CTE},
cut AS (SELECT * FROM subset WHERE rated_at >= TIMESTAMP '2023-01-01')
SELECT user_id, count(*) AS ratings_count, avg(rating) AS ratings_avg, true AS refreshed
FROM cut GROUP BY user_id
UNION ALL
SELECT user_id, count(*), avg(rating), false
FROM subset ANTI JOIN cut USING (user_id) GROUP BY user_id
"""

CATALOG_CHANGES = f"""{_CURATION_CTES}
SELECT movie_id,
       CASE WHEN n.movie_id IS NULL THEN o.title ELSE n.title END AS title,
       CASE WHEN n.movie_id IS NULL THEN 'left'
            WHEN o.movie_id IS NULL THEN 'entered' ELSE 'stayed' END AS status,
       o.ratings_count AS old_count, coalesce(s.ratings_count, 0) AS new_count
FROM movie_catalog o FULL JOIN chosen n USING (movie_id) LEFT JOIN movie_stats s USING (movie_id)
"""

_COUNT_AGGREGATES = """
    count(*) AS ratings_count, count(DISTINCT movie_id) AS movies_count,
    count(DISTINCT user_id) AS users_count
"""

CURATION_FUNNEL = f"""{_CURATION_CTES}
SELECT 'all' AS stage, {_COUNT_AGGREGATES} FROM ratings
UNION ALL SELECT 'recent', {_COUNT_AGGREGATES} FROM ratings SEMI JOIN recent USING (movie_id)
UNION ALL SELECT 'eligible', {_COUNT_AGGREGATES} FROM ratings SEMI JOIN eligible USING (movie_id)
UNION ALL SELECT 'top_movies', {_COUNT_AGGREGATES} FROM ratings SEMI JOIN chosen USING (movie_id)
UNION ALL SELECT 'curated', {_COUNT_AGGREGATES} FROM curated
"""
