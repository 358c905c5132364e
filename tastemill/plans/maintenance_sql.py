"""DuckDB reference queries for the first run of each maintenance job."""

from tastemill.plans.shared_sql import RELEASE_YEAR_EXPR

UPSERT_RATINGS = """
SELECT user_id, movie_id, rating, rated_at, update_id
FROM (FROM ratings UNION ALL BY NAME FROM rating_updates)
QUALIFY (update_id IS NULL OR rating IS NOT NULL) AND row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, update_id DESC NULLS LAST, rating DESC NULLS LAST
) = 1
"""

UPSERT_MOVIES = f"""
WITH winners AS (
    SELECT * FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT *, 'kept' AS status FROM movies ANTI JOIN winners USING (movie_id)
UNION ALL
SELECT movie_id, title, genres, {RELEASE_YEAR_EXPR}, coalesce(status, 'inserted')
FROM winners
LEFT JOIN (SELECT movie_id, movie_year, 'updated' AS status FROM movies) USING (movie_id)
"""

MAINTAIN_MOVIE_STATS = f"""
WITH earlier AS (
    SELECT movie_id, count(DISTINCT user_id) FILTER (update_id IS NULL) AS count_before
    FROM (FROM ratings UNION ALL BY NAME FROM rating_updates) GROUP BY movie_id
)
SELECT movie_id, count_before, count(user_id) AS ratings_count, avg(rating) AS ratings_avg
FROM earlier LEFT JOIN ({UPSERT_RATINGS}) USING (movie_id) GROUP BY movie_id, count_before
"""

_CURATION_CTE_TEMPLATE = f"""
{{0}}_movies AS (
    SELECT movie_id FROM {{0}}_ratings JOIN {{1}} USING (movie_id)
    WHERE ({RELEASE_YEAR_EXPR}) > 2015 AND NOT regexp_matches(lower(genres), 'documentary|animation')
    GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 500
),
{{0}}_pairs AS (
    SELECT user_id, movie_id, rating AS {{0}}_rating, true AS is_{{0}}
    FROM {{0}}_ratings SEMI JOIN {{0}}_movies USING (movie_id)
    QUALIFY count(*) OVER (PARTITION BY user_id) > 20
)"""

REFRESH_CURATED_DATASET = f"""
WITH old_ratings AS (
    FROM ratings QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST
    ) = 1
),
new_ratings AS ({UPSERT_RATINGS}),
merged_movies(movie_id, title, genres, movie_year, status) AS ({UPSERT_MOVIES}),
{_CURATION_CTE_TEMPLATE.format("old", "movies")},
{_CURATION_CTE_TEMPLATE.format("new", "merged_movies")}
SELECT user_id, movie_id,
       CASE WHEN is_old IS NULL THEN 'added'
            WHEN is_new IS NULL THEN 'removed' ELSE 'changed' END AS status,
       CASE WHEN (movie_id IN (FROM old_movies)) <> (movie_id IN (FROM new_movies)) THEN 'movie'
            WHEN (user_id IN (SELECT user_id FROM old_pairs))
              <> (user_id IN (SELECT user_id FROM new_pairs)) THEN 'user'
            ELSE 'rating' END AS cause,
       old_rating, new_rating
FROM old_pairs FULL JOIN new_pairs USING (user_id, movie_id)
WHERE is_old IS DISTINCT FROM is_new OR old_rating IS DISTINCT FROM new_rating
"""

MERGE_DUPLICATE_MOVIES = """
WITH members AS (
    SELECT movie_id AS member_id,
           if(title <> '', min(movie_id) OVER (PARTITION BY title), movie_id) AS survivor_id
    FROM movies
)
SELECT movies.movie_id, title, genres, count(DISTINCT member_id) - 1 AS merged_count,
       count(user_id) AS ratings_count,
       count(user_id) FILTER (member_id <> survivor_id) AS moved_count, avg(rating) AS ratings_avg
FROM movies JOIN members ON survivor_id = movies.movie_id
LEFT JOIN ratings ON ratings.movie_id = member_id
GROUP BY movies.movie_id, title, genres
"""
