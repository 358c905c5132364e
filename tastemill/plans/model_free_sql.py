"""DuckDB reference queries for the model-free recommendation jobs with default settings."""

from tastemill.plans.shared_sql import PREFERENCE_CTES

_CANDIDATE_CTES = f"""
WITH {PREFERENCE_CTES},
titles_listed AS (SELECT user_id, list(title) AS titles FROM valid_lists GROUP BY user_id),
candidates AS (
    SELECT user_id, c.* FROM titles_listed JOIN movie_catalog c ON NOT list_contains(titles, title)
)"""

RECOMMENDATION_CANDIDATES = (
    f"{_CANDIDATE_CTES} SELECT user_id, movie_id, title FROM candidates"
)

BASELINE_RECOMMENDATIONS = f"""{_CANDIDATE_CTES},
offsets AS (
    SELECT user_id, avg(rating - ratings_avg) AS shift
    FROM valid_lists JOIN unique_titles USING (title) GROUP BY user_id
)
SELECT user_id, side,
       row_number() OVER (
           PARTITION BY user_id, side
           ORDER BY if(side = 'top', -ratings_avg, ratings_avg), ratings_count DESC, movie_id
       )::INT AS place,
       movie_id, title, ratings_avg + coalesce(shift, 0) AS score, ratings_count, ratings_avg
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM candidates) LEFT JOIN offsets USING (user_id)
QUALIFY place <= 20
"""

# Characters outside the Basic Multilingual Plane take two UTF-16 code units. Casting via VARCHAR
# rounds to two decimal places from the number's shortest decimal representation.
RECOMMENDATION_REPORT = rf"""
WITH ranked AS (
    SELECT *, length(regexp_replace(title, '[^\x00-\x{{FFFF}}]', '..', 'g')) AS units
    FROM ({BASELINE_RECOMMENDATIONS})
)
SELECT user_id, side, place,
       title || repeat(' ', 40 - units) || printf(
           '  %-20s %-20d %-20s',
           score::VARCHAR::DECIMAL(18, 2)::VARCHAR,
           ratings_count,
           ratings_avg::VARCHAR::DECIMAL(18, 2)::VARCHAR
       ) AS line
FROM ranked
UNION
SELECT user_id, side, 0, printf(
    '%-40s  %-20s %-20s %-20s', 'Title', 'Predicted rating', 'Total Ratings', 'Avg rating'
)
FROM ranked
"""

CO_RATED_MOVIES = """
WITH audiences AS (
    SELECT movie_id, list(DISTINCT user_id) AS users
    FROM ratings SEMI JOIN movie_catalog USING (movie_id) GROUP BY movie_id
),
members AS (SELECT movie_id, len(users) AS size, unnest(users) AS user_id FROM audiences),
shared AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS overlap
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY overlap DESC, neighbor_id)::INT AS place,
       neighbor_id, shared_users, overlap
FROM shared QUALIFY place <= 20
"""

CO_LIKED_RECOMMENDATIONS = f"""{_CANDIDATE_CTES},
likes AS (
    SELECT DISTINCT user_id, movie_id FROM ratings SEMI JOIN movie_catalog USING (movie_id)
    WHERE rating >= 4
),
shared AS (
    SELECT a.movie_id AS favorite_id, b.movie_id, count(*) AS fans
    FROM likes a JOIN likes b USING (user_id) GROUP BY ALL
),
supports AS (
    SELECT user_id, shared.movie_id, sum(fans)::BIGINT AS support
    FROM valid_lists JOIN unique_titles USING (title)
    JOIN shared ON favorite_id = unique_titles.movie_id
    WHERE rating >= 4 GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY support DESC, ratings_count DESC, movie_id
       )::INT AS place,
       movie_id, title, support
FROM candidates JOIN supports USING (user_id, movie_id) QUALIFY place <= 20
"""
