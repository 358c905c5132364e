"""DuckDB SQL equivalents of the exploration jobs with their default settings."""

from tastemill.plans.shared_sql import MOVIE_CTES

ACTION_MOVIES = """
SELECT * FROM movies
WHERE genres ILIKE '%action%' AND genres NOT ILIKE '%comedy%' AND genres NOT ILIKE '%animation%'
"""

_ACTION_CTES = f"""
WITH {MOVIE_CTES},
action_movies AS ({ACTION_MOVIES}),
rated_action AS (SELECT * FROM action_movies JOIN movie_stats USING (movie_id))
"""

_VOLUME_AGGREGATES = """
    count(ratings_count) AS movies_count, coalesce(sum(ratings_count), 0)::BIGINT AS ratings_count
"""

DATASET_OVERVIEW = f"""{_ACTION_CTES}
SELECT count(*) AS ratings_count,
       (SELECT count(*) FROM ratings JOIN action_movies USING (movie_id)) AS action_ratings_count,
       (SELECT count(*) FROM action_movies) AS action_movies_count,
       (SELECT count(*) FROM dated WHERE movie_year > 2015) AS recent_movies_count,
       max(user_id) AS max_user_id
FROM ratings
"""

ACTION_LEADERBOARD = f"""{_ACTION_CTES}
SELECT movie_id, title, ratings_count,
       row_number() OVER (ORDER BY ratings_count DESC, movie_id)::INT AS place
FROM rated_action WHERE ratings_count > 1000
"""

ACTION_THRESHOLD_SWEEP = f"""{_ACTION_CTES}
SELECT threshold, {_VOLUME_AGGREGATES}
FROM (VALUES (0), (10), (100), (1000)) t (threshold)
LEFT JOIN rated_action ON ratings_count > threshold
GROUP BY threshold
"""

LIMITED_ACTION_VOLUME = f"""{_ACTION_CTES}
SELECT {_VOLUME_AGGREGATES}
FROM (SELECT * FROM rated_action WHERE ratings_count > 1000 ORDER BY movie_id LIMIT 100)
"""

RECENT_POPULAR_VOLUME = f"""
WITH {MOVIE_CTES}
SELECT {_VOLUME_AGGREGATES} FROM dated JOIN movie_stats USING (movie_id)
WHERE movie_year > 2015 AND ratings_count > 100
"""

MOVIE_RATING_STATS = """
SELECT movie_id, title, genres, count(*) AS ratings_count, count(rating) AS rated_count,
       avg(rating) AS ratings_avg
FROM movies JOIN ratings USING (movie_id) GROUP BY movie_id, title, genres
"""

USER_ACTIVITY_RANKING = """
SELECT user_id, count(*) AS ratings_count, avg(rating) AS ratings_avg,
       row_number() OVER (ORDER BY count(*) DESC, user_id) AS place
FROM ratings GROUP BY user_id
"""

LEADERBOARDS_BY_GENRE = f"""
WITH {MOVIE_CTES},
labels AS (
    SELECT DISTINCT movie_id, title, lower(trim(unnest(string_split(genres, '|')), ' ')) AS genre
    FROM movies
)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY ratings_count DESC, movie_id)::INT AS place,
       movie_id, title, ratings_count, ratings_avg
FROM labels JOIN movie_stats USING (movie_id) WHERE genre <> '' QUALIFY place <= 20
"""

RATINGS_BY_RELEASE_YEAR = f"""
WITH {MOVIE_CTES},
years AS (
    SELECT movie_year AS release_year, count(DISTINCT movie_id) AS movies_count,
           count(user_id) AS ratings_count, avg(rating) AS ratings_avg
    FROM dated LEFT JOIN ratings USING (movie_id) WHERE movie_year IS NOT NULL GROUP BY movie_year
)
SELECT *, (SELECT coalesce(sum(later.ratings_count), 0)::BIGINT FROM years later
           WHERE later.release_year > years.release_year) AS later_ratings_count
FROM years
"""
