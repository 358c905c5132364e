"""DuckDB SQL equivalents of the training data jobs, using their default settings."""

from tastemill.plans.shared_sql import IS_TEST_EXPR, PREFERENCE_CTES

_RATED_CTE = f"""
WITH rated AS (
    SELECT user_id, movie_id, rating, {IS_TEST_EXPR} AS is_test FROM ratings WHERE rating IS NOT NULL
)"""

_EXAMPLE_CTES = f"""{_RATED_CTE},
examples AS (
    SELECT * FROM rated SEMI JOIN movie_catalog USING (movie_id)
    QUALIFY count(*) OVER (PARTITION BY user_id) > 20
)"""

TRAINING_SET = f"""{_EXAMPLE_CTES}, {PREFERENCE_CTES}
SELECT user_id, movie_id, rating, 'history' AS origin, is_test FROM examples
UNION ALL
SELECT user_id, movie_id, rating, 'preference', {IS_TEST_EXPR}
FROM valid_lists JOIN unique_titles USING (title) WHERE rating IS NOT NULL
"""

ENCODE_RATING_KEYS = f"""{_RATED_CTE}
SELECT side, id, count(*) AS train_rows,
       (row_number() OVER (PARTITION BY side ORDER BY id) - 1)::INT AS dense_key
FROM (SELECT unnest(['user', 'movie']) AS side, unnest([user_id, movie_id]) AS id
      FROM rated WHERE NOT is_test)
GROUP BY side, id
"""

COLD_START_REPORT = f"""{_RATED_CTE},
tested AS (
    SELECT *, user_id IN (SELECT user_id FROM rated WHERE NOT is_test) AS user_known,
           movie_id IN (SELECT movie_id FROM rated WHERE NOT is_test) AS movie_known
    FROM rated WHERE is_test
),
statuses (status, user_known, movie_known) AS (
    VALUES ('known', true, true), ('new_user', false, true),
           ('new_movie', true, false), ('both_new', false, false)
)
SELECT status, count(user_id) AS test_rows, count(DISTINCT user_id) AS users_count,
       count(DISTINCT movie_id) AS movies_count
FROM statuses LEFT JOIN tested USING (user_known, movie_known) GROUP BY status
"""

BASELINE_METRICS = f"""{_EXAMPLE_CTES},
means AS (
    SELECT *, avg(rating) FILTER (NOT is_test) OVER (PARTITION BY movie_id) AS movie_mean,
           avg(rating) FILTER (NOT is_test) OVER (PARTITION BY user_id) AS user_mean,
           movie_mean + user_mean - avg(rating) FILTER (NOT is_test) OVER () AS both_means
    FROM examples QUALIFY is_test
),
scored AS (
    UNPIVOT (FROM means WHERE both_means IS NOT NULL)
    ON movie_mean, user_mean, both_means INTO NAME predictor VALUE score
)
SELECT predictor, count(score) AS scored_rows,
       (SELECT count(*) FROM means) - count(score) AS dropped_rows,
       sqrt(avg((rating - score) ** 2)) AS rmse,
       1 - avg((rating - score) ** 2) / nullif(var_pop(rating), 0) AS r_squared
FROM (VALUES ('movie_mean'), ('user_mean'), ('both_means')) p (predictor)
LEFT JOIN scored USING (predictor) GROUP BY predictor
"""
