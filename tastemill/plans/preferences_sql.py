"""DuckDB reference queries for the preference jobs."""

from tastemill.plans.shared_sql import PREFERENCE_CTES

VALIDATE_PREFERENCES = f"""
WITH {PREFERENCE_CTES}
SELECT user_id, listed_count, rated_count, reason IS NULL AS is_valid, reason FROM verdicts
"""

RESOLVE_PREFERENCES = f"""
WITH {PREFERENCE_CTES}
SELECT user_id, movie_id, rating FROM preferences JOIN unique_titles USING (title)
WHERE rating IS NOT NULL
"""

UNMATCHED_TITLES = f"""
WITH {PREFERENCE_CTES}
SELECT *, if(title IN (SELECT title FROM movie_catalog), 'ambiguous', 'unknown') AS reason
FROM preferences ANTI JOIN unique_titles USING (title) WHERE rating IS NOT NULL
"""

ASSIGN_FREE_USER_IDS = """
WITH newcomers AS (
    SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM ratings) AS was_taken FROM preferences
),
everyone AS (SELECT user_id FROM ratings UNION SELECT user_id FROM preferences)
SELECT *, CASE WHEN was_taken
               THEN (SELECT max(user_id) FROM everyone)
                    + row_number() OVER (PARTITION BY was_taken ORDER BY user_id)
               ELSE user_id END AS free_user_id
FROM newcomers
"""

QUESTIONNAIRE_RESPONSE_RATES = f"""
WITH {PREFERENCE_CTES}
SELECT title, count(*) AS listed_count, count(rating) AS rated_count,
       count(rating) / count(*) AS seen_share, avg(rating) AS answers_avg
FROM valid_lists SEMI JOIN movie_catalog USING (title) GROUP BY title
"""
