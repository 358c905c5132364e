"""DuckDB reference queries for the final results of the ingestion streams."""

from tastemill.plans.exchange_sql import VALIDATED_RATING_LINES_CTE
from tastemill.plans.shared_sql import PREFERENCE_CTES

STREAM_LOAD_RATING_LINES = f"""{VALIDATED_RATING_LINES_CTE}
SELECT file_name, count(*) FILTER (reason IS NULL AND line <> '') AS good_count,
       count(reason) AS bad_count, count(*) FILTER (line = '') AS empty_count,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
       avg(rating) FILTER (reason IS NULL) AS ratings_avg
FROM checked GROUP BY file_name
"""

STREAM_PREFERENCE_INTAKE = f"""
WITH {PREFERENCE_CTES}
SELECT user_id, rated_count,
       (SELECT count(rating) FROM preferences p JOIN unique_titles USING (title)
        WHERE p.user_id = verdicts.user_id) AS resolved_count,
       reason IS NULL AS is_valid, reason
FROM verdicts
"""
