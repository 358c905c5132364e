"""DuckDB reference queries for the final results of the curation streams with default settings."""

from tastemill.plans.curation_sql import TOP_MOVIES
from tastemill.plans.shared_sql import CATALOG_SUBSET_CTE

STREAM_TOP_MOVIES = f"""
SELECT movie_id, title, ratings_count, ratings_avg, count_place AS place FROM ({TOP_MOVIES})
"""

STREAM_ACTIVE_USERS = f"""
WITH {CATALOG_SUBSET_CTE}
SELECT user_id, count(*) AS ratings_count, avg(rating) AS ratings_avg,
       list(rated_at ORDER BY rated_at NULLS LAST)[21] AS qualified_at
FROM subset GROUP BY user_id
"""

STREAM_CURATED_RATINGS = f"WITH {CATALOG_SUBSET_CTE} SELECT * FROM subset"
