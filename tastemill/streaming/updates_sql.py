"""DuckDB reference queries for the final results of the rating change feed streams."""

STREAM_LATEST_RATINGS = """
SELECT user_id, movie_id, rating, rated_at, update_id FROM rating_updates
QUALIFY rating IS NOT NULL AND row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, update_id DESC
) = 1
"""

STREAM_DAILY_ACTIVITY = """
SELECT rated_at::DATE AS rated_on, movie_id, count(*) AS updates_count,
       count(*) FILTER (rating IS NULL) AS withdrawn_count,
       count(*) FILTER (received_at > rated_at + INTERVAL 24 HOUR) AS late_count,
       avg(rating) AS ratings_avg
FROM (SELECT DISTINCT * FROM rating_updates) GROUP BY ALL
"""
