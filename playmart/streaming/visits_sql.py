"""DuckDB reference query used by tests to verify the final state of the streamed visits."""

VISITS = """
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM activity_log WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM gaps
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays
FROM numbered GROUP BY user_id, visit
"""
