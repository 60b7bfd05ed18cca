"""DuckDB reference queries used by tests to verify the final state of the streaming counts."""

HOURLY_ACTIVITY = """
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors
FROM (SELECT DISTINCT * EXCLUDE (event_id, log_date) FROM activity_log) GROUP BY ALL
"""

TRENDING_ARTISTS = """
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOURS, epoch_ms(ts)) - to_hours(back) AS window_start, artist,
           count(*) AS plays
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM activity_log)
    WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY ALL
)
SELECT window_start, (row_number() OVER ranking)::INTEGER AS position, artist, plays
FROM counts WINDOW ranking AS (PARTITION BY window_start ORDER BY plays DESC, artist)
QUALIFY position <= 10
"""
