"""DuckDB reference queries for the dimension upserts, used as expected results in tests."""

CURRENT_USERS = """
SELECT user_id, first_name, last_name, gender, level, ts AS last_ts,
       min(log_date) OVER (PARTITION BY user_id) AS first_log_date
FROM activity_log WHERE page = 'NextSong' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1
"""

CURRENT_SONGS = """
WITH records AS (
    SELECT song_id, {title: title, artist_id: artist_id, year: year, duration: duration} AS record,
           updated_at, update_id
    FROM (FROM song_catalog UNION ALL BY NAME FROM catalog_updates)
    WHERE title IS NOT NULL AND year IS NOT NULL AND duration IS NOT NULL
),
merged AS (
    SELECT song_id, min(record) FILTER (update_id IS NULL) AS starting,
           first(record ORDER BY updated_at DESC NULLS LAST, update_id DESC, record) AS final,
           max(updated_at) AS updated_at
    FROM records GROUP BY song_id
)
SELECT song_id, final.*, updated_at,
       CASE WHEN starting IS NULL THEN 'inserted' WHEN starting <> final THEN 'changed'
            ELSE 'unchanged' END AS outcome
FROM merged
"""
