"""DuckDB reference query used by tests to verify the final state of the matched votes."""

MATCHED_VOTES = """
WITH votes AS (
    SELECT DISTINCT session_id, ts AS vote_ts, page AS vote
    FROM activity_log WHERE page IN ('Like', 'Dislike')
)
SELECT v.*, p.ts AS play_ts, artist, song
FROM votes v
LEFT JOIN (FROM activity_log WHERE page = 'NextSong') p
    ON p.session_id = v.session_id AND p.ts BETWEEN vote_ts - 1800000 AND vote_ts
QUALIFY row_number() OVER (
    PARTITION BY v.session_id, vote_ts, vote ORDER BY p.ts DESC, event_id DESC
) = 1
"""
