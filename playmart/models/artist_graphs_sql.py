"""Recursive DuckDB reference queries that give exact expected results for the graph tests."""

IDENTITY_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, artist_name FROM song_catalog WHERE artist_name <> ''
),
reachable(artist_id, other) AS (
    SELECT artist_id, artist_id FROM song_catalog
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reachable r JOIN named a ON a.artist_id = r.other JOIN named b USING (artist_name)
)
SELECT r.artist_id, min(other) AS group_id, count(DISTINCT other) AS group_ids,
       count(DISTINCT artist_name) AS group_names
FROM reachable r LEFT JOIN named n ON n.artist_id = r.other GROUP BY r.artist_id
"""

FREQUENT_SETS = """
WITH RECURSIVE heard AS (
    SELECT DISTINCT session_id, artist, count(DISTINCT session_id) OVER () AS baskets
    FROM activity_log WHERE page = 'NextSong' AND artist IS NOT NULL
),
holding(session_id, artists, baskets) AS (
    SELECT session_id, [artist], baskets FROM heard
    UNION ALL
    SELECT session_id, list_append(artists, artist), h.baskets
    FROM holding JOIN heard h USING (session_id) WHERE artist > artists[-1]
    QUALIFY count(*) OVER (PARTITION BY artists, artist) >= greatest(10, h.baskets * 0.002)
)
SELECT artists, len(artists)::INTEGER AS set_size, count(*) AS sessions,
       count(*) / baskets AS support
FROM holding WHERE len(artists) >= 2 GROUP BY artists, baskets
"""
