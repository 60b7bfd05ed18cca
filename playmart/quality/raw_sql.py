"""DuckDB reference queries used to test the raw JSON checks."""

from playmart.plans.staging_sql import WITH_RECORDS

INVALID_RECORDS = f"""{WITH_RECORDS}
SELECT source, file_path, line_no, fault[1] AS reason, fault[2] AS column_name,
       octet_length(content) AS byte_count
FROM (
    SELECT 'log' AS source, file_path, line_no, fault, content FROM log_records
    UNION ALL SELECT 'song', file_path, 1, fault, content FROM song_records
)
WHERE fault IS NOT NULL
"""

JSON_PATH_COUNTS = f"""{WITH_RECORDS},
objects AS (
    SELECT 'log' AS source, layout, json_paths, record FROM log_texts
    UNION ALL SELECT 'song', NULL, [
        '$.num_songs', '$.artist_id', '$.artist_latitude', '$.artist_longitude',
        '$.artist_location', '$.artist_name', '$.song_id', '$.title', '$.duration', '$.year'
    ], record FROM song_texts
),
leaves AS (
    SELECT source, layout, json_paths, replace(fullkey, '"', '') AS json_path,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY') THEN lower(type)
                ELSE 'number' END AS json_type
    FROM objects, json_tree(record)
    WHERE type <> 'OBJECT' AND NOT contains(fullkey, '[')
)
SELECT source, layout, json_path, json_type, count(*) AS records,
       coalesce(list_contains(json_paths, json_path), false) AS is_loaded
FROM leaves GROUP BY ALL
"""
