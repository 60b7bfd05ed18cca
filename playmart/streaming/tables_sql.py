"""DuckDB reference queries used by tests to verify the final state of the streaming tables."""

from playmart.plans.staging_sql import WITH_RECORDS

INGESTED_FILES = f"""{WITH_RECORDS}
SELECT file_path, count(*) - count(fault) AS staged, count(fault) AS rejected,
       count(*) FILTER (fault IS NULL AND page = 'NextSong') AS plays,
       max(ts) FILTER (fault IS NULL) AS max_ts
FROM log_records GROUP BY file_path
"""

CURRENT_ARTISTS = """
SELECT artist_id,
       last(artist_name ORDER BY updated_at, update_id) FILTER (artist_name <> '') AS name,
       last(artist_location ORDER BY updated_at, update_id) FILTER (artist_location <> '')
           AS location,
       max(updated_at) AS last_updated_at
FROM catalog_updates GROUP BY artist_id
"""
