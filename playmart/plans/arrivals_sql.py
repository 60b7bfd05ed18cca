"""DuckDB reference queries that give the tests the expected results of incremental ingestion."""

from playmart.plans.refresh_sql import refresh_row_counts
from playmart.plans.staging_sql import with_records

_INITIAL_LOAD_RECORDS = with_records(
    lines="(FROM log_lines WHERE file_path < 'activity/2021/02')",
    files="(FROM song_files WHERE file_path < 'songs/8')",
)

ROW_COUNTS_BY_RUN = f"""
SELECT run_no, table_name,
       rows_written - lag(rows_written, 1, 0) OVER (PARTITION BY table_name ORDER BY run_no)
           AS rows_added,
       rows_written AS rows_stored, rows_rejected,
       CASE WHEN load_order IN (1, 3) THEN nullif(rows_written, 0) - 1 END AS max_id
FROM (
    SELECT 1 AS run_no, * FROM ({refresh_row_counts(_INITIAL_LOAD_RECORDS)})
    UNION ALL SELECT unnest([2, 3]), * FROM ({refresh_row_counts(with_records())})
)
"""

# Each line is parsed once per layout version; ``state`` is null before the first revision.
_REVISION_STATES = (
    "(SELECT NULL::BIGINT AS state UNION SELECT revision FROM log_path_revisions)"
)
_LINES_BY_REVISION = with_records(
    lines=f"""(
        SELECT * REPLACE (concat(state, ':', layout) AS layout) FROM rollout_lines, {_REVISION_STATES}
    )""",
    layouts=f"""(
        SELECT concat(state, ':', layout) AS layout,
               first(json_paths ORDER BY revision DESC NULLS LAST) AS json_paths
        FROM (FROM log_paths UNION ALL BY NAME FROM log_path_revisions), {_REVISION_STATES}
        WHERE revision IS NULL OR revision <= state GROUP BY 1
    )""",
)

RESTAGED_LINES = f"""{_LINES_BY_REVISION}
(
    SELECT DISTINCT ON (file_path, line_no) file_path, line_no,
           if(state IS NULL, 'loaded', 'restaged') AS outcome, state AS revision,
           NULL::VARCHAR AS reason, session_id, ts, user_id, page, artist, song
    FROM staging_events ORDER BY state NULLS FIRST
)
UNION ALL BY NAME
SELECT file_path, line_no, 'quarantined' AS outcome,
       first(fault[1] ORDER BY state DESC NULLS LAST) AS reason
FROM log_records GROUP BY file_path, line_no HAVING count(fault) = count(*)
"""
