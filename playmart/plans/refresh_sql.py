"""DuckDB reference queries for full refresh row counts, used as expected results in tests."""

from playmart.plans.staging_sql import WITH_RECORDS
from playmart.plans.star_sql import WITH_STAR, with_star

_STAGING_COUNTS = """
SELECT 'staging_events' AS table_name, 1 AS load_order, count(*) - count(fault) AS rows_written,
       count(fault) AS rows_rejected
FROM log_records
UNION ALL SELECT 'staging_songs', 2, count(*) - count(fault), count(fault) FROM song_records
"""


def refresh_row_counts(records_cte: str) -> str:
    """Build a query counting each table's written and rejected rows from the parsed records."""
    return f"""{records_cte} {_STAGING_COUNTS}
UNION ALL (
    {with_star("staging_events", "staging_songs")}
    SELECT table_name, load_order, rows_written, candidates - rows_written FROM star_counts
)
"""


STAGING_ROW_COUNTS = f"{WITH_RECORDS} {_STAGING_COUNTS}"
REFRESH_ROW_COUNTS = refresh_row_counts(WITH_RECORDS)

RESET_ROW_COUNTS = """
SELECT *, 0::BIGINT AS rows_after FROM (
    SELECT 'staging_events' AS table_name, 19 AS column_count, count(*) AS rows_before
    FROM activity_log
    UNION ALL SELECT 'staging_songs', 10, count(*) FROM song_catalog
    UNION ALL VALUES
        ('songplays', 9, 0), ('users', 5, 0), ('songs', 5, 0), ('artists', 5, 0), ('time', 7, 0)
)
"""

_WITH_ONE_LOAD = f"""{WITH_STAR},
one_load AS (
    SELECT table_name, load_order, rows_written FROM star_counts
    UNION ALL SELECT 'staging_events', 1, count(*) FROM activity_log
    UNION ALL SELECT 'staging_songs', 2, count(*) FROM song_catalog
)"""

RERUN_ROW_COUNTS = f"""{_WITH_ONE_LOAD}
SELECT table_name, rows_written AS rows_first, 2 * rows_written AS rows_second,
       CASE WHEN load_order IN (1, 3) THEN nullif(rows_second, 0) END AS distinct_ids,
       distinct_ids - 1 AS max_id
FROM one_load
"""

RESTART_ROW_COUNTS = f"""{_WITH_ONE_LOAD}
SELECT table_name, if(load_order <= 3, rows_written, 0) AS rows_at_stop,
       if(load_order <= 3, 1, 2) AS committed_in, rows_written AS rows_final
FROM one_load
"""
