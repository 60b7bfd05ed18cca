"""DuckDB reference queries for compaction, cleanup and erasure, used as expected test results."""

from playmart.plans.incremental_sql import SONGPLAYS_WITH_FIRST_DELIVERY
from playmart.plans.star_sql import with_star


def _load_counts_sql(log: str) -> str:
    return f"""({with_star(log)}
SELECT table_name, rows_written AS written, candidates - rows_written AS rejected FROM star_counts
UNION ALL SELECT 'staging_events', count(*), 0 FROM {log}
UNION ALL SELECT 'staging_songs', count(*), 0 FROM song_catalog)"""


_EARLY_LOG = "(FROM activity_log WHERE log_date < DATE '2020-12-01')"
_LOG_WITHOUT_LAPSED_USERS = """(
    FROM activity_log
    QUALIFY user_id IS NULL OR max(log_date) OVER (PARTITION BY user_id) >= DATE '2020-12-01'
)"""

SONGPLAYS_WITH_LOAD_WEEK = f"""
SELECT * EXCLUDE (first_log_date), date_trunc('week', first_log_date)::DATE AS load_week
FROM ({SONGPLAYS_WITH_FIRST_DELIVERY})
"""

FREED_ROW_COUNTS = f"""
SELECT table_name, table_name NOT LIKE 'staging%' AS is_present,
       early.written + if(is_present, 0, whole.written) AS rows_freed,
       if(is_present, whole.written, 0) AS rows_visible, rows_visible AS rows_in_files
FROM {_load_counts_sql(_EARLY_LOG)} early JOIN {_load_counts_sql("activity_log")} whole USING (table_name)
"""

ERASED_ROW_COUNTS = f"""
SELECT table_name, whole.written AS rows_before, rest.written AS rows_after,
       whole.rejected AS rejected_before, rest.rejected AS rejected_after
FROM {_load_counts_sql("activity_log")} whole
JOIN {_load_counts_sql(_LOG_WITHOUT_LAPSED_USERS)} rest USING (table_name)
"""
