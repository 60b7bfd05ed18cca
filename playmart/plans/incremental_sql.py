"""DuckDB reference queries that give the expected results of the incremental loads in tests."""

from playmart.plans.star_sql import (
    FACT_COLUMNS,
    FACT_IS_VALID,
    SONGPLAYS,
    WITH_STAR,
    with_star,
)

SONGPLAYS_WITH_FIRST_DELIVERY = f"""{WITH_STAR}
SELECT {FACT_COLUMNS}, min(log_date) AS first_log_date
FROM matches WHERE {FACT_IS_VALID} GROUP BY ALL
"""

LOG_TABLE_ROW_COUNTS = f"""{WITH_STAR}
SELECT table_name, rows_written AS row_count
FROM star_counts WHERE table_name IN ('songplays', 'users', 'time')
"""

_ENLARGED_CATALOG = "(FROM song_catalog UNION ALL BY NAME FROM catalog_updates)"

BACKFILLED_SONGPLAYS = f"""
({with_star(catalog=_ENLARGED_CATALOG)} SELECT * FROM songplays) EXCEPT ({SONGPLAYS})
"""

NUMBERED_PLAYS = """
SELECT event_id, ts, if(log_date < DATE '2020-12-01', 1, 2) AS load_no,
       row_number() OVER (ORDER BY load_no, ts, event_id) - 1 AS play_no
FROM activity_log WHERE page = 'NextSong'
"""
