"""DuckDB reference queries used to test the table profiles."""

from playmart.schema import STAGING_EVENTS, STAGING_SONGS, Table


def _statistics_sql(table: Table, source_table: str) -> str:
    def build_column_sql(name: str) -> str:
        is_string = table.field(name).type == "string"
        num_expr, str_expr = ("NULL", name) if is_string else (name, "NULL")
        return f"""
SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, min({num_expr})::BIGINT AS min_value,
       max({num_expr})::BIGINT AS max_value, max(length({str_expr}::VARCHAR)) AS max_length
FROM {source_table}
"""

    return "UNION ALL".join(map(build_column_sql, table.columns))


# Both queries omit the approximate distinct count.
EXACT_SONG_STATISTICS = _statistics_sql(STAGING_SONGS, "song_catalog")
EXACT_COLUMN_STATISTICS = f"""
{_statistics_sql(STAGING_EVENTS, "activity_log")} UNION ALL {EXACT_SONG_STATISTICS}
"""

MOST_FREQUENT_KEY_VALUES = """
WITH keys(table_name, column_name, key_value) AS (
    SELECT 'activity_log', 'session_id', session_id::VARCHAR FROM activity_log
    UNION ALL SELECT 'activity_log', 'user_id', user_id::VARCHAR FROM activity_log
    UNION ALL SELECT 'activity_log', 'artist', artist FROM activity_log
    UNION ALL SELECT 'song_catalog', 'artist_id', artist_id FROM song_catalog
    UNION ALL SELECT 'song_catalog', 'artist_name', artist_name FROM song_catalog
),
counts AS (SELECT *, count(*) AS row_count FROM keys GROUP BY ALL)
SELECT table_name, column_name,
       (row_number() OVER (one_key ORDER BY row_count DESC, key_value))::INTEGER AS position,
       key_value, row_count, row_count / sum(row_count) OVER one_key AS share,
       count(*) OVER one_key AS distinct_values
FROM counts WINDOW one_key AS (PARTITION BY column_name) QUALIFY position <= 10
"""
