"""Shared DuckDB CTEs over the activity log, used by the reports' reference SQL."""

WITH_LOG = r"""
WITH requests AS (
    SELECT *, epoch_ms(ts) AS moment, moment::DATE AS day, date_trunc('week', day)::DATE AS week
    FROM activity_log
),
plays AS (
    SELECT *, CASE WHEN regexp_full_match(length, '[0-9]+(\.[0-9]+)?')
                    AND try_cast(length AS DOUBLE) BETWEEN 1 AND 86400
                   THEN try_cast(length AS DECIMAL(30, 15)) END AS seconds
    FROM requests WHERE page = 'NextSong'
)"""
