"""DuckDB reference queries used to test the star schema integrity checks."""

from playmart.plans.star_sql import WITH_STAR, is_coordinate

_PLAY_LIMITS = {
    "first_name": 50,
    "last_name": 80,
    "gender": 10,
    "level": 10,
    "location": 100,
    "user_agent": 255,
}
_CATALOG_LIMITS = {
    "song_id": 40,
    "artist_id": 50,
    "title": 500,
    "artist_name": 500,
    "artist_location": 500,
}


def _failure_count_sql(table: str, column: str, rule: str, condition: str) -> str:
    where_clause = "WHERE page = 'NextSong'" if table == "activity_log" else ""
    return f"""
SELECT '{table}' AS source_table, '{column}' AS column_name, '{rule}' AS rule,
       count(*) AS rows_checked, count(*) FILTER ({condition}) AS rows_failed
FROM {table} {where_clause}
"""


RULE_VIOLATIONS = "UNION ALL".join(
    [
        _failure_count_sql("activity_log", name, "not_null", f"{name} IS NULL")
        for name in ("user_id", "level")
    ]
    + [
        _failure_count_sql("song_catalog", name, "not_null", f"{name} IS NULL")
        for name in ("title", "year", "duration")
    ]
    + [
        _failure_count_sql(table, name, "max_length", f"length({name}) > {limit}")
        for table, limits in (
            ("activity_log", _PLAY_LIMITS),
            ("song_catalog", _CATALOG_LIMITS),
        )
        for name, limit in limits.items()
    ]
    + [
        _failure_count_sql("song_catalog", name, "number", f"NOT {is_coordinate(name)}")
        for name in ("artist_latitude", "artist_longitude")
    ]
)


def _key_check_sql(dimension: str, key: str) -> str:
    return f"""(
WITH d AS (SELECT {key}::VARCHAR AS k FROM {dimension}),
     f AS (SELECT {key}::VARCHAR AS k FROM songplays)
SELECT '{dimension}' AS dimension, count(*) AS dimension_rows, count(DISTINCT k) AS distinct_keys,
       (SELECT count(*) FROM (SELECT k FROM d GROUP BY k HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(DISTINCT k) FROM d ANTI JOIN f USING (k)) AS unused_keys,
       (SELECT count(*) FROM f ANTI JOIN d USING (k)) AS orphan_facts,
       (SELECT count(*) FROM f JOIN d USING (k)) AS joined_rows
FROM d
)"""


DIMENSION_KEY_CHECKS = f"""{WITH_STAR}
{_key_check_sql("users", "user_id")} UNION ALL {_key_check_sql("songs", "song_id")}
UNION ALL {_key_check_sql("artists", "artist_id")} UNION ALL {_key_check_sql("time", "start_time")}
"""

RECONCILED_PLAYS = """
WITH judged AS (
    SELECT log_date, artist, page = 'NextSong' AS is_play,
           (SELECT count(*) FROM song_catalog WHERE artist_name = artist) AS by_name,
           (SELECT count(*) FROM song_catalog WHERE artist_name = artist AND title = song)
               AS by_title
    FROM activity_log
)
SELECT log_date, count(*) AS events, count(*) FILTER (is_play) AS plays,
       count(*) FILTER (is_play AND artist IS NULL) AS no_artist,
       count(*) FILTER (is_play AND artist IS NOT NULL AND by_name = 0) AS unknown_artist,
       count(*) FILTER (is_play AND by_name > 0 AND by_title = 0) AS artist_only,
       count(*) FILTER (is_play AND by_title > 0) AS title_matched,
       sum(if(is_play, by_name, 0))::BIGINT AS joined_rows
FROM judged GROUP BY log_date
"""

JOIN_FANOUT = """
SELECT artist, count(DISTINCT event_id) AS plays, count(*) // plays AS catalog_rows,
       count(DISTINCT song_id) AS song_ids, count(DISTINCT artist_id) AS artist_ids,
       count(*) AS joined_rows, count(*) / sum(count(*)) OVER () AS share
FROM activity_log JOIN song_catalog ON artist = artist_name
WHERE page = 'NextSong' GROUP BY artist
"""

DUPLICATE_SONG_IDS = """
SELECT *, min(song_id) OVER song AS kept_song_id, count(*) OVER song AS id_count
FROM (SELECT DISTINCT title, artist_name, year, song_id FROM song_catalog)
WHERE title IS NOT NULL AND artist_name IS NOT NULL AND year IS NOT NULL
WINDOW song AS (PARTITION BY title, artist_name, year)
QUALIFY id_count > 1
"""
