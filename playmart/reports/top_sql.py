"""Reference DuckDB SQL for top users and top songs, used by tests to compute expected results."""

from playmart.plans.star_sql import WITH_STAR

SONGPLAYS_PER_USER = f"""{WITH_STAR}
SELECT u.user_id, first_name, last_name, count(*) AS count_songplays
FROM users u JOIN songplays f ON f.user_id = u.user_id::VARCHAR
GROUP BY ALL
"""

TOP_USERS = f"{SONGPLAYS_PER_USER} ORDER BY 4 DESC, 1, 2, 3 LIMIT 10"

TOP_SONGS = f"""{WITH_STAR}
SELECT title, name AS artist_name, year, count(*) AS count_songplays
FROM songs JOIN artists USING (artist_id) JOIN songplays USING (song_id)
GROUP BY ALL ORDER BY 4 DESC, 1, 2, 3 LIMIT 10
"""
