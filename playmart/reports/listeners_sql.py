"""Reference DuckDB SQL for the listener reports, used by tests to compute expected results."""

from playmart.reports.log_sql import WITH_LOG

LISTENER_RANKS = f"""{WITH_LOG}
SELECT user_id, plays, rank() OVER (ORDER BY plays DESC) AS play_rank,
       sum(plays) OVER (ORDER BY plays DESC) / sum(plays) OVER () AS cumulative_share
FROM (
    SELECT user_id, count(DISTINCT (session_id, ts // 1000, artist, song)) AS plays
    FROM plays WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

ACTIVE_USERS = f"""{WITH_LOG},
active AS (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM requests WHERE user_id IS NOT NULL
)
SELECT activity_date, count(*) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day >= activity_date - 6) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(*) FILTER (first_day = activity_date) AS new_users
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
"""

LISTENER_PROFILES = f"""{WITH_LOG}
SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
       count(DISTINCT day) AS active_days, count(DISTINCT artist) AS artists,
       coalesce(sum(seconds), 0)::DOUBLE AS music_seconds, median(seconds::DOUBLE) AS median_length,
       first(artist ORDER BY artist_plays DESC, artist) AS favourite_artist
FROM (SELECT *, count(artist) OVER (PARTITION BY user_id, artist) AS artist_plays FROM plays)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

COHORT_RETENTION = f"""{WITH_LOG},
members AS (SELECT user_id, min(week) AS cohort_week FROM plays GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(user_id) AS cohort_users FROM members GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM plays JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_users
"""

UPGRADE_FUNNEL = """
WITH first_step AS (
    SELECT user_id, min(ts) AS reached FROM activity_log
    WHERE user_id IS NOT NULL AND page = 'NextSong' AND level = 'free' GROUP BY user_id
),
second_step AS (
    SELECT user_id, min(ts) AS reached, min(ts - s.reached) AS wait
    FROM activity_log JOIN first_step s USING (user_id)
    WHERE ts > s.reached AND page = 'Plans' GROUP BY user_id
),
third_step AS (
    SELECT user_id, min(ts) AS reached, min(ts - s.reached) AS wait
    FROM activity_log JOIN second_step s USING (user_id)
    WHERE ts > s.reached AND page = 'Upgrade' GROUP BY user_id
),
fourth_step AS (
    SELECT user_id, min(ts - s.reached) AS wait
    FROM activity_log JOIN third_step s USING (user_id)
    WHERE ts > s.reached AND page = 'NextSong' AND level = 'paid' GROUP BY user_id
),
steps(step, users, median_wait_ms) AS (
    SELECT 1, count(*), NULL FROM first_step
    UNION ALL SELECT 2, count(*), median(wait) FROM second_step
    UNION ALL SELECT 3, count(*), median(wait) FROM third_step
    UNION ALL SELECT 4, count(*), median(wait) FROM fourth_step
)
SELECT step, users, users / nullif(lag(users) OVER (ORDER BY step), 0) AS conversion, median_wait_ms
FROM steps
"""

LISTENING_STREAKS = f"""{WITH_LOG},
days AS (SELECT DISTINCT user_id, day FROM plays WHERE user_id IS NOT NULL),
starts AS (FROM days EXCEPT SELECT user_id, day + 1 FROM days),
ends AS (FROM days EXCEPT SELECT user_id, day - 1 FROM days)
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS streaks, e.day - s.day + 1 AS longest_days,
       s.day AS longest_start, e.day AS longest_end
FROM starts s JOIN LATERAL (
    SELECT min(day) AS day FROM ends WHERE user_id = s.user_id AND day >= s.day
) e ON true
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY longest_days DESC, s.day) = 1
"""

SHARED_ACCOUNTS = f"""{WITH_LOG},
steps AS (
    SELECT user_id, session_id, ts, ts + max(floor(seconds))::BIGINT * 1000 AS song_end,
           lead(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts) AS next_ts
    FROM (FROM plays UNION ALL BY NAME FROM requests WHERE page = 'Logout')
    WHERE user_id IS NOT NULL GROUP BY user_id, session_id, ts
),
nearby AS (
    SELECT *, unnest(range(ts // 60000 - 1, song_end // 60000 + 2)) * 60000 AS mark
    FROM steps WHERE next_ts <= song_end + 60000
),
observed AS (
    SELECT user_id, count(DISTINCT session_id) AS sessions
    FROM nearby WHERE ts <= mark AND mark < least(song_end, next_ts) GROUP BY user_id, mark
)
SELECT user_id, count(*) AS minutes, count(*) FILTER (sessions > 1) AS shared_minutes,
       shared_minutes / minutes AS shared_fraction
FROM observed GROUP BY user_id HAVING shared_minutes >= 30 AND shared_fraction >= 0.15
"""
