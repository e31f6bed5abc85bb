-- uses: valid_views
WITH ordered AS (
    SELECT *, row_number() OVER visit AS n, event_ts - lag(event_ts) OVER visit AS gap_s
    FROM valid_views
    WINDOW visit AS (PARTITION BY user_id ORDER BY event_ts, arrived_at, partition_id, record_offset)),
sessions AS (
    SELECT *, count(*) FILTER (gap_s >= 1800) OVER (PARTITION BY user_id ORDER BY n) AS session_no
    FROM ordered)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS view_count,
       first(postcode ORDER BY n) AS entry_postcode, first(webpage ORDER BY n) AS entry_webpage,
       last(webpage ORDER BY n) AS exit_webpage
FROM sessions
GROUP BY user_id, session_no
