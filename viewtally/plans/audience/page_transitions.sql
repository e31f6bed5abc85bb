-- uses: valid_views
WITH steps AS (
    SELECT lag(page) OVER visit AS from_page, page AS to_page, event_ts - lag(event_ts) OVER visit AS gap_s
    FROM valid_views
    WHERE page IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id ORDER BY event_ts, arrived_at, partition_id, record_offset))
SELECT from_page, to_page, count(*) AS move_count, avg(gap_s) AS mean_gap_s,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share
FROM steps
WHERE from_page != to_page AND gap_s < 1800
GROUP BY 1, 2
