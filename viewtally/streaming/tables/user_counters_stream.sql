-- uses: valid_views
WITH pauses AS (
    SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY user_id ORDER BY arrived_at) AS pause FROM valid_views),
counters AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 24 HOUR) OVER (PARTITION BY user_id ORDER BY arrived_at) AS counter_no
    FROM pauses)
SELECT user_id, count(*) AS view_count, min(arrived_at) AS counting_since, max(arrived_at) AS last_seen_at
FROM counters
GROUP BY user_id, counter_no
HAVING last_seen_at + INTERVAL 24 HOUR > (SELECT max(arrived_at) FROM valid_views)
