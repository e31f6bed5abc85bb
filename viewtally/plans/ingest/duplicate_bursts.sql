-- uses: judged_views
WITH resent AS (
    SELECT * FROM judged_views
    QUALIFY row_number() OVER (PARTITION BY user_id, postcode, webpage, event_ts
                               ORDER BY arrived_at, partition_id, record_offset) > 1),
pauses AS (
    SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY partition_id ORDER BY arrived_at) AS pause
    FROM resent),
bursts AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 SECOND) OVER (PARTITION BY partition_id ORDER BY arrived_at) AS burst
    FROM pauses)
SELECT partition_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
       count(*) AS resent_count, count(DISTINCT user_id) AS user_count
FROM bursts
GROUP BY partition_id, burst
