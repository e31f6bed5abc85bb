-- uses: timed_views
WITH advances AS (SELECT event_time, arrived_at FROM timed_views WHERE clock_ts IS NULL OR event_ts > clock_ts),
entries AS (
    SELECT postcode, window_end + INTERVAL 35 SECOND AS due, min(arrived_at) AS opened_at
    FROM timed_views
    WHERE timing != 'late'
    GROUP BY ALL),
changes AS (
    SELECT arrived_at, 0 AS opened, 0 AS released FROM timed_views
    UNION ALL SELECT opened_at, 1, 0 FROM entries
    UNION ALL SELECT arrived_at, 0, 1 FROM entries ASOF JOIN advances ON due <= event_time)
SELECT date_trunc('minute', arrived_at) AS minute_start,
       (sum(sum(opened - released)) OVER (ORDER BY minute_start))::BIGINT AS live_windows,
       (sum(sum(released)) OVER (ORDER BY minute_start))::BIGINT AS released_windows,
       100 * live_windows AS state_bytes
FROM changes
GROUP BY 1
