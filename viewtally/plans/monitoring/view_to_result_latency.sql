-- The time from each valid view to the first result that includes it, by hour of arrival.
-- uses: timed_views
WITH advances AS (
    SELECT event_time AS reached, arrived_at AS reached_at
    FROM timed_views
    WHERE clock_ts IS NULL OR event_ts > clock_ts),
latencies AS (
    SELECT arrived_at,
           epoch_us(CASE timing WHEN 'on_time' THEN reached_at WHEN 'grace' THEN arrived_at END) // 1000
               - event_ts * 1000 AS latency_ms
    FROM timed_views ASOF LEFT JOIN advances ON window_end + INTERVAL 5 SECOND <= reached)
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS view_count, count(latency_ms) AS published_views,
       count(*) FILTER (latency_ms > 120000) AS slow_views, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms
FROM latencies
GROUP BY 1
