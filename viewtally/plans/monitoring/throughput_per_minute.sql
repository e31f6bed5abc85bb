-- uses: timed_views, arrival_minutes
WITH advances AS (SELECT event_time, arrived_at FROM timed_views WHERE clock_ts IS NULL OR event_ts > clock_ts),
windows AS (SELECT DISTINCT postcode, window_end + INTERVAL 5 SECOND AS due FROM timed_views WHERE timing = 'on_time'),
emissions AS (
    SELECT arrived_at FROM timed_views WHERE timing = 'grace'
    UNION ALL
    SELECT arrived_at FROM windows ASOF JOIN advances ON due <= event_time)
SELECT minute_start, arrivals AS records_in, count(arrived_at) AS records_out,
       records_in / 60 AS in_per_second, records_out / 60 AS out_per_second
FROM arrival_minutes LEFT JOIN emissions ON minute_start = date_trunc('minute', arrived_at)
GROUP BY 1, 2
