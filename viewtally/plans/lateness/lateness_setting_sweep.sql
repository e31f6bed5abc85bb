-- uses: timed_views
WITH lengths AS (SELECT *, unnest([1, 5]) AS window_minutes FROM timed_views),
bounds AS (SELECT *, unnest([0, 5, 30]) AS bound_s FROM lengths),
settings AS (SELECT *, unnest([0, 30, 300]) AS grace_s FROM bounds),
replayed AS (
    SELECT *, (event_ts // (60 * window_minutes) + 1) * 60 * window_minutes AS end_ts,
           coalesce(clock_ts - end_ts, -1) AS overdue_s
    FROM settings)
SELECT window_minutes, bound_s, grace_s,
       count(*) FILTER (overdue_s < bound_s) AS on_time_views,
       count(*) FILTER (overdue_s >= bound_s AND overdue_s < bound_s + grace_s) AS grace_views,
       count(*) FILTER (overdue_s >= bound_s + grace_s) AS late_views,
       count(DISTINCT (postcode, end_ts)) FILTER (overdue_s >= bound_s + grace_s) AS short_windows
FROM replayed
GROUP BY ALL
