-- uses: timed_views
SELECT postcode, window_start, window_end, count(*) AS view_count
FROM timed_views
WHERE timing != 'late' AND epoch(window_end) + 35 <= (SELECT max(event_ts) FROM timed_views)
GROUP BY ALL
