-- uses: timed_views
SELECT postcode, start_time AS window_start, count(*) AS view_count,
       json_object('postcode', postcode,
                   'window_start', strftime(start_time, '%Y-%m-%dT%H:%M:%SZ'),
                   'window_end', strftime(start_time + INTERVAL 5 MINUTE, '%Y-%m-%dT%H:%M:%SZ'),
                   'count', count(*))::VARCHAR AS line_text
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS start_time FROM timed_views)
WHERE clock_ts IS NULL OR clock_ts < epoch(start_time) + 335
GROUP BY 1, 2
