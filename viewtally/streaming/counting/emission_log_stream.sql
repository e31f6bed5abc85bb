-- uses: timed_views
SELECT postcode, window_start, window_end, count(*) AS view_count, 'on_time' AS emission
FROM timed_views
WHERE timing = 'on_time'
GROUP BY ALL
UNION ALL
SELECT postcode, window_start, window_end,
       row_number() OVER (PARTITION BY postcode, window_start ORDER BY arrived_at, partition_id, record_offset), timing
FROM timed_views
WHERE timing != 'late'
QUALIFY timing = 'grace'
