-- uses: timed_views
SELECT partition_id, record_offset, clock_ts, window_end, timing
FROM timed_views
