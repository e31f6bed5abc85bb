-- uses: timed_views
SELECT partition_id, record_offset, user_id, postcode, event_ts,
       event_ts - epoch_us(arrived_at) // 1000000 AS ahead_s,
       (SELECT count(*) FROM timed_views lost WHERE lost.timing = 'late' AND lost.clock_ts = jump.event_ts)
           AS late_views
FROM timed_views jump
WHERE (clock_ts IS NULL OR event_ts > clock_ts) AND ahead_s > 35
