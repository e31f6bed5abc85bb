-- uses: judged_views
SELECT partition_id, record_offset, verdict,
       CASE WHEN verdict = 'valid' THEN make_timestamp(event_ts * 1000000) END AS event_time
FROM judged_views
