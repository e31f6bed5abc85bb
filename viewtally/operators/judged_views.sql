-- Every page view with its arrival as plain UTC, its verdict and its event line.
SELECT partition_id, record_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       user_id, postcode, webpage, event_ts,
       CASE WHEN postcode IS NULL OR regexp_full_match(postcode,
           '[\t-\r\x1C- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
                THEN 'blank_postcode'
            WHEN event_ts < 1577836800 THEN 'too_old'
            WHEN event_ts > epoch_us(arrived_at) // 1000000 + 3600 THEN 'future'
            ELSE 'valid' END AS verdict,
       json_object('user_id', user_id, 'postcode', postcode, 'webpage', webpage, 'timestamp', event_ts)::VARCHAR
           AS event_line
FROM page_views
