-- uses: decoded_letters
SELECT deployment, committed_at::DATE AS commit_day,
       CASE WHEN NOT is_ok THEN 'unreadable'
            WHEN was_late THEN 'late'
            WHEN is_blank THEN 'blank_postcode'
            WHEN event_ts < 1577836800 THEN 'too_old'
            WHEN event_ts > epoch(committed_at) + 3600 THEN 'future'
            ELSE 'valid_now' END AS reason,
       count(*) AS line_count, count(DISTINCT user_id) FILTER (is_ok) AS user_count
FROM decoded_letters
GROUP BY ALL
