-- uses: judged_views, postcode_minute_counts
SELECT 'raw' AS sink, event_line AS line_text FROM judged_views
UNION ALL
SELECT 'dead_letter', event_line FROM judged_views WHERE verdict != 'valid'
UNION ALL
SELECT 'counts', json_object('postcode', postcode,
                             'window_start', strftime(window_start, '%Y-%m-%dT%H:%M:%SZ'),
                             'window_end', strftime(window_end, '%Y-%m-%dT%H:%M:%SZ'),
                             'count', view_count)::VARCHAR
FROM postcode_minute_counts
