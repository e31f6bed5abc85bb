-- uses: judged_views, timed_views
SELECT 'invalid' AS kind, verdict AS reason, event_line AS line_text FROM judged_views WHERE verdict != 'valid'
UNION ALL
SELECT 'late', 'late', '[LATE] ' || event_line FROM timed_views WHERE timing = 'late'
