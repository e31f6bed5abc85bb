-- uses: judged_views, timed_views
SELECT judged_views.postcode, count(*) AS raw_lines, count(*) FILTER (verdict != 'valid') AS invalid_lines,
       count(*) FILTER (timing = 'late') AS late_lines, count(*) FILTER (timing != 'late') AS counted_views,
       count(DISTINCT window_start) FILTER (timing = 'on_time') + count(*) FILTER (timing = 'grace') AS count_lines
FROM judged_views LEFT JOIN timed_views USING (partition_id, record_offset)
GROUP BY 1
