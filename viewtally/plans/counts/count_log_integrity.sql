-- Each deployment's count lines, and those that a sound job would not have written.
-- uses: readable_counts
WITH lines AS (SELECT deployment, count(DISTINCT (file_path, line_no)) AS line_count FROM count_log GROUP BY 1),
windows AS (
    SELECT deployment, count(*) AS window_lines, count(DISTINCT view_count) AS results,
           last(view_count ORDER BY committed_at, view_count) < max(view_count) AS has_fallen,
           min(committed_at) < window_end AS is_premature
    FROM (SELECT DISTINCT * FROM readable_counts)
    GROUP BY deployment, postcode, window_start, window_end)
SELECT deployment, line_count,
       (line_count - coalesce(sum(window_lines), 0))::BIGINT AS unreadable_lines,
       coalesce(sum(window_lines - results), 0)::BIGINT AS repeated_results,
       count(results) AS window_count,
       count(*) FILTER (has_fallen) AS fallen_windows,
       count(*) FILTER (is_premature) AS premature_windows
FROM lines LEFT JOIN windows USING (deployment)
GROUP BY 1, 2
