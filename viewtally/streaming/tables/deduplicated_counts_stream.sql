-- uses: valid_views
SELECT postcode, window_start, count(DISTINCT event_line) AS view_count, count(*) - view_count AS duplicates_dropped
FROM valid_views
GROUP BY 1, 2
