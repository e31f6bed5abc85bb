-- uses: valid_views
SELECT postcode, window_start, window_end, count(*) AS view_count
FROM valid_views
GROUP BY ALL
