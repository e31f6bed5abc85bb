-- uses: valid_views
SELECT postcode, window_start - to_minutes(back) AS window_start, window_start + to_minutes(5 - back) AS window_end,
       count(*) AS view_count
FROM (SELECT postcode, window_start, unnest(range(5)) AS back FROM valid_views)
GROUP BY 1, 2, 3
