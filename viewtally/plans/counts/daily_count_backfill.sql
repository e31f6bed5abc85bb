-- uses: valid_views
SELECT postcode, window_start, window_start::DATE AS event_day, count(*) AS view_count,
       count(DISTINCT arrived_at::DATE) AS load_count, max(arrived_at::DATE) AS last_load_day
FROM valid_views
GROUP BY ALL
