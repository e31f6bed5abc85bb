-- uses: valid_views
SELECT CASE grouping(event_day, area, postcode)
           WHEN 0 THEN 'postcode' WHEN 1 THEN 'area' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
       event_day, area, postcode, count(*) AS view_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, event_time::DATE AS event_day, regexp_extract(postcode, '^[A-Z]*') AS area FROM valid_views)
GROUP BY ROLLUP (event_day, area, postcode)
HAVING count(*) > 0
