-- uses: valid_views
SELECT postcode, event_day,
       (row_number() OVER (PARTITION BY postcode, event_day ORDER BY view_count DESC, page))::INTEGER AS view_rank,
       page, view_count, view_count / sum(view_count) OVER (PARTITION BY postcode, event_day) AS view_share
FROM (SELECT postcode, event_time::DATE AS event_day, page, count(*) AS view_count
      FROM valid_views
      WHERE page IS NOT NULL
      GROUP BY ALL)
QUALIFY view_rank <= 3
