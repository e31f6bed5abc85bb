-- uses: valid_views
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY view_count DESC, postcode))::INTEGER
       AS view_rank,
       postcode, view_count, view_count / sum(view_count) OVER (PARTITION BY hour_start) AS view_share
FROM (SELECT date_trunc('hour', event_time) AS hour_start, postcode, count(*) AS view_count
      FROM valid_views
      GROUP BY ALL)
QUALIFY view_rank <= 10
