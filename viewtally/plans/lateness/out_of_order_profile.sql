-- uses: valid_views
SELECT partition_id, count(*) AS view_count, count(*) FILTER (lag_s > 0) AS out_of_order,
       count(*) FILTER (lag_s > 5) AS over_5s, count(*) FILTER (lag_s > 35) AS over_35s,
       list(lag_s ORDER BY lag_s)[(count(*) * 99 + 99) // 100] AS p99_lag_s, max(lag_s) AS max_lag_s
FROM (SELECT partition_id, max(event_ts) OVER (PARTITION BY partition_id ORDER BY record_offset) - event_ts AS lag_s
      FROM valid_views)
GROUP BY 1
