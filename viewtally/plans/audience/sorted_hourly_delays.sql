-- All delays of each arrival hour in order, from which any true quantile can be read.
-- uses: valid_views
SELECT date_trunc('hour', arrived_at) AS hour_start,
       list_sort(list(epoch_us(arrived_at) // 1000 - event_ts * 1000)) AS delays_ms
FROM valid_views
GROUP BY 1
