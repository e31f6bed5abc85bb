-- uses: finite_samples
SELECT deployment, node, metric, date_trunc('minute', scraped_at) AS minute_start, count(*) AS sample_count,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading,
       arg_max(reading, scraped_at) AS last_reading
FROM finite_samples
GROUP BY ALL
