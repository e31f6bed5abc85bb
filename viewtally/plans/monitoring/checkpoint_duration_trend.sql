-- Checkpoint durations per deployment and quarter of an hour.
-- uses: finite_samples
SELECT deployment, time_bucket(INTERVAL 15 MINUTE, scraped_at) AS period_start,
       count(*) AS sample_count, avg(reading) AS mean_ms, max(reading) AS max_ms,
       max_ms / 60000 AS timeout_share,
       mean_ms / nullif(lag(mean_ms) OVER (PARTITION BY deployment ORDER BY period_start), 0) AS growth_factor
FROM finite_samples
WHERE metric = 'checkpoint_duration_ms'
GROUP BY 1, 2
