-- uses: finite_samples
SELECT deployment, date_trunc('minute', scraped_at) AS minute_start,
       sum(sum(increase)) OVER (PARTITION BY deployment ORDER BY minute_start RANGE INTERVAL 4 MINUTE PRECEDING)
           AS growth
FROM finite_samples
WHERE metric = 'dlq_routed_count'
GROUP BY 1, 2
QUALIFY growth > 10
