-- Finite monitoring samples, each once, with the previous reading and the increase as a counter.
SELECT *, lag(reading) OVER (PARTITION BY deployment, node, metric ORDER BY scraped_at) AS previous,
       CASE WHEN previous IS NULL THEN 0 WHEN reading < previous THEN reading ELSE reading - previous END AS increase
FROM (SELECT DISTINCT deployment, node, metric, make_timestamp(epoch_us(scraped_at)) AS scraped_at, reading
      FROM metric_samples
      WHERE isfinite(reading))
