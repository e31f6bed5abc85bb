WITH samples AS (
    SELECT DISTINCT deployment, node, make_timestamp(epoch_us(scraped_at)) AS scraped_at, reading,
           coalesce(isfinite(reading) AND reading > 10, false) AS is_high
    FROM metric_samples
    WHERE metric = 'records_lag_max'),
linked AS (
    SELECT *, lag(is_high) OVER series AND scraped_at - lag(scraped_at) OVER series <= INTERVAL 10 SECOND AS continues
    FROM samples
    WINDOW series AS (PARTITION BY deployment, node ORDER BY scraped_at)),
runs AS (
    SELECT *, max(if(continues, NULL, scraped_at)) OVER (PARTITION BY deployment, node ORDER BY scraped_at)
           AS started_at
    FROM linked
    WHERE is_high)
SELECT deployment, node, started_at, min(scraped_at) FILTER (scraped_at >= started_at + INTERVAL 10 SECOND) AS fired_at,
       max(scraped_at) AS last_at, max(reading) AS peak_lag
FROM runs
GROUP BY 1, 2, 3
HAVING fired_at IS NOT NULL
