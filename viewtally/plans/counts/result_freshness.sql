-- uses: readable_counts
WITH windows AS (
    SELECT deployment, window_end, epoch_us(min(committed_at)) // 1000 - epoch_ms(window_end) AS delay_ms
    FROM readable_counts
    GROUP BY deployment, postcode, window_start, window_end)
SELECT deployment, date_trunc('hour', window_end) AS hour_start, count(*) AS window_count,
       count(*) FILTER (delay_ms > 120000) AS breaches,
       list(delay_ms ORDER BY delay_ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(delay_ms ORDER BY delay_ms)[(count(*) * 99 + 99) // 100] AS p99_ms,
       max(delay_ms) AS max_ms
FROM windows
GROUP BY 1, 2
