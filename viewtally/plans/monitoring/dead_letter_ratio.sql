-- uses: arrival_minutes
SELECT minute_start, (sum(arrivals) OVER last_hour)::BIGINT AS records_in,
       (sum(rejections) OVER last_hour)::BIGINT AS rejected,
       rejected / nullif(records_in, 0) AS rejected_ratio,
       records_in > 0 AND 1000 * rejected >= records_in AS is_breach
FROM arrival_minutes
WINDOW last_hour AS (ORDER BY minute_start ROWS 59 PRECEDING)
