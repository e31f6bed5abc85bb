-- Every minute from the first arrival to the last, with its records and rejections.
-- uses: judged_views
WITH minutes AS (
    SELECT unnest(generate_series(date_trunc('minute', min(arrived_at)), max(arrived_at), INTERVAL 1 MINUTE))
           AS minute_start
    FROM judged_views)
SELECT minute_start, count(verdict) AS arrivals, count(*) FILTER (verdict != 'valid') AS rejections
FROM minutes LEFT JOIN judged_views ON minute_start = date_trunc('minute', arrived_at)
GROUP BY 1
