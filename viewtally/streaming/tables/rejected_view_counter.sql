-- uses: judged_views
SELECT date_trunc('minute', arrived_at) AS minute_start, count(*) FILTER (verdict = 'blank_postcode') AS blank_count,
       count(*) FILTER (verdict = 'too_old') AS too_old_count, count(*) FILTER (verdict = 'future') AS future_count,
       (sum(count(*)) OVER (ORDER BY minute_start))::BIGINT AS dlq_routed_count
FROM judged_views
WHERE verdict != 'valid'
GROUP BY 1
