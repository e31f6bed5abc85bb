-- uses: finite_samples
SELECT deployment, scraped_at::DATE AS scrape_day,
       date_diff('minute', min(scraped_at), max(scraped_at)) + 1 AS observed_minutes,
       count(DISTINCT date_trunc('minute', scraped_at)) FILTER (inflow > 0) AS flowing_minutes,
       1000 * flowing_minutes >= 999 * observed_minutes AS availability_met,
       coalesce(sum(increase) FILTER (metric = 'dlq_routed_count'), 0) AS rejected,
       CASE WHEN sum(inflow) > 0 THEN rejected / (5 * sum(inflow)) END AS rejected_ratio,
       count(*) FILTER (checkpoint_ms >= 60000) AS slow_checkpoint_samples,
       max(checkpoint_ms) < 60000 AS checkpoints_met
FROM (SELECT *, if(metric = 'records_in_per_second', reading, NULL) AS inflow,
             if(metric = 'checkpoint_duration_ms', reading, NULL) AS checkpoint_ms
      FROM finite_samples)
GROUP BY 1, 2
