-- uses: judged_views
WITH counted AS (
    SELECT DISTINCT partition_id, arrived_at,
           rank() OVER (ORDER BY arrived_at) - 1 AS records_before,
           count(*) OVER (ORDER BY arrived_at) AS records_through
    FROM judged_views)
SELECT partition_id, lag(arrived_at) OVER in_order AS silent_from, arrived_at AS silent_until,
       records_before - lag(records_through) OVER in_order AS other_records
FROM counted
WINDOW in_order AS (PARTITION BY partition_id ORDER BY arrived_at)
QUALIFY silent_until - silent_from > INTERVAL 120 SECOND
