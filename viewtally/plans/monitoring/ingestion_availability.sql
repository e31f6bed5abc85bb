-- uses: arrival_minutes
WITH numbered AS (
    SELECT *, minute_start::DATE AS arrival_day, row_number() OVER (PARTITION BY arrival_day ORDER BY minute_start) AS n
    FROM arrival_minutes),
outages AS (
    SELECT *, n - max(if(arrivals > 0, n, 0)) OVER (PARTITION BY arrival_day ORDER BY n) AS idle_for
    FROM numbered)
SELECT arrival_day, count(*) AS observed_minutes, count(*) FILTER (arrivals > 0) AS active_minutes,
       active_minutes / observed_minutes AS availability,
       1000 * (observed_minutes - active_minutes) / observed_minutes AS budget_used,
       1000 * (observed_minutes - active_minutes) <= observed_minutes AS target_met,
       max(idle_for) AS longest_outage_minutes
FROM outages
GROUP BY 1
