-- The views that a forecast is held against: those of its day, and those known of the day before.
-- uses: valid_views
WITH history AS (FROM valid_views WHERE greatest(arrived_at, event_time) < DATE '2025-04-01'),
hours AS (
    SELECT postcode, unnest(range(DATE '2025-04-01', DATE '2025-04-02', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT postcode FROM history))
SELECT postcode, hour_start,
       (SELECT count(*) FROM valid_views
        WHERE postcode = hours.postcode AND date_trunc('hour', event_time) = hour_start) AS actual_views,
       (SELECT count(*) FROM history
        WHERE postcode = hours.postcode AND date_trunc('hour', event_time) + INTERVAL 1 DAY = hour_start)
           AS baseline_views
FROM hours
