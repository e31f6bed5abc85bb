-- The true views and distinct users per postcode and hour, which the stream estimates.
-- uses: valid_views
SELECT postcode, date_trunc('hour', event_time) AS hour_start, count(*) AS view_count, count(DISTINCT user_id) AS users
FROM valid_views
GROUP BY ALL
