-- The true distinct users of each page per day and to date, which the sketches estimate.
-- uses: valid_views
WITH visits AS (
    SELECT *, event_day = min(event_day) OVER (PARTITION BY page, user_id) AS is_first
    FROM (SELECT DISTINCT page, event_time::DATE AS event_day, user_id FROM valid_views WHERE page IS NOT NULL))
SELECT page, event_day, count(*) AS day_users,
       (sum(count(*) FILTER (is_first)) OVER (PARTITION BY page ORDER BY event_day))::BIGINT AS users_to_date
FROM visits
GROUP BY 1, 2
