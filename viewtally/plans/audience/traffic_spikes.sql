-- uses: valid_views
SELECT postcode, window_start, sum(views)::BIGINT AS view_count,
       coalesce(sum(sum(views)) OVER hour_before, 0)::BIGINT AS prior_views,
       count(*) AS user_count, max(views) AS top_user_views
FROM (SELECT postcode, window_start, user_id, count(*) AS views FROM valid_views GROUP BY ALL)
GROUP BY 1, 2
WINDOW hour_before AS (PARTITION BY postcode ORDER BY window_start
                       RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY view_count >= 10 AND 6 * view_count >= prior_views
