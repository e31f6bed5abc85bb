-- uses: valid_views
SELECT postcode, window_start, user_id, count(*) AS user_views,
       (sum(count(*)) OVER (PARTITION BY postcode, window_start))::BIGINT AS window_views,
       user_views / window_views AS view_share
FROM valid_views
GROUP BY 1, 2, 3
QUALIFY user_views >= 30
