-- Each user's views, latest decided verdict and data split.
-- uses: valid_views
SELECT user_id, view_count, is_bot,
       CASE WHEN is_bot IS NULL THEN 'unlabelled'
            WHEN epoch(reviewed_at) < epoch(DATE '2025-04-07') THEN 'train'
            ELSE 'test' END AS data_split
FROM (SELECT user_id, count(*) AS view_count FROM valid_views GROUP BY 1)
LEFT JOIN (FROM user_reviews WHERE is_bot IS NOT NULL) USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, is_bot DESC) = 1
