-- The sketch only picks candidates, so the job's result is this exact one.
-- uses: valid_views
SELECT webpage, count(*) AS approx_views
FROM valid_views
WHERE webpage IS NOT NULL
GROUP BY 1
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
