-- uses: postcode_minute_counts
WITH postcodes AS (
    SELECT postcode, sum(view_count)::BIGINT AS views, max(view_count) AS peak_minute_views,
           first(window_start ORDER BY view_count DESC, window_start) AS peak_minute
    FROM postcode_minute_counts
    GROUP BY 1)
SELECT postcode, views AS view_count, views / sum(views) OVER () AS view_share, row_number() OVER ranking AS view_rank,
       sum(views) OVER ranking / sum(views) OVER () AS cumulative_share, peak_minute_views, peak_minute
FROM postcodes
WINDOW ranking AS (ORDER BY views DESC, postcode)
