-- uses: readable_counts
WITH windows AS (
    SELECT deployment, postcode, window_start, window_end, max(view_count) AS final_count
    FROM readable_counts
    GROUP BY ALL)
SELECT bucket_minutes, postcode, time_bucket(to_minutes(bucket_minutes), window_start) AS bucket_start,
       sum(final_count)::BIGINT AS view_count, count(*) AS window_count
FROM (SELECT *, unnest([5, 60, 1440]) AS bucket_minutes FROM windows)
GROUP BY ALL
