-- uses: readable_counts
WITH windows AS (
    SELECT deployment, postcode, window_start, window_end,
           min(view_count) AS first_count, max(view_count) AS final_count, count(DISTINCT view_count) AS results
    FROM readable_counts
    GROUP BY ALL)
SELECT deployment, window_start::DATE AS window_day, count(*) AS window_count,
       count(*) FILTER (final_count > first_count) AS revised_windows, sum(results - 1)::BIGINT AS revisions,
       sum(first_count)::BIGINT AS first_total, sum(final_count)::BIGINT AS final_total,
       max(final_count - first_count) AS largest_change
FROM windows
GROUP BY ALL
