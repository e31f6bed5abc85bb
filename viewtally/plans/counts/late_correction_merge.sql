-- uses: readable_counts, decoded_letters
WITH logged AS (
    SELECT deployment, postcode, window_start, window_end, max(view_count) AS published
    FROM readable_counts
    GROUP BY ALL),
late AS (
    SELECT *, try(make_timestamp(event_ts * 1000000)) AS event_time
    FROM decoded_letters
    WHERE was_late AND is_ok AND NOT is_blank AND event_ts BETWEEN 1577836800 AND epoch(committed_at) + 3600),
placed AS (
    SELECT late.deployment, late.postcode,
           coalesce(logged.window_start, date_trunc('minute', event_time)) AS window_start,
           coalesce(logged.window_end, date_trunc('minute', event_time) + INTERVAL 1 MINUTE) AS window_end
    FROM late LEFT JOIN logged
      ON late.deployment = logged.deployment AND late.postcode = logged.postcode
         AND logged.window_start <= event_time AND event_time < logged.window_end
    QUALIFY row_number() OVER (PARTITION BY late.deployment, file_path, line_no
                               ORDER BY logged.window_start DESC, logged.window_end) = 1)
SELECT deployment, postcode, window_start, window_end,
       coalesce(max(published), 0) AS published_count,
       count(*) FILTER (published IS NULL) AS late_count,
       published_count + late_count AS view_count
FROM (SELECT * FROM logged UNION ALL BY NAME SELECT * FROM placed)
GROUP BY 1, 2, 3, 4
