-- uses: judged_views
WITH steps AS (
    SELECT partition_id, date_trunc('minute', arrived_at) AS since, max(greatest(event_ts, 0)) - 5 AS mark
    FROM judged_views
    GROUP BY ALL),
running AS (
    SELECT partition_id, since, max(mark) OVER (PARTITION BY partition_id ORDER BY since) AS mark FROM steps),
grid AS (
    SELECT minute_start, unnest((SELECT list(DISTINCT partition_id) FROM steps)) AS partition_id
    FROM (SELECT DISTINCT since AS minute_start FROM steps))
SELECT minute_start, count(*) - count(mark) AS waiting_partitions,
       CASE WHEN waiting_partitions = 0 THEN min(mark) END AS watermark_ts,
       CASE WHEN waiting_partitions = 0 THEN first(grid.partition_id ORDER BY mark, grid.partition_id) END
           AS slowest_partition,
       max(mark) AS leading_ts
FROM grid ASOF LEFT JOIN running ON grid.partition_id = running.partition_id AND minute_start >= since
GROUP BY 1
