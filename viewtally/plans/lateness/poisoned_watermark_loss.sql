-- uses: judged_views
WITH ordered AS (
    SELECT *, row_number() OVER earlier AS place,
           max(event_ts) FILTER (verdict = 'valid') OVER earlier AS valid_clock,
           max(event_ts) OVER earlier AS all_clock
    FROM judged_views
    WINDOW earlier
        AS (ORDER BY arrived_at, partition_id, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
marks AS (
    SELECT partition_id, place, max(event_ts) OVER (PARTITION BY partition_id ORDER BY place) AS mark
    FROM ordered),
grid AS (SELECT place, unnest((SELECT list(DISTINCT partition_id) FROM ordered)) AS partition_id FROM ordered),
slowest AS (
    SELECT grid.place, CASE WHEN count(mark) = count(*) THEN min(mark) END AS partition_clock
    FROM grid ASOF LEFT JOIN marks ON grid.partition_id = marks.partition_id AND grid.place > marks.place
    GROUP BY 1)
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS valid_views,
       count(*) FILTER (valid_clock >= event_ts // 60 * 60 + 95) AS late_valid_clock,
       count(*) FILTER (all_clock >= event_ts // 60 * 60 + 95) AS late_all_clock,
       count(*) FILTER (partition_clock >= event_ts // 60 * 60 + 95) AS late_partition_clock
FROM ordered JOIN slowest USING (place)
WHERE verdict = 'valid'
GROUP BY 1
