-- uses: decode_json_messages
WITH events AS MATERIALIZED (
    SELECT * FROM decode_json_messages JOIN json_messages USING (partition_id, record_offset)
    WHERE event_ts BETWEEN 1577836800 AND epoch_us(arrived_at) // 1000000 + 3600
      AND NOT regexp_full_match(postcode,
          '[\t-\r\x1C- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')),
timed AS (
    SELECT postcode, make_timestamp(event_ts // 60 * 60000000) AS window_start,
           coalesce(max(event_ts) OVER earlier, 0) - (event_ts // 60 + 1) * 60 AS overdue_s
    FROM events
    WINDOW earlier
        AS (ORDER BY arrived_at, partition_id, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT postcode, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (overdue_s < 35) AS view_count, count(*) FILTER (overdue_s >= 35) AS late_count,
       count(*) FILTER (overdue_s BETWEEN 5 AND 34) + (min(overdue_s) < 5)::INTEGER AS count_lines
FROM timed
GROUP BY ALL
