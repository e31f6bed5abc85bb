-- Valid page views with the clock that they met and their timing in one-minute windows.
-- uses: valid_views
SELECT *, CASE WHEN clock_ts >= epoch(window_end) + 35 THEN 'late'
               WHEN clock_ts >= epoch(window_end) + 5 THEN 'grace'
               ELSE 'on_time' END AS timing
FROM (SELECT *, max(event_ts) OVER (ORDER BY arrived_at, partition_id, record_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ts
      FROM valid_views)
