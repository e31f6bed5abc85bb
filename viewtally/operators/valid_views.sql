-- Valid page views with their event time, minute and page.
-- uses: judged_views
SELECT * EXCLUDE (verdict),
       try(make_timestamp(event_ts * 1000000)) AS event_time,
       date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       nullif(regexp_extract(webpage, '^[^?#]*'), '') AS page
FROM judged_views
WHERE verdict = 'valid'
