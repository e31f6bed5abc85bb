-- Events by their verdict now, and under rules that demand a well-formed postcode and at most a minute of lead.
-- uses: judged_views
SELECT arrived_at::DATE AS arrival_day, verdict AS present_verdict,
       CASE WHEN verdict = 'blank_postcode' THEN verdict
            WHEN NOT regexp_full_match(postcode, '[A-Z]{1,2}[0-9][A-Z0-9]?') THEN 'bad_postcode'
            WHEN event_ts > epoch_us(arrived_at) // 1000000 + 60 THEN 'future'
            ELSE verdict END AS proposed_verdict,
       count(*) AS view_count, count(DISTINCT postcode) AS postcode_count
FROM judged_views
GROUP BY ALL
