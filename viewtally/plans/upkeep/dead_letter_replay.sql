-- uses: decoded_letters
WITH repaired AS (
    SELECT * REPLACE (CASE WHEN was_repaired THEN event_ts // 1000 ELSE event_ts END AS event_ts)
    FROM (SELECT *, event_ts BETWEEN 1000000000000 AND 9999999999999 AS was_repaired FROM decoded_letters))
SELECT deployment, file_path, line_no, user_id, postcode, webpage, event_ts, was_late, was_repaired
FROM repaired
WHERE is_ok AND NOT is_blank AND event_ts BETWEEN 1577836800 AND epoch(TIMESTAMP '2025-04-02') + 3600
