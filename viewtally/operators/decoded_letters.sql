-- Each collected dead letter once, with its decoded event.
WITH letters AS (
    SELECT DISTINCT deployment, file_path, line_no, make_timestamp(epoch_us(committed_at)) AS committed_at,
           starts_with(line_text, '[LATE] ') AS was_late,
           try_cast(regexp_replace(line_text, '^\[LATE\] ', '') AS JSON) AS doc
    FROM dead_letters)
SELECT * EXCLUDE (doc),
       if(json_type(doc, 'user_id') LIKE '%BIGINT', try_cast(doc ->> 'user_id' AS BIGINT), NULL) AS user_id,
       doc ->> 'postcode' AS postcode,
       doc ->> 'webpage' AS webpage,
       if(json_type(doc, 'timestamp') LIKE '%BIGINT', try_cast(doc ->> 'timestamp' AS BIGINT), NULL) AS event_ts,
       user_id IS NOT NULL AND event_ts IS NOT NULL
           AND coalesce(json_type(doc, 'postcode'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(doc, 'webpage'), 'NULL') IN ('VARCHAR', 'NULL') AS is_ok,
       postcode IS NULL OR regexp_full_match(postcode,
           '[\t-\r\x1C- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
           AS is_blank
FROM letters
