-- The readable lines of the count log.
WITH fields AS (
    SELECT deployment, file_path, line_no, make_timestamp(epoch_us(committed_at)) AS committed_at,
           CASE WHEN json_type(doc, 'postcode') = 'VARCHAR' THEN doc ->> 'postcode' END AS postcode,
           try_strptime(doc ->> 'window_start', '%Y-%m-%dT%H:%M:%SZ') AS window_start,
           try_strptime(doc ->> 'window_end', '%Y-%m-%dT%H:%M:%SZ') AS window_end,
           if(json_type(doc, 'count') LIKE '%BIGINT', try_cast(doc ->> 'count' AS BIGINT), NULL) AS view_count,
           doc
    FROM (SELECT *, try_cast(line_text AS JSON) AS doc FROM count_log))
SELECT * EXCLUDE (doc)
FROM fields
WHERE postcode IS NOT NULL AND view_count >= 0
  AND strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') = (doc ->> 'window_start')
  AND strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') = (doc ->> 'window_end')
