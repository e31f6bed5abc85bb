WITH fields AS (
    SELECT partition_id, record_offset, doc,
           if(json_type(doc, 'user_id') LIKE '%BIGINT', try_cast(doc ->> 'user_id' AS BIGINT), NULL) AS user_id,
           if(json_type(doc, 'timestamp') LIKE '%BIGINT', try_cast(doc ->> 'timestamp' AS BIGINT), NULL) AS event_ts,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN user_id IS NULL OR event_ts IS NULL
                     OR json_type(doc, 'postcode') NOT IN ('VARCHAR', 'NULL')
                     OR json_type(doc, 'webpage') NOT IN ('VARCHAR', 'NULL') THEN 'bad_field'
                ELSE 'ok' END AS status
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM json_messages))
SELECT partition_id, record_offset, status,
       CASE WHEN status = 'ok' THEN user_id END AS user_id,
       CASE WHEN status = 'ok' THEN doc ->> 'postcode' END AS postcode,
       CASE WHEN status = 'ok' THEN doc ->> 'webpage' END AS webpage,
       CASE WHEN status = 'ok' THEN event_ts END AS event_ts
FROM fields
