WITH fields AS (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, doc, unnest(json_keys(doc)) AS field_name
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM json_messages)
    WHERE json_type(doc) = 'OBJECT'),
typed AS (
    SELECT arrival_day, field_name, doc -> field_name AS value,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL THEN 'long'
                WHEN json_type(value) IN ('UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type(value)) END AS json_type
    FROM fields)
SELECT arrival_day, field_name, json_type, count(*) AS message_count,
       (field_name IN ('user_id', 'timestamp') AND json_type = 'long')
           OR (field_name IN ('postcode', 'webpage') AND json_type = 'string') AS is_declared
FROM typed
GROUP BY 1, 2, 3
