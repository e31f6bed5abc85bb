WITH framed AS (
    SELECT make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           (('0x' || hex(payload)[3:10])::BIGINT + 2147483648) % 4294967296 - 2147483648 AS schema_id
    FROM topic_records
    WHERE octet_length(payload) >= 5 AND starts_with(hex(payload), '00'))
SELECT arrived_at::DATE AS arrival_day, schema_id, subject, version_no, count(*) AS record_count,
       min(arrived_at) AS first_at, max(arrived_at) AS last_at,
       count(*) / sum(count(*)) OVER (PARTITION BY arrival_day) AS day_share
FROM framed LEFT JOIN schema_versions USING (schema_id)
GROUP BY 1, 2, 3, 4
