WITH records AS (
    SELECT 'page_views' AS topic_table, partition_id, record_offset, arrived_at FROM page_views
    UNION ALL SELECT 'topic_records', partition_id, record_offset, arrived_at FROM topic_records
    UNION ALL SELECT 'json_messages', partition_id, record_offset, arrived_at FROM json_messages)
SELECT topic_table, partition_id,
       lag(record_offset) OVER (PARTITION BY topic_table, partition_id ORDER BY record_offset) + 1 AS first_missing,
       record_offset - 1 AS last_missing,
       record_offset - first_missing AS missing_count,
       make_timestamp(epoch_us(arrived_at)) AS noticed_at
FROM records
QUALIFY missing_count > 0
