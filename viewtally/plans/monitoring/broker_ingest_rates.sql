-- Message and byte rates of the two undecoded topics, per minute.
WITH messages AS (
    SELECT 'topic_records' AS topic_table, partition_id, arrived_at, octet_length(payload) AS bytes FROM topic_records
    UNION ALL
    SELECT 'json_messages', partition_id, arrived_at, strlen(payload) FROM json_messages)
SELECT topic_table, date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS minute_start,
       count(*) / 60 AS messages_per_second,
       coalesce(sum(bytes), 0) / 60 AS bytes_per_second,
       count(DISTINCT partition_id) AS active_partitions,
       list_max(map_values(histogram(partition_id))) / count(*) AS busiest_partition_share
FROM messages
GROUP BY 1, 2
