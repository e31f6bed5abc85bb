WITH seconds AS (
    SELECT date_trunc('second', make_timestamp(epoch_us(arrived_at))) AS second_start, count(*) AS records,
           coalesce(sum(octet_length(payload)), 0)::BIGINT AS bytes
    FROM topic_records
    GROUP BY 1)
SELECT date_trunc('hour', second_start) AS hour_start, sum(records)::BIGINT AS record_count,
       sum(bytes)::BIGINT AS payload_bytes, max(records) AS peak_records_per_s, max(bytes) AS peak_bytes_per_s,
       (peak_records_per_s + 4999) // 5000 AS workers_needed,
       greatest(workers_needed, (peak_bytes_per_s + 9999999) // 10000000) AS partitions_needed
FROM seconds
GROUP BY 1
