-- The records at or after each group's latest position, and when seven days of retention reach the oldest.
WITH positions AS (
    SELECT consumer_group, partition_id, last(next_offset ORDER BY committed_at, next_offset) AS next_offset
    FROM offset_commits
    GROUP BY ALL)
SELECT consumer_group, positions.partition_id, next_offset,
       count(record_offset) AS unread_records,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS unread_bytes,
       make_timestamp(epoch_us(min(arrived_at))) AS oldest_unread_at,
       oldest_unread_at + INTERVAL 7 DAY AS expires_at
FROM positions
LEFT JOIN topic_records ON topic_records.partition_id = positions.partition_id AND record_offset >= next_offset
GROUP BY 1, 2, 3
