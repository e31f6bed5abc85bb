WITH ends AS (
    SELECT partition_id, arrived_at, max(record_offset) OVER (PARTITION BY partition_id ORDER BY arrived_at) + 1
           AS log_end
    FROM topic_records)
SELECT consumer_group, commits.partition_id, make_timestamp(epoch_us(committed_at)) AS committed_at,
       next_offset, log_end,
       greatest(log_end - next_offset, 0) AS lag_offsets,
       CASE WHEN lag_offsets > 0 THEN make_timestamp(epoch_us(unread.arrived_at)) END AS waiting_since
FROM (SELECT DISTINCT * FROM offset_commits) commits
ASOF LEFT JOIN ends ON commits.partition_id = ends.partition_id AND commits.committed_at >= ends.arrived_at
ASOF LEFT JOIN topic_records unread ON commits.partition_id = unread.partition_id
    AND next_offset <= unread.record_offset
