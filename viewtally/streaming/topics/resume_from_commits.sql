WITH positions AS (
    SELECT partition_id, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS saved
    FROM offset_commits
    WHERE consumer_group = 'view-counter'
    GROUP BY 1),
ranges AS (
    SELECT partition_id, max(record_offset) + 1 AS end_offset,
           if(saved BETWEEN min(record_offset) AND end_offset, 'commit', 'earliest') AS started_from,
           if(started_from = 'commit', saved, min(record_offset)) AS start_offset
    FROM topic_records LEFT JOIN positions USING (partition_id)
    GROUP BY partition_id, saved)
SELECT partition_id, started_from, start_offset, end_offset,
       count(*) FILTER (record_offset >= start_offset) AS records_read,
       coalesce(sum(octet_length(payload)) FILTER (record_offset >= start_offset), 0)::BIGINT AS payload_bytes
FROM ranges JOIN topic_records USING (partition_id)
GROUP BY ALL
