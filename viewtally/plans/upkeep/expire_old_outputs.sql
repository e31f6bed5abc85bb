-- uses: collected_lines
WITH files AS (
    SELECT sink, deployment, count(*) AS line_count, sum(strlen(line_text) + 1) AS file_bytes,
           max(committed_at) < TIMESTAMP '2025-04-02' - to_days(if(sink = 'counts', 365, 30)) AS expired
    FROM collected_lines
    GROUP BY sink, deployment, file_path)
SELECT sink, deployment, count(*) FILTER (NOT expired) AS kept_files, count(*) FILTER (expired) AS expired_files,
       sum(if(expired, 0, line_count))::BIGINT AS kept_lines, sum(if(expired, line_count, 0))::BIGINT AS expired_lines,
       sum(if(expired, file_bytes, 0))::BIGINT AS freed_bytes
FROM files
GROUP BY ALL
