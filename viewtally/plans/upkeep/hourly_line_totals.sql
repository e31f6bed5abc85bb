-- What compaction must preserve.
-- uses: collected_lines
SELECT sink, date_trunc('hour', committed_at) AS hour_start, count(DISTINCT (deployment, file_path)) AS files_before,
       count(*) AS line_count, sum(strlen(line_text))::BIGINT AS text_bytes
FROM collected_lines
GROUP BY ALL
