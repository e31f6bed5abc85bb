-- Every collected line once, with its sink.
SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at)
FROM (SELECT 'counts' AS sink, * FROM count_log UNION SELECT 'dead_letter', * FROM dead_letters)
