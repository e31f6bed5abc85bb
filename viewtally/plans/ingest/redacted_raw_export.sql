-- uses: decode_json_messages
SELECT partition_id, record_offset,
       json_object('postcode', postcode, 'webpage', webpage, 'timestamp', event_ts)::VARCHAR AS line_text
FROM decode_json_messages
WHERE status = 'ok'
