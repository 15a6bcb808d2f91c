-- uses: checked_messages
SELECT received_seq, event_id, event_time_ts AS event_time, event_type, order_id, payload_json
FROM checked_messages
WHERE reject_reason IS NULL
