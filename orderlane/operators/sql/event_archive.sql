-- uses: checked_messages
SELECT event_id, received_seq, event_time_ts AS event_time, event_type, order_id, payload_json
FROM checked_messages
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_seq) = 1
